"""Profile, clean and enrich sales order tables with Spark.

Modules: ``functions`` (column expressions), ``operators`` (DataFrame operators:
profiling, cleaning, keys, quantiles), ``sources`` (tables, workbooks, publishing),
``plans`` (the pipeline, end-to-end jobs, reports, master-data checks) and ``streaming``
(Structured Streaming jobs). ``python -m tablecare --help`` runs the end-to-end job.
"""
