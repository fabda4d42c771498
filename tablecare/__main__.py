"""Command line: run the end-to-end cleaning job on a cluster or locally.

    spark-submit --py-files tablecare.zip -m tablecare orders /data/order_rows.parquet /data/clean
    python -m tablecare workbooks /data/drops /data/clean_books

Publishes the analysis table under the output folder and prints the audit and the
raw-versus-cleaned quality comparison.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablecare.plans import job
from tablecare.sources import workbooks


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablecare", description=__doc__.splitlines()[0])
    parser.add_argument("source", choices=["orders", "workbooks"],
                        help="orders: a Parquet order table; workbooks: a folder of .xlsx files")
    parser.add_argument("input", help="Parquet table path, or folder of workbooks")
    parser.add_argument("output", help="folder that receives the published runs")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tablecare").getOrCreate()
    if args.source == "orders":
        result = job.run_cleaning(spark.read.parquet(args.input), args.output)
    else:
        result = job.workbooks_to_clean(workbooks.read_workbook_folder(spark, args.input),
                                        args.output)
        result.quarantine.show(truncate=False)
    print(f"published {result.path}")
    result.audit.show(truncate=False)
    result.comparison.orderBy("metric", "column_name").show(200, truncate=False)


if __name__ == "__main__":
    main()
