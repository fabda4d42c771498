"""Distinct counts over any range of load days, from one small summary per day.

A summary (a HyperLogLog sketch of at most 16 KB) is made when a day is loaded. Summaries can be
combined, so a range of days is answered without reading its rows again, and a customer who was loaded
on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.plans.job import default_output
from tablecare.sources import sinks
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES

# 2**14 registers: a standard error of 0.8%, so 5% are never reached in practice.
LOG_REGISTERS = 14


def daily_sketches(rows: DataFrame, column: str, time: str = "loaded_at") -> DataFrame:
    """One row per day of ``time`` with a summary of the distinct values in ``column``."""
    return rows.groupBy(F.to_date(time).alias("load_day")).agg(
        F.hll_sketch_agg(column, LOG_REGISTERS).alias("sketch"))


def distinct_between(sketches: DataFrame, first: str, last: str) -> float:
    """Estimated number of distinct values loaded from the day ``first`` to the day ``last``."""
    days = sketches.where(F.col("load_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    found = days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]
    return float(found or 0)


def running_counts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimates per load day: that day, the ``days`` days up to it, and all days up to it.

    Only the summaries are put in order, one row per day.
    """
    number = F.unix_date("load_day")
    lately = Window.orderBy(number).rangeBetween(1 - days, 0)
    ever = Window.orderBy(number).rangeBetween(Window.unboundedPreceding, 0)
    count = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return sketches.select(
        "load_day", count("sketch").alias("customers"),
        count(F.hll_union_agg("sketch").over(lately)).alias(f"customers_{days}_days"),
        count(F.hll_union_agg("sketch").over(ever)).alias("customers_to_date"))


def customer_sketches_by_load_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store one customer summary per load day, and estimate distinct customers from them alone."""
    out = output or default_output(spark, "customer_sketches")
    path = sinks.publish(daily_sketches(order_rows(spark, folder), SALES.customer_id), out)
    return running_counts(spark.read.parquet(path))
