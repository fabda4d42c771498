"""Forecast of the units that each category sells a month, with a test on the latest months.

A month's forecast is the mean of the same calendar month in earlier years, drawn towards the
category's recent level. Both are weighted sums over the months, so one aggregate gives them all, for
any number of categories and without putting a category's months in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.plans import pipeline
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES, SalesSpec

MONTHS_AHEAD = 3
# What a month counts for the recent level against the month after it.
DECAY = 0.97
# How many years of the same calendar month weigh as much as the recent level. A few years say little
# about a season, since single months vary much.
LEVEL_YEARS = 12


def monthly_forecast(rows: DataFrame, ahead: int = MONTHS_AHEAD, spec: SalesSpec = SALES) -> DataFrame:
    """Per category the last ``ahead`` months, forecast from the months before them, and the next ``ahead``
    ones, forecast from all.

    Rows without a category, date or quantity do not count, and months without rows sold nothing. The
    result is empty unless a month is left to learn from. A category that sold nothing before gets 0.
    """
    s = spec
    rows = rows.dropna(subset=[s.category, s.order_date, s.quantity])
    number = F.year(s.order_date) * 12 + F.month(s.order_date) - 1
    sales = materialize(rows.groupBy(s.category, number.alias("at")).agg(F.sum(s.quantity).alias("units")), "monthly-units")
    first, last = sales.agg(F.min("at"), F.max("at")).first()
    enough = first is not None and last - first >= ahead
    if not enough:
        first = last = 12 * 2000  # any month will do: no row is returned
    at, units = F.col("at"), F.col("units")

    def forecast(month: int, until: int):
        """From the months up to ``until``."""
        known = at <= until
        weights = sum(DECAY ** age for age in range(until - first + 1)) or 1
        level = F.sum(F.when(known, units * F.pow(F.lit(DECAY), until - at)).otherwise(0.0)) / weights
        years = len([m for m in range(first, until + 1) if (month - m) % 12 == 0])
        same = F.sum(F.when(known & ((month - at) % 12 == 0), units).otherwise(0))
        return F.greatest(F.lit(0.0), (same + LEVEL_YEARS * level) / (years + LEVEL_YEARS))

    months = []
    for month in range(last - ahead + 1, last + ahead + 1):
        held_out = month <= last
        sold = F.sum(F.when(at == month, units).otherwise(0)) if held_out else F.lit(None)
        months.append(F.struct(
            F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).alias("month"), F.lit(held_out).alias("held_out"),
            sold.cast("long").alias("units"), forecast(month, last - ahead if held_out else last).alias("forecast")))
    out = sales.groupBy(s.category).agg(F.array(*months).alias("months")).select(s.category, F.inline("months"))
    return out if enough else out.limit(0)


def forecast_demand_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units each category will sell in the next three months, for inventory planning."""
    return monthly_forecast(pipeline.cleaned_rows(order_rows(spark, folder)))
