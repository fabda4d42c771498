"""What customers did over time: where they last ordered from, when they were active, and how they
compare with each other.

A customer's rows are first reduced to one row per day, so ordering them in time concerns at most
as many rows as there are days, also for an account that many people share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.functions.numeric import present
from tablecare.operators.keys import attach_key_stats
from tablecare.operators.quantiles import values_at_ranks
from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES, SalesSpec

DAYS_APART = 30


def dated_rows(raw: DataFrame, *columns: str, spec: SalesSpec = SALES) -> DataFrame:
    """The kept, cleaned rows that have a customer and a date."""
    rows = pipeline.cleaned_rows(raw, spec).withColumnRenamed("_city_missing", spec.out["city_missing"])
    return rows.select(spec.position, spec.customer_id, spec.order_date, *columns).dropna(
        subset=[spec.customer_id, spec.order_date])


def last_known_city(rows: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Adds the city of the customer's latest earlier day with a known one, and that day.

    Of several rows on that day the one with the greatest position counts. Rows of the same day do
    not see each other; a filled or typed placeholder is not a known city. ``rows`` is read twice.
    """
    s, key = spec, [spec.customer_id, spec.order_date]
    known = F.when(F.col(s.city) != s.city_fill, F.struct(s.position, s.order_date, s.city))
    days = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.max(known).alias("_known"))
    before = Window.partitionBy(s.customer_id).orderBy(s.order_date).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_last", F.last("_known", ignorenulls=True).over(before)).select(
        *key, "_rows", F.col("_last")[s.city].alias("last_city"), F.col("_last")[s.order_date].alias("last_city_date"))
    return attach_key_stats(rows, days, key, "_rows").drop("_rows")


def city_from_earlier_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated order with the customer's last known city before it."""
    rows = dated_rows(order_rows(spark, folder), SALES.city, SALES.out["city_missing"])
    return last_known_city(materialize(rows, "dated-orders"))


def order_bursts(rows: DataFrame, days_apart: int = DAYS_APART, spec: SalesSpec = SALES) -> DataFrame:
    """The spells in which each customer ordered, separated by more than ``days_apart`` days
    without an order; ``days_away`` is the pause before the spell, missing for the first one."""
    s = spec
    days = rows.groupBy(s.customer_id, s.order_date).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(present(s.total_sales)), F.lit(0.0)).alias("value"))
    in_time = Window.partitionBy(s.customer_id).orderBy(s.order_date)
    pause = F.datediff(s.order_date, F.lag(s.order_date).over(in_time))
    days = days.withColumn("pause", pause).withColumn(
        "burst", (1 + F.count(F.when(F.col("pause") > days_apart, 1)).over(in_time)).cast("int"))
    return days.groupBy(s.customer_id, "burst").agg(
        F.min(s.order_date).alias("first_order"), F.max(s.order_date).alias("last_order"),
        F.sum("n").alias("order_rows"), F.sum("value").alias("revenue"),
        F.max(F.when(F.col("pause") > days_apart, F.col("pause"))).alias("days_away"))


def customer_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Active spells of every customer, to see who leaves and who comes back."""
    return order_bursts(dated_rows(order_rows(spark, folder), SALES.total_sales))


def scored(customers: DataFrame, scores: dict[str, Column], levels: int = 5) -> DataFrame:
    """Adds a score from 1 to ``levels`` for each expression (never missing; greater is better).

    A customer's score is one plus the whole number of ``levels``-ths of all customers that do strictly
    worse, so equal customers score the same. It rises where the value passes one of ``levels`` - 1
    ranked values; only those are looked up, and no task sorts all customers. ``customers`` is read
    several times.
    """
    measured = customers.withColumns({f"_{name}": value.cast("double") for name, value in scores.items()})
    n = customers.count()
    if n == 0:
        return customers.withColumns({name: F.lit(1) for name in scores})
    # Level k is reached when at least k / levels of all customers, rounded up, do worse.
    ranks = [-(-k * n // levels) - 1 for k in range(1, levels)]
    cuts = values_at_ranks(measured, [f"_{name}" for name in scores], ranks, n)
    return measured.withColumns({
        name: sum(((F.col(f"_{name}") > cut).cast("int") for cut in cuts[f"_{name}"]), F.lit(1))
        for name in scores}).select(*customers.columns, *scores)


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they ordered."""
    s = SALES
    rows = pipeline.cleaned_rows(order_rows(spark, folder)).where(F.col(s.customer_id).isNotNull())
    customers = materialize(rows.groupBy(s.customer_id).agg(
        F.max(s.order_date).alias("last_order"), F.count(s.order_id).alias("order_count"),
        F.coalesce(F.sum(present(s.total_sales)), F.lit(0.0)).alias("revenue"))
        .where(F.col("last_order").isNotNull()), "customer-totals")
    latest = customers.agg(F.max("last_order")).first()[0]
    customers = customers.select(s.customer_id, "last_order", F.datediff(F.lit(latest), "last_order").alias("recency_days"),
                                 "order_count", "revenue")
    return scored(customers, {"recency_score": -F.col("recency_days"), "frequency_score": F.col("order_count"),
                              "revenue_score": F.round("revenue", 3)})


CUSTOMER_VALUE_SEGMENTS_SQL = Q.ENRICHED_CTE + """, c AS (
  SELECT customer_id, max(order_date) AS last_order, any_value(customer_order_count) AS order_count,
    coalesce(sum(total_sales) FILTER (WHERE NOT isnan(total_sales)), 0) AS revenue
  FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_date) IS NOT NULL),
worse AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_order) - 1 AS r,
    rank() OVER (ORDER BY order_count) - 1 AS f, rank() OVER (ORDER BY round(revenue, 3)) - 1 AS m FROM c)
SELECT customer_id, last_order, CAST(max(last_order) OVER () - last_order AS INTEGER) AS recency_days,
  order_count, revenue, CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
  CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * m // n AS INTEGER) AS revenue_score
FROM worse"""
