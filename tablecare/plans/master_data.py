"""Checks of order rows against master data (customer register, product catalog), and
approximate statistics for tables too large for exact ones.

Joins with master data first reduce the order rows to one row per key (aggregates with
partial aggregation), so the join sides are per-key tables and a hot key is one row.
Where rows must keep their identity (name mismatches), the register is attached with the
salted per-key join of :func:`tablecare.operators.keys.attach_key_stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.numeric import present
from tablecare.functions.text import title_case
from tablecare.operators.keys import attach_key_stats
from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import customer_register, order_rows, product_catalog
from tablecare.spec import SALES

S = SALES
O = SALES.out


def unknown_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    rows = order_rows(spark, folder).where(F.col(S.customer_id).isNotNull()) \
        .groupBy(S.customer_id).agg(F.count(F.lit(1)).alias("order_rows"))
    reg = customer_register(spark, folder).select(S.customer_id)
    return rows.join(reg, S.customer_id, "left_anti")


UNKNOWN_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS order_rows FROM order_rows
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_register)
GROUP BY customer_id"""


def register_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows whose cleaned name differs from the registered name of their customer.

    The register is reduced to the customers present, with their row counts, and attached
    with the salted per-key join, so the walk-in account's rows spread over many tasks.
    """
    raw = order_rows(spark, folder)
    cleaned = pipeline.cleaned_rows(raw).select(S.position, S.customer_id, S.customer_name)
    reg = customer_register(spark, folder).select(
        S.customer_id, F.col(S.customer_name).alias("registered_name"))
    per_key = cleaned.where(F.col(S.customer_id).isNotNull()).groupBy(S.customer_id) \
        .agg(F.count(F.lit(1)).alias("_rows")).join(reg, S.customer_id)
    joined = attach_key_stats(cleaned, per_key, [S.customer_id], "_rows", total_rows=raw.count())
    return joined.where(F.col("registered_name").isNotNull() & F.col(S.customer_name).isNotNull()
                        & (F.col(S.customer_name) != F.col("registered_name"))) \
        .select(S.position, S.customer_id, S.customer_name, "registered_name")


REGISTER_NAME_MISMATCHES_SQL = Q.CLEANED_CTE + """
SELECT cl.row_pos, cl.customer_id, cl.customer_name, r.customer_name AS registered_name
FROM cl JOIN customer_register r ON r.customer_id = cl.customer_id
WHERE cl.customer_name IS NOT NULL AND cl.customer_name <> r.customer_name"""


def identity_conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    """Per conflicting customer: its sorted distinct names, row count and registered name.

    Names are reduced to distinct (customer, name) pairs before they are gathered, so a
    customer's list grows with its distinct names, not with its rows.
    """
    cleaned = pipeline.cleaned_rows(order_rows(spark, folder)) \
        .where(F.col(S.customer_id).isNotNull()).select(S.customer_id, S.customer_name)
    pairs = cleaned.groupBy(S.customer_id, S.customer_name).agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy(S.customer_id).agg(
        F.array_sort(F.collect_list(S.customer_name)).alias("names"),
        F.sum("n").alias("order_rows")).where(F.size("names") > 1)
    reg = customer_register(spark, folder).select(
        S.customer_id, F.col(S.customer_name).alias("registered_name"))
    j = per.join(reg, S.customer_id, "left")
    return j.select(S.customer_id, "names", "order_rows", "registered_name",
                    F.coalesce(F.array_contains("names", F.col("registered_name")), F.lit(False))
                    .alias("registered_name_seen"))


IDENTITY_CONFLICT_DETAILS_SQL = Q.CLEANED_CTE + """
SELECT c.customer_id, list_sort(list_distinct(list(c.customer_name))) AS names,
  count(*) AS order_rows, any_value(r.customer_name) AS registered_name,
  coalesce(list_contains(list_distinct(list(c.customer_name)), any_value(r.customer_name)), false)
    AS registered_name_seen
FROM cl c LEFT JOIN customer_register r ON r.customer_id = c.customer_id
WHERE c.customer_identity_flag GROUP BY c.customer_id"""


def identity_conflict_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each name of a customer ID that has several, with its orders and how it compares
    with the registered name.

    The rows are first added up per customer and name. An account that many people share has very
    many names, so what belongs to the customer is attached to them by the salted join.
    """
    rows = pipeline.cleaned_rows(order_rows(spark, folder)).dropna(subset=[S.customer_id, S.customer_name])
    names = materialize(rows.groupBy(S.customer_id, S.customer_name).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(F.sum(present(S.total_sales)), F.lit(0.0)).alias("revenue"),
        F.min(S.order_date).alias("first_order"), F.max(S.order_date).alias("last_order")), "customer-names")
    register = customer_register(spark, folder).select(S.customer_id, F.col(S.customer_name).alias("registered_name"))
    several = names.groupBy(S.customer_id).agg(F.count(F.lit(1)).alias("_names")).where("_names > 1") \
        .join(register, S.customer_id, "left")
    name, registered = F.col(S.customer_name), F.col("registered_name")
    match = F.when(registered.isNull(), "unlisted").when(name == registered, "same") \
        .when(F.lower(name) == F.lower(registered), "spelling").otherwise("other")
    return attach_key_stats(names, several, [S.customer_id], "_names").where("_names is not null") \
        .select(*names.columns, "registered_name", match.alias("name_match"))


IDENTITY_CONFLICT_NAMES_SQL = Q.ENRICHED_CTE + """
SELECT e.customer_id, e.customer_name, count(*) AS order_rows,
  coalesce(sum(total_sales) FILTER (WHERE NOT isnan(total_sales)), 0) AS revenue,
  min(order_date) AS first_order, max(order_date) AS last_order, any_value(r.customer_name) AS registered_name,
  CASE WHEN any_value(r.customer_name) IS NULL THEN 'unlisted'
    WHEN any_value(r.customer_name) = e.customer_name THEN 'same'
    WHEN lower(any_value(r.customer_name)) = lower(e.customer_name) THEN 'spelling' ELSE 'other' END AS name_match
FROM enriched e LEFT JOIN customer_register r ON r.customer_id = e.customer_id
WHERE customer_identity_flag AND e.customer_name IS NOT NULL GROUP BY e.customer_id, e.customer_name"""


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    cat = product_catalog(spark, folder).select(
        F.col(S.product).alias("catalog_product"), F.col(S.category).alias("catalog_category"),
        F.lower(S.product).alias("_pkey"))
    return cat


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = pipeline.cleaned_rows(order_rows(spark, folder))
    per = cleaned.where(F.col(S.product).isNotNull()).groupBy(S.product) \
        .agg(F.count(F.lit(1)).alias("order_rows"))
    cat = _catalog(spark, folder)
    return per.join(cat, F.lower(per[S.product]) == cat["_pkey"], "left_anti")


UNKNOWN_PRODUCTS_SQL = Q.CLEANED_CTE + """
SELECT product, count(*) AS order_rows FROM cl
WHERE product IS NOT NULL AND lower(product) NOT IN (SELECT lower(product) FROM product_catalog)
GROUP BY product"""


def category_mismatches_vs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = pipeline.cleaned_rows(order_rows(spark, folder))
    per = cleaned.where(F.col(S.product).isNotNull() & F.col(S.category).isNotNull()) \
        .groupBy(S.product, S.category).agg(F.count(F.lit(1)).alias("n"))
    cat = _catalog(spark, folder)
    j = per.join(cat, F.lower(per[S.product]) == cat["_pkey"]) \
        .where(F.lower(S.category) != F.lower("catalog_category"))
    return j.groupBy(F.col("catalog_product").alias(S.product), S.category, "catalog_category") \
        .agg(F.sum("n").alias("order_rows"))


CATEGORY_MISMATCHES_VS_CATALOG_SQL = Q.CLEANED_CTE + """
SELECT p.product, cl.category, p.category AS catalog_category, count(*) AS order_rows
FROM cl JOIN product_catalog p ON lower(cl.product) = lower(p.product)
WHERE cl.category IS NOT NULL AND lower(cl.category) <> lower(p.category)
GROUP BY p.product, cl.category, p.category"""


def approx_distinct_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates with relative standard deviation ``rsd``; the sketch has
    a fixed size, so memory does not grow with the table."""
    df = order_rows(spark, folder)
    return df.agg(F.approx_count_distinct(S.customer_id, rsd).alias("distinct_customer_ids"),
                  F.approx_count_distinct(S.customer_name, rsd).alias("distinct_customer_names"))


def approx_total_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of present totals with rank error at most n / ``accuracy``."""
    v = present(S.total_sales)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return order_rows(spark, folder).agg(q.alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_median_age(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median of present ages with rank error at most n / ``accuracy``."""
    return order_rows(spark, folder).agg(
        F.percentile_approx(present(S.age), 0.5, accuracy).alias("median_age"))


def frequent_order_ids(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Order IDs held by at least ``share`` of all rows (placeholders and the like).

    Counts are exact: per-ID counts are combined on the map side before the shuffle, and
    only IDs whose count reaches the threshold survive. The reported count is the true one,
    so it is within any error bound; IDs below three quarters of the threshold never show.
    """
    df = order_rows(spark, folder)
    n = df.count()
    per = df.where(F.col(S.order_id).isNotNull()).groupBy(S.order_id) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("rows") >= F.lit(n * share)).select(S.order_id, "rows")


def price_deviation_vs_catalog(spark: SparkSession, folder: str,
                               max_deviation: float = 0.10) -> DataFrame:
    """Kept rows whose unit price lies more than ``max_deviation`` from the catalog list
    price of their product (products matched ignoring case, after text cleaning).

    Spark broadcasts a small catalog, so the order rows stream past it.
    """
    cleaned = pipeline.cleaned_rows(order_rows(spark, folder))
    cat = product_catalog(spark, folder).select(F.lower(S.product).alias("_pkey"), "list_price")
    price = present(S.unit_price)
    j = cleaned.join(cat, F.lower(cleaned[S.product]) == cat["_pkey"])
    dev = price / F.col("list_price") - 1
    return j.where(price.isNotNull() & (F.col("list_price") > 0) & (F.abs(dev) > max_deviation)) \
        .select(S.position, S.product, price.alias(S.unit_price), "list_price",
                dev.alias("deviation"))


PRICE_DEVIATION_VS_CATALOG_SQL = Q.CLEANED_CTE + f"""
SELECT row_pos, cl.product, {Q.present('unit_price')} AS unit_price, p.list_price,
  {Q.present('unit_price')} / p.list_price - 1 AS deviation
FROM cl JOIN product_catalog p ON lower(cl.product) = lower(p.product)
WHERE {Q.present('unit_price')} IS NOT NULL AND p.list_price > 0
  AND abs({Q.present('unit_price')} / p.list_price - 1) > 0.10"""


def register_gender_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows whose cleaned gender differs from the registered gender of their customer
    (both present; compared after title casing, so 'FEMALE' matches 'Female').

    Attached like the name check: the register reduced to the customers present, joined
    with the salted per-key join.
    """
    raw = order_rows(spark, folder)
    cleaned = pipeline.cleaned_rows(raw).select(S.position, S.customer_id, S.gender)
    reg = customer_register(spark, folder).select(
        S.customer_id, title_case(S.gender).alias("registered_gender"))
    per_key = cleaned.where(F.col(S.customer_id).isNotNull()).groupBy(S.customer_id) \
        .agg(F.count(F.lit(1)).alias("_rows")).join(reg, S.customer_id)
    joined = attach_key_stats(cleaned, per_key, [S.customer_id], "_rows", total_rows=raw.count())
    return joined.where(F.col("registered_gender").isNotNull() & F.col(S.gender).isNotNull()
                        & (F.col(S.gender) != F.col("registered_gender"))) \
        .select(S.position, S.customer_id, S.gender, "registered_gender")


REGISTER_GENDER_MISMATCHES_SQL = Q.CLEANED_CTE + """
SELECT cl.row_pos, cl.customer_id, cl.gender, r.gender AS registered_gender
FROM cl JOIN customer_register r ON r.customer_id = cl.customer_id
WHERE cl.gender IS NOT NULL AND r.gender IS NOT NULL AND cl.gender <> r.gender"""
