"""Which products are bought together: by one customer on one day.

Rows become one set of products per customer and day, and equal sets are counted before pairs are
formed, so the many small baskets that are alike cost one set. A large basket is cut into blocks of
first products, which spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES, SalesSpec

BLOCK = 64


def distinct_baskets(rows: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """``products`` (sorted, without repeats) and the number of ``baskets`` that hold just these. Rows
    without a customer, date or product belong to no basket."""
    s = spec
    rows = rows.dropna(subset=[s.customer_id, s.order_date, s.product])
    sets = rows.groupBy(s.customer_id, s.order_date).agg(F.array_sort(F.collect_set(s.product)).alias("products"))
    return sets.groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))


def product_pairs(sets: DataFrame) -> DataFrame:
    """The baskets that hold each pair of products, each pair once and in binary order.

    A block is the rest of a basket from one of its products on; the block's first ``BLOCK`` products are
    paired with all that follow them. Pairs are added up within each task before they are shuffled.
    """
    size = F.size("products")
    blocks = sets.where(size > 1).select("baskets", "products", F.explode(F.sequence(F.lit(1), size - 1, F.lit(BLOCK))).alias("start"))
    blocks = blocks.select("baskets", F.slice("products", F.col("start"), size).alias("products")).repartition("products")
    firsts = blocks.select("baskets", "products", F.posexplode(F.slice("products", 1, BLOCK)).alias("at", "product_a"))
    pairs = firsts.select("product_a", "baskets", F.explode(F.slice("products", F.col("at") + 2, size)).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))


def bought_together(rows: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Each pair of products found in one basket, and its ``lift``: how many times more baskets hold
    both than if customers chose them independently."""
    sets = materialize(distinct_baskets(rows, spec), "baskets")
    n = sets.agg(F.sum("baskets")).first()[0]
    single = sets.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(F.sum("baskets").alias("n"))
    a, b = (single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    lift = F.col("baskets") / F.col("baskets_a") * (F.lit(n) / F.col("baskets_b"))
    return product_pairs(sets).join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy on the same day, for bundles and shelf planning."""
    return bought_together(pipeline.cleaned_rows(order_rows(spark, folder)))


PRODUCTS_BOUGHT_TOGETHER_SQL = Q.ENRICHED_CTE + """, b AS (
  SELECT DISTINCT customer_id, order_date, product FROM enriched
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product IS NOT NULL),
p AS (SELECT product, count(*) AS n FROM b GROUP BY product),
t AS (SELECT count(DISTINCT (customer_id, order_date)) AS n FROM b)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets, any_value(px.n) AS baskets_a,
  any_value(py.n) AS baskets_b, count(*) * any_value(t.n) / (any_value(px.n) * any_value(py.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product < y.product
JOIN p px ON px.product = x.product JOIN p py ON py.product = y.product CROSS JOIN t
GROUP BY x.product, y.product"""
