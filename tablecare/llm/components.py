"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import tasks


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every id in ``links`` (a, b); the component is the
    smallest id that can be reached.

    Links are repeatedly replaced by links to the smallest neighbour, first for larger
    neighbours and then for smaller ones, until each component is a star around its
    smallest id. The number of passes grows with the logarithm of a component's diameter.
    Links of an id to itself give a component of one. An empty table gives no rows.
    """
    edges = tasks.stored(links.select(F.greatest("a", "b").alias("u"),
                                      F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        kept = larger.union(edges.where("u = v")).distinct()
        least = kept.groupBy("u").agg(F.min("v").alias("m"))
        smaller = kept.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = tasks.stored(smaller.union(least.select("u", F.col("m").alias("v")))
                             .distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
