"""Dealing documents out in ascending id order, in ranges of about equal row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(ids: DataFrame) -> list[int]:
    """Ids that cut a one-column frame into one range per shuffle partition. Only the
    bounds reach the driver; any bounds give correct ranges, these give even ones."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile(ids.columns[0], [i / parts for i in range(1, parts)], 0.2 / parts)
    return sorted({int(c) for c in cuts})


def range_of(column: Column, bounds: list[int]) -> Column:
    """The number of the range that an id lies in, ascending with the id."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= column))


def in_order(df: DataFrame, bounds: list[int], *order: str) -> DataFrame:
    """One partition per range in column ``part``, sorted by ``part`` and ``order``."""
    return df.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", *order)
