"""Running Python work inside Spark tasks, and fixed-size membership filters for them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablecare import session

BITMAP_ROW_BITS = 32768  # bits per row of Spark's bitmap aggregates


def map_batches(df: DataFrame, work: Callable[[pd.DataFrame], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``."""
    session.ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            if len(batch):
                yield from work(batch)

    return df.mapInPandas(run, schema)


def map_stream(df: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: str) -> DataFrame:
    """Apply ``work`` to the whole stream of batches of each partition."""
    session.ship_package(df.sparkSession)
    return df.mapInPandas(work, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder."""
    return session.materialize(df, name)


class Members:
    """A bitmap of 64-bit integer keys by their low bits: no key that was added is ever
    missed, few others pass.

    Its size is bounded whatever the number of keys, so it may be sent to every task; the
    exact join that follows removes what passed by chance.
    """

    def __init__(self, bits: np.ndarray, slots: int):
        self.bits, self.slots = bits, slots

    def test(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.astype(np.int64) & np.int64(self.slots - 1)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def members(keys: DataFrame, count: int, most_bits: int = 1 << 28) -> Members:
    """The bitmap of a one-column frame of integers: 16 to 32 bits for each of ``count`` keys, up
    to ``most_bits`` (32 MB). What reaches the driver are pieces of that bitmap, not keys."""
    slots = BITMAP_ROW_BITS
    while slots < min(16 * count, most_bits):
        slots *= 2
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit(slots - 1))
    rows = (keys.select(slot.alias("slot")).where("slot is not null")
            .groupBy(F.shiftright("slot", 15).alias("piece"))
            .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(BITMAP_ROW_BITS - 1)))
                 .alias("bits")))
    bits = np.zeros(slots // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = row["piece"] * (BITMAP_ROW_BITS // 8)
        bits[at:at + BITMAP_ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return Members(bits, slots)


def map_arrow(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; it yields tuples of columns, as Arrow arrays
    or lists. Values that pass through stay exact, also beside nulls."""
    session.ship_package(df.sparkSession)
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                for columns in work(batch):
                    yield pa.RecordBatch.from_arrays(
                        [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)],
                        schema=arrow)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``work`` to every Arrow batch of whole rows; it drops rows or replaces columns, and all
    other values stay exactly as they are."""
    session.ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: (work(batch) for batch in batches), df.schema)
