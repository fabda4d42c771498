"""Operators on keys: copy removal, per-key statistics attached to rows, surrogate keys.

Per-key results are computed as aggregates (partial aggregation on the map side, so a key
held by a third of all rows costs no more than any other) and then attached to the rows.
Keys that hold a large share of rows are salted, so their rows are spread over many tasks
of the one shuffle join instead of landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def require_columns(df: DataFrame, cols: Sequence[str], what: str = "this operator") -> None:
    """Fail before any job starts when a required column is absent, naming it."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs column(s) {', '.join(missing)}, absent from the table "
                         f"(it has {', '.join(df.columns)})")


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str], order_by: str,
                          copies: str | None = None) -> DataFrame:
    """Keep, of each set of rows equal in every column of ``cols``, the one with the least
    ``order_by``. NULL equals NULL and NaN equals NaN; text compares exactly.

    One aggregate: rows of a repeated tuple are combined on the map side before the
    shuffle. Columns outside ``cols`` and ``order_by`` are dropped; ``copies`` names a column
    that takes the number of rows each kept row stands for.
    """
    require_columns(df, list(cols) + [order_by])
    counts = [F.count(F.lit(1)).alias(copies)] if copies else []
    kept = df.groupBy(*cols).agg(F.min(order_by).alias(order_by), *counts)
    return kept.select(order_by, *cols, *([copies] if copies else []))


def tuple_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of rows per distinct tuple of ``cols`` (NULL and NaN grouped as values)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], renamed: Sequence[str],
               null_safe: bool) -> Column:
    cond = None
    for k, r in zip(keys, renamed):
        c = left[k].eqNullSafe(right[r]) if null_safe else left[k] == right[r]
        cond = c if cond is None else cond & c
    return cond


def attach_key_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str], rows_col: str,
                     null_safe: bool = False, total_rows: int | None = None,
                     tasks: int | None = None) -> DataFrame:
    """Left-join per-key statistics onto every row of ``df``, safely under skew.

    ``stats`` holds one row per key with ``rows_col`` = the number of rows of ``df`` with
    that key. A key is hot when it holds more than the fair share of one of ``tasks`` shuffle
    tasks (default: ``spark.sql.shuffle.partitions``), so there are fewer hot keys than tasks
    and their list can be broadcast. Rows of a hot key get a salt from a hash of the row, one
    salt per fair share, and the key's statistics row is repeated once per salt; the shuffle
    join on (key, salt) then spreads the key over as many tasks as it fills.

    With ``null_safe`` a NULL key matches the NULL key's statistics. Without it, rows with a
    NULL key match nothing and are spread over all tasks. ``total_rows`` is the row count of
    ``df``, counted when not given.
    """
    keys = list(keys)
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = df.count() if total_rows is None else total_rows
    share = max(1, -(-total_rows // tasks))
    renamed = [f"_key{i}" for i in range(len(keys))]
    hot_keys = [f"_hot{i}" for i in range(len(keys))]
    st = stats.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)],
                      *[c for c in stats.columns if c not in keys])
    hot = F.broadcast(
        st.where(F.col(rows_col) > share)
        .select(*[F.col(r).alias(h) for r, h in zip(renamed, hot_keys)],
                F.ceil(F.col(rows_col) / share).cast("int").alias("_salts")))
    # The salt is a hash of the row, so a task re-run after a lost executor sends every
    # row to the same place again (a random salt would not be reproducible).
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.when(F.col("_salts") > 1, F.pmod(row_hash, F.col("_salts")))
    if not null_safe:
        no_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
            else F.col(keys[0]).isNull()
        salt = F.when(no_key, F.pmod(row_hash, F.lit(2**31 - 1))).otherwise(salt)
    tagged = df.join(hot, _key_match(df, hot, keys, hot_keys, null_safe), "left") \
        .withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int")).drop("_salts", *hot_keys)
    replicated = st.withColumn("_stat_salt", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(1), F.ceil(F.col(rows_col) / share)).cast("int") - 1)))
    cond = _key_match(tagged, replicated, keys, renamed, null_safe) & \
        (tagged["_salt"] == replicated["_stat_salt"])
    return tagged.join(replicated, cond, "left").drop(*renamed, "_salt", "_stat_salt")


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], out: str,
                        source: DataFrame | None = None,
                        total_rows: int | None = None) -> DataFrame:
    """``out`` is true on every row whose key is shared with another row (NULL included).

    ``source`` is a table with the same keys per row to count from (by default ``df``);
    passing a materialized one keeps the count from recomputing ``df``'s plan.
    """
    require_columns(df, keys)
    # Only shared keys meet the rows: most keys have one row, which then matches nothing.
    stats = (df if source is None else source).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    joined = attach_key_stats(df, stats, keys, "_rows", null_safe=True, total_rows=total_rows)
    return joined.withColumn(out, F.coalesce(F.col("_rows") > 1, F.lit(False))).drop("_rows")


def customer_stats(df: DataFrame, key: str, name: str, counted: str) -> DataFrame:
    """Per non-null key: row count, rows with ``counted`` present, least and greatest name."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count(counted).alias("_counted"),
                 F.min(name).alias("_name_min"),
                 F.max(name).alias("_name_max")))


def attach_customer_stats(df: DataFrame, key: str, name: str, counted: str,
                          identity_out: str | None, count_out: str | None,
                          source: DataFrame | None = None,
                          total_rows: int | None = None) -> DataFrame:
    """Identity-conflict flag and per-key row count of ``counted``, in one join.

    The flag is true when the key carries two or more distinct non-null names (the least
    and greatest name differ, so no set of names is built). A NULL key forms no group: its
    flag is false and its count NULL.
    """
    require_columns(df, [key])
    require_columns(df if source is None else source, [key, name, counted])
    stats = customer_stats(df if source is None else source, key, name, counted)
    joined = attach_key_stats(df, stats, [key], "_rows", null_safe=False, total_rows=total_rows)
    exprs = {}
    if identity_out:
        exprs[identity_out] = F.coalesce(F.col("_name_min") != F.col("_name_max"), F.lit(False))
    if count_out:
        exprs[count_out] = F.when(F.col(key).isNotNull(), F.col("_counted"))
    return joined.withColumns(exprs).drop("_rows", "_counted", "_name_min", "_name_max")


def add_surrogate_key(df: DataFrame, order_by: str, out: str, prefix: str = "ROW",
                      width: int = 5, bucket_rows: int = 65536) -> DataFrame:
    """Gapless key ``prefix`` + rank of ``order_by`` (from 1), zero-padded to ``width``.

    ``order_by`` must be a unique integer. Rows are numbered inside buckets of
    ``bucket_rows`` consecutive values (so no bucket exceeds that many rows and no task
    sees the whole table), and each bucket adds the running total of the sizes of the
    buckets before it. Wider numbers are written in full, never cut.
    """
    require_columns(df, [order_by])
    if df.schema[order_by].dataType.typeName() not in ("long", "integer", "short", "byte"):
        raise ValueError(f"numbering needs a unique integer order key; {order_by} is "
                         f"{df.schema[order_by].dataType.simpleString()}")
    # Integer division: monotone in the key and exact for every long.
    bucket = F.expr(f"CAST(`{order_by}` AS BIGINT) div {int(bucket_rows)}")
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_by)))
    sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    # The sizes table has one row per non-empty bucket: small next to the rows themselves.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"))
    rank = F.col("_offset") + F.col("_rn")
    return (numbered.join(offsets, "_bucket", "left")
            .withColumn(out, F.format_string(f"{prefix}%0{width}d", rank))
            .drop("_bucket", "_rn", "_offset"))
