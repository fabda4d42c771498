"""Copy removal, per-key flags under heavy skew, and gapless surrogate keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecare.operators.keys import (add_surrogate_key, attach_customer_stats,
                                      drop_exact_duplicates, flag_duplicate_keys)


def skewed(spark, n=20_000):
    """A third of the rows share one order ID and one customer; some IDs are NULL."""
    return spark.range(n).select(
        F.col("id").alias("row_pos"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("O"), (F.col("id") % 5000).cast("string"))).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("CUST-HOT"))
        .when(F.col("id") % 89 == 2, F.lit(None))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 700).cast("string"))).alias("customer_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("N"), (F.col("id") % 3).cast("string"))).alias("customer_name"))


def test_duplicate_flag_matches_window_under_skew(spark):
    df = skewed(spark)
    got = flag_duplicate_keys(df, ["order_id"], "flag")
    want = df.withColumn("flag", F.count(F.lit(1)).over(Window.partitionBy("order_id")) > 1)
    assert got.select("row_pos", "flag").exceptAll(want.select("row_pos", "flag")).count() == 0
    assert got.count() == df.count()


def test_salting_spreads_hot_keys_and_keeps_results(spark):
    from tablecare.operators import keys
    df = skewed(spark)
    stats = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    salted = keys.attach_key_stats(df, stats, ["order_id"], "_rows", null_safe=True,
                                   tasks=200)
    assert salted.count() == df.count()
    w = Window.partitionBy("order_id")
    want = df.withColumn("_rows", F.count(F.lit(1)).over(w))
    assert salted.select("row_pos", "_rows").exceptAll(want.select("row_pos", "_rows")).count() == 0


def test_customer_stats_match_windows(spark):
    df = skewed(spark).withColumn("order_id", F.when(F.col("row_pos") % 7 == 0, None)
                                  .otherwise(F.col("order_id")))
    got = attach_customer_stats(df, "customer_id", "customer_name", "order_id", "conflict", "n")
    w = Window.partitionBy("customer_id")
    want = df.withColumns({
        "conflict": F.when(F.col("customer_id").isNull(), False).otherwise(
            F.coalesce(F.min("customer_name").over(w) != F.max("customer_name").over(w), F.lit(False))),
        "n": F.when(F.col("customer_id").isNotNull(), F.count("order_id").over(w))})
    cols = ["row_pos", "conflict", "n"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0


def test_surrogate_key_is_gapless_and_wide(spark):
    df = spark.range(0, 300_000, 3).select(F.col("id").alias("row_pos"))
    out = add_surrogate_key(df, "row_pos", "uid", bucket_rows=4096)
    rows = out.withColumn("n", F.substring("uid", 4, 20).cast("long"))
    agg = rows.agg(F.min("n"), F.max("n"), F.count_distinct("uid"), F.count("*")).first()
    assert tuple(agg) == (1, 100_000, 100_000, 100_000)
    assert rows.where("row_pos = 299997").first()["uid"] == "ROW100000"
    assert rows.where("row_pos = 0").first()["uid"] == "ROW00001"
    w = Window.orderBy("row_pos")
    bad = rows.withColumn("r", F.row_number().over(w)).where("r != n").count()
    assert bad == 0


def test_drop_exact_duplicates_keeps_least_position(spark):
    df = spark.createDataFrame(
        [(5, "a", None, float("nan")), (2, "a", None, float("nan")), (3, "a ", None, 1.0),
         (4, "a", "x", 1.0), (1, "a ", None, 1.0)], "row_pos long, s string, t string, v double")
    got = sorted(r["row_pos"] for r in drop_exact_duplicates(df, ["s", "t", "v"], "row_pos")
                 .collect())
    assert got == [1, 2, 4]


def test_rows_without_a_key_spread_over_tasks(spark):
    """A quarter of the rows has no customer; the shuffle join deals them to many tasks."""
    from tablecare.operators import keys
    df = spark.range(8000).select(
        F.col("id").alias("row_pos"),
        F.when(F.col("id") % 4 > 0, F.concat(F.lit("C"), F.col("id") % 500)).alias("customer_id"))
    stats = df.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("*").alias("_rows"))
    names = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    old = [spark.conf.get(n) for n in names]
    try:
        spark.conf.set(names[0], "false")
        spark.conf.set(names[1], "-1")
        joined = keys.attach_key_stats(df, stats, ["customer_id"], "_rows")
        per_task = [r["count"] for r in joined.where("customer_id IS NULL")
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for n, v in zip(names, old):
            spark.conf.set(n, v)
    assert sum(per_task) == 2000 and len(per_task) == 8 and max(per_task) < 400


def test_extra_columns_are_carried_and_tell_rows_apart(spark, data_dir):
    """Two made-up columns beside the known ones: rows that differ there are no copies."""
    import os
    from tablecare.plans import pipeline
    from tablecare.sources.tables import order_rows
    raw = order_rows(spark, os.path.join(data_dir, "sf0.001"))
    twice = raw.withColumn("discount", F.lit(0.1)).unionByName(
        raw.withColumns({"discount": F.lit(0.2), "row_pos": F.col("row_pos") + 1_000_000}))
    got = pipeline.enrich_order_rows(twice)
    assert got.columns[-1] == "discount"
    assert got.count() == 2 * pipeline.enrich_order_rows(raw).count()
