"""Streaming jobs restart from their checkpoint without losing or double-counting rows
(order rows here are made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablecare.streaming import jobs as S

SCHEMA = ("row_pos long, src_file string, src_row long, loaded_at timestamp_ntz, "
          "order_id string, order_date string, customer_id string, customer_name string, "
          "age double, gender string, city string, product string, category string, "
          "quantity long, unit_price double, total_sales double")


def rows(start, n, date, load):
    return [(start + i, "f", i, load, f"O{i % 3}", date, "C1", "Ann", 30.0, "F", "X", "P", "C",
             2, 10.0, 20.0 if i % 4 else 25.0) for i in range(n)]


def write(spark, folder, name, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_daily_revenue_restarts_without_double_counting(spark, tmp_path):
    import datetime as dt
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2025, 1, 10)
    first = rows(0, 8, "2025-01-01", t)
    second = rows(100, 6, "2025-01-01", t) + rows(200, 5, "2025-01-02", t)
    write(spark, src, "a", first)
    schema = spark.createDataFrame([], SCHEMA).schema
    S.run_update_stream(S.daily_revenue(S.order_stream(spark, src + "/*", schema=schema)),
                        sink, ckpt).awaitTermination()
    write(spark, src, "b", second)
    # Restart with the same checkpoint: only the new file is read.
    S.run_update_stream(S.daily_revenue(S.order_stream(spark, src + "/*", schema=schema)),
                        sink, ckpt).awaitTermination()
    got = {r["order_date"].isoformat(): (r["order_rows"], r["revenue"])
           for r in S.latest_per_key(spark, sink, ["order_date"]).collect()}
    # Every total of 25 mismatches 2 x 10 and is repaired to 20.
    assert got == {"2025-01-01": (14, 280.0), "2025-01-02": (5, 100.0)}


def test_first_arrivals_are_emitted_once_across_a_restart(spark, tmp_path):
    import datetime as dt
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2025, 1, 10)
    base = rows(0, 4, "2025-01-01", t)
    # Rows 0 to 2 get a copy in the same file, under a greater position.
    write(spark, src, "a", [(r[0] + 500,) + r[1:] for r in base[:3]] + base)
    schema = spark.createDataFrame([], SCHEMA).schema
    run = lambda: S.run_first_arrivals(S.order_stream(spark, src + "/*", schema=schema),
                                       sink, ckpt).awaitTermination()
    # A first attempt that stopped half-way has left one of the rows.
    spark.createDataFrame([(1,)], "row_pos long").write.parquet(os.path.join(sink, "_batch=0"))
    run()
    resent = [(r[0] + 1000,) + r[1:] for r in base[:2]]
    write(spark, src, "b", resent + [(2000,) + rows(0, 1, "2025-01-02", t)[0][1:]])
    run()
    run()
    assert sorted(r["row_pos"] for r in spark.read.parquet(sink).collect()) == [0, 1, 2, 3, 2000]


def test_identity_alerts_are_raised_once_across_a_restart(spark, tmp_path):
    import datetime as dt
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    schema = spark.createDataFrame([], SCHEMA).schema

    def arrive(name, *orders):
        """Orders as (position, day of loading, customer, name); all made up."""
        write(spark, src, name, [(p, "f", p, dt.datetime(2025, 1, day), f"O{p}", "2025-01-01", c, n, 30.0, "F",
                                  "X", "P", "C", 2, 10.0, 20.0) for p, day, c, n in orders])
        S.run_append_stream(S.identity_alerts(S.order_stream(spark, src + "/*", schema=schema)),
                            sink, ckpt).awaitTermination()

    # C1 has its second name in the first file, C2 only in the second, C3 never; C4's rows stand in
    # another order than they were loaded.
    arrive("a", (1, 1, "C1", "Ann"), (2, 2, "C1", " Ann "), (3, 3, "C1", "ann"), (4, 3, "C1", "Eve"), (5, 1, "C2", "Bo"),
           (6, 1, "C3", "Cy"), (7, 1, "C3", None), (8, 1, "C3", "nan"), (9, 1, None, "Di"), (10, 1, None, "Ed"),
           (11, 5, "C4", "Late"), (12, 4, "C4", "Soon"))
    arrive("b", (20, 10, "C1", "Zoe"), (21, 10, "C2", "Bo"), (23, 11, "C2", "Joe"), (22, 11, "C2", "Jo"), (24, 11, "C3", "Cy "))
    arrive("c", (30, 20, "C2", "Kim"), (31, 20, "C1", "Ann"), (32, 20, "C5", "Flo"))
    got = sorted((r["customer_id"], r["first_name"], r["new_name"], r["row_pos"], r["loaded_at"].day)
                 for r in spark.read.parquet(sink).collect())
    assert got == [("C1", "Ann", "ann", 3, 3), ("C2", "Bo", "Jo", 22, 11), ("C4", "Soon", "Late", 11, 5)]


def test_identity_alerts_keep_customers_in_shared_groups(spark, tmp_path):
    """A call and a state row per customer would take hours for millions of customers."""
    import datetime as dt
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    base = rows(0, 3000, "2025-01-01", dt.datetime(2025, 1, 10))
    write(spark, src, "a", [r[:6] + (f"C{i % 1500}", "Eve" if i == 2999 else "Ann") + r[8:] for i, r in enumerate(base)])
    schema = spark.createDataFrame([], SCHEMA).schema
    query = S.run_append_stream(S.identity_alerts(S.order_stream(spark, src + "/*", schema=schema)), sink, ckpt)
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert states and max(states) <= S.ALERT_GROUPS
    assert [tuple(r)[:4] for r in spark.read.parquet(sink).collect()] == [("C1499", "Ann", "Eve", 2999)]


def test_watermark_drops_rows_older_than_the_bound(spark, tmp_path):
    import datetime as dt
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    t = dt.datetime(2025, 3, 1)
    schema = spark.createDataFrame([], SCHEMA).schema
    run = lambda: S.run_update_stream(
        S.daily_revenue_watermarked(S.order_stream(spark, src + "/*", schema=schema), 30),
        sink, ckpt).awaitTermination()
    write(spark, src, "a", rows(0, 3, "2025-03-01", t) + rows(5, 1, "2052-03-01", t))
    run()
    write(spark, src, "b", rows(10, 2, "2025-01-01", t) + rows(20, 2, "2025-02-20", t))
    run()
    got = {r["order_date"].isoformat(): r["order_rows"]
           for r in S.sum_load_days(S.latest_per_key(spark, sink, ["load_day", "order_date"]))
           .collect()}
    # A row dated far in the future makes no later row late.
    assert got == {"2025-03-01": 3, "2052-03-01": 1, "2025-02-20": 2}
