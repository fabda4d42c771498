"""Queries whose result is a bound rather than a fixed value, checked by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecare.functions.numeric import present
from tablecare.plans import pipeline, master_data, reports
from tablecare.sources.tables import order_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def rank_ok(values: list[float], answer: float, p: float, tol: float = 0.01) -> bool:
    """The answer is a value of the column whose rank range lies within tol*n of p*n."""
    n = len(values)
    below = sum(v < answer for v in values)
    upto = sum(v <= answer for v in values)
    return upto > below and below - tol * n <= p * n <= upto + tol * n


def test_approx_distinct_within_five_percent(spark, folder):
    got = master_data.approx_distinct_customers(spark, folder).first()
    exact = order_rows(spark, folder).agg(F.count_distinct("customer_id"),
                                          F.count_distinct("customer_name")).first()
    assert abs(got[0] - exact[0]) <= 0.05 * exact[0]
    assert abs(got[1] - exact[1]) <= 0.05 * exact[1]


def test_approx_quartiles_rank_error(spark, folder):
    got = master_data.approx_total_quartiles(spark, folder).first()
    values = [r[0] for r in order_rows(spark, folder).select(present("total_sales"))
              .where(F.col("total_sales").isNotNull() & ~F.isnan("total_sales")).collect()]
    for p, v in zip((0.25, 0.5, 0.75), got):
        assert rank_ok(values, v, p)


def test_approx_median_age_rank_error(spark, folder):
    got = master_data.approx_median_age(spark, folder).first()[0]
    values = [r[0] for r in order_rows(spark, folder).select("age")
              .where(F.col("age").isNotNull() & ~F.isnan("age")).collect()]
    assert rank_ok(values, got, 0.5)


def test_frequent_order_ids_bounds(spark, folder):
    df = order_rows(spark, folder)
    n = df.count()
    exact = {r[0]: r[1] for r in df.where(F.col("order_id").isNotNull())
             .groupBy("order_id").count().collect()}
    got = {r[0]: r[1] for r in master_data.frequent_order_ids(spark, folder).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.0005 * n for k in got)


def test_review_sample(spark, folder):
    cleaned = pipeline.clean_order_rows(order_rows(spark, folder))
    sample = reports.review_sample_flagged_rows(spark, folder)
    rows = {(r["flag"], r["row_pos"]): r["row_uid"] for r in sample.collect()}
    truth = {r["row_pos"]: r for r in cleaned.collect()}
    for flag in ("duplicate_order_id_flag", "age_was_missing", "city_was_missing",
                 "customer_identity_flag", "total_sales_outlier_flag"):
        picked = [pos for (f, pos) in rows if f == flag]
        flagged = sum(1 for r in truth.values() if r[flag])
        assert len(picked) == min(100, flagged)
        assert all(truth[pos][flag] and truth[pos]["row_uid"] == rows[(flag, pos)]
                   for pos in picked)
