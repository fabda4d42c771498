"""Forecasts, baskets, customer scores and conflicting names: on rows made up to hit single rules, and
on whole tables where a property or plain Python tells what is right."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecare.operators.quantiles import values_at_ranks
from tablecare.plans import baskets, customers, forecasts, master_data, pipeline
from tablecare.sources.tables import order_rows

D = dt.date


def sales(spark, rows):
    return spark.createDataFrame(rows, "category string, order_date date, quantity long")


def test_forecast_of_steady_sales_is_steady(spark):
    """Made-up sales: ten pieces each month, and a category that starts within the held-out months."""
    months = [D(2023 + i // 12, i % 12 + 1, 15) for i in range(15)]
    rows = [("Toys", m, 10) for m in months] + [("New", months[-1], 7), (None, months[0], 9), ("Toys", None, 9), ("Toys", months[0], None)]
    got = {(r["category"], r["month"]): (r["held_out"], r["units"], r["forecast"])
           for r in forecasts.monthly_forecast(sales(spark, rows)).collect()}
    want = [D(2024, m, 1) for m in range(1, 7)]
    assert sorted(got) == [(c, m) for c in ("New", "Toys") for m in want]
    for m in want:
        held_out = m <= D(2024, 3, 1)
        assert got["Toys", m] == (held_out, 10 if held_out else None, pytest.approx(10))
    assert [got["New", m][:2] for m in want[:3]] == [(True, 0), (True, 0), (True, 7)]
    assert [got["New", m][2] for m in want[:3]] == [0, 0, 0] and got["New", want[3]][2] > 0


def test_forecast_learns_the_season(spark):
    rows = [("Toys", D(y, m, 1), 100 if m == 12 else 10) for y in range(2010, 2024) for m in range(1, 13)][:-1]
    got = {r["month"]: r["forecast"] for r in forecasts.monthly_forecast(sales(spark, rows)).collect()}
    assert got[D(2023, 12, 1)] > 3 * got[D(2024, 1, 1)]


@pytest.mark.parametrize("months,rows", [(0, 0), (3, 0), (4, 6)])
def test_forecast_needs_a_month_to_learn_from(spark, months, rows):
    frame = sales(spark, [("Toys", D(2024, 1 + i, 3), -5) for i in range(months)])
    got = forecasts.monthly_forecast(frame)
    assert got.dtypes == [("category", "string"), ("month", "date"), ("held_out", "boolean"), ("units", "bigint"), ("forecast", "double")]
    assert [r["forecast"] for r in got.collect()] == [0] * rows


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecast_is_close_to_what_was_sold(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = [r for r in forecasts.forecast_demand_by_category(spark, folder).collect() if r["held_out"]]
    first_held_out = min(r["month"] for r in rows)
    table = pipeline.cleaned_rows(order_rows(spark, folder)).dropna(subset=["category", "order_date", "quantity"])
    start = table.agg(F.min("order_date")).first()[0]
    months = (first_held_out.year - start.year) * 12 + first_held_out.month - start.month
    mean = {r[0]: r[1] / months for r in table.where(F.col("order_date") < first_held_out)
            .groupBy("category").agg(F.sum("quantity")).collect()}
    error = sum(abs(r["forecast"] - r["units"]) for r in rows)
    assert error <= 1.1 * sum(abs(mean.get(r["category"], 0) - r["units"]) for r in rows)


def test_pairs_of_large_baskets(spark):
    """Made-up baskets, one of them longer than several blocks."""
    names = [f"p{i:03d}" for i in range(3 * baskets.BLOCK + 1)]
    sold = {("A", 1): names, ("A", 2): names[:2], ("B", 1): names[:2], ("C", 1): names[5:6], ("C", 2): names[-2:]}
    rows = [(c, D(2024, 1, d), p) for (c, d), products in sold.items() for p in products * 2]
    rows += [(None, D(2024, 1, 1), "p001"), ("A", None, "p001"), ("A", D(2024, 1, 1), None)]
    got = baskets.bought_together(spark.createDataFrame(rows, "customer_id string, order_date date, product string")).collect()
    one = Counter(p for products in sold.values() for p in products)
    both = Counter(pair for products in sold.values() for pair in itertools.combinations(products, 2))
    assert len(got) == len(both)
    assert {tuple(r)[:5]: r["lift"] for r in got} == {
        (a, b, n, one[a], one[b]): pytest.approx(n * len(sold) / one[a] / one[b]) for (a, b), n in both.items()}


@pytest.mark.parametrize("n", [0, 1, 4, 5, 23])
def test_scores_count_those_who_do_worse(spark, n):
    values = [i * i % 7 for i in range(n)]
    frame = spark.createDataFrame(list(enumerate(values)), "id long, value long")
    got = {r["id"]: r["score"] for r in customers.scored(frame, {"score": F.col("value")}).collect()}
    assert got == {i: 1 + 5 * sum(w < v for w in values) // n for i, v in enumerate(values)}


@pytest.mark.parametrize("most", [2_000_000, 10])
def test_values_at_ranks(spark, most):
    values = sorted([5.0] * 60 + [i / 3 for i in range(40)])
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    assert values_at_ranks(frame, ["v"], [0, 13, 50, 99], 100, most) == {"v": [values[i] for i in (0, 13, 50, 99)]}


def test_conflicting_names_agree_with_the_flag(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    flagged = pipeline.enrich_order_rows(order_rows(spark, folder)).where("customer_identity_flag and customer_name is not null")
    got = master_data.identity_conflict_names(spark, folder).collect()
    assert sum(r["order_rows"] for r in got) == flagged.count()
    assert min(Counter(r["customer_id"] for r in got).values()) >= 2
