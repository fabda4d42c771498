"""Reports over time, deliveries and columns, against plain Python over the cleaned rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablecare.plans import pipeline, profile_jobs, reports, sketches
from tablecare.sources.tables import order_rows

D = dt.date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw(spark, folder):
    return order_rows(spark, folder)


@pytest.fixture(scope="module")
def table(raw):
    return pipeline.enrich_order_rows(raw).collect()


def missing(v):
    return v is None or isinstance(v, float) and math.isnan(v)


def value(r):
    return 0 if missing(r["total_sales"]) else r["total_sales"]


def test_subtotals(spark, folder, table):
    want = defaultdict(lambda: [0, 0.0])
    for r in table:
        for period in (True, False):
            for category in (True, False):
                for city in (True, False):
                    cell = want[period, category, city, *((r["order_year"], r["order_quarter"]) if period else (None, None)),
                                r["category"] if category else None, r["city"] if city else None]
                    cell[0] += 1
                    cell[1] += value(r)
    got = reports.revenue_subtotals(spark, folder)
    assert got.columns == ["by_period", "by_category", "by_city", "order_year", "order_quarter", "category", "city",
                           "order_rows", "revenue"]
    got = got.collect()
    assert len(got) == len(want)
    assert {tuple(r)[:7]: list(r)[7:] for r in got} == {k: [n, pytest.approx(v)] for k, (n, v) in want.items()}


def alerts_by_hand(rows):
    sales = defaultdict(float)
    for category, day, total in rows:
        sales[category, day] += total
    days = [min(d for _, d in sales) + dt.timedelta(i) for i in range((max(d for _, d in sales) - min(d for _, d in sales)).days + 1)]
    out = {}
    for category in {c for c, _ in sales}:
        daily = [sales.get((category, d), 0.0) for d in days]
        for i in range(28, len(days)):
            q1, q3 = np.quantile(daily[i - 28:i], [0.25, 0.75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            if daily[i] < low - 0.01 or daily[i] > high + 0.01:
                out[category, days[i]] = (pytest.approx(daily[i]), pytest.approx(low, abs=1e-6), pytest.approx(high, abs=1e-6),
                                          "low" if daily[i] < low else "high")
    return out


def test_revenue_alerts(spark, folder, table):
    want = alerts_by_hand([(r["category"], r["order_date"], value(r)) for r in table if r["category"] and r["order_date"]])
    got = reports.rolling_revenue_alerts(spark, folder).collect()
    assert want and {(r["category"], r["order_date"]): tuple(r)[2:] for r in got} == want


def test_a_day_without_sales_raises_an_alert(spark):
    """Made-up sales: steady for five weeks but for one empty and one busy day; the other category sold once."""
    rows = [("A", D(2025, 1, 1) + dt.timedelta(i), 100.0 + i % 3) for i in range(35) if i != 30] + [
        ("A", D(2025, 2, 3), 500.0), ("B", D(2025, 1, 1), 5.0)]
    frame = spark.createDataFrame(rows, "category string, order_date date, total_sales double")
    got = {(r["category"], r["order_date"]): r["kind"] for r in reports.daily_alerts(frame).collect()}
    assert got == {k: v[3] for k, v in alerts_by_hand(rows).items()}
    assert got == {("A", D(2025, 1, 31)): "low", ("A", D(2025, 2, 3)): "high"}


def same(a, b):
    return a == b or missing(a) and missing(b)


def test_customer_counts_from_summaries(spark, folder, raw, tmp_path):
    days = defaultdict(set)
    for r in raw.select("loaded_at", "customer_id").collect():
        days[r["loaded_at"].date()] |= {r["customer_id"]} - {None}
    got = sketches.customer_sketches_by_load_day(spark, folder, str(tmp_path / "sketches")).collect()
    near = lambda n: pytest.approx(n, rel=0.05)
    between = lambda a, b: len(set().union(*[c for d, c in days.items() if a <= d <= b]))
    assert {r["load_day"]: tuple(r)[1:] for r in got} == {
        d: (near(len(c)), near(between(d - dt.timedelta(29), d)), near(between(min(days), d))) for d, c in days.items()}
    stored = sketches.daily_sketches(raw, "customer_id")
    first, last = sorted(days)[2], sorted(days)[-2]
    assert sketches.distinct_between(stored, str(first), str(last)) == near(between(first, last))
    assert sketches.distinct_between(stored, "1900-01-01", "1900-01-02") == 0


def test_column_dependencies(spark, folder, table):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile_jobs.column_dependencies(spark, folder).collect()}
    assert len(got) == 132
    for a, b in got:
        pairs = Counter((r[a], r[b]) for r in table if not missing(r[a]) and not missing(r[b]))
        best = defaultdict(int)
        for (x, _), n in pairs.items():
            best[x] = max(best[x], n)
        rows = sum(pairs.values())
        assert got[a, b] == (rows, len(best), pytest.approx(1 - sum(best.values()) / rows, abs=1e-12)), (a, b)
