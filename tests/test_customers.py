"""Master data, last known cities and order bursts, against plain Python over cleaned rows and on
rows made up to hit single rules."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from tablecare.plans import customers, pipeline
from tablecare.sources.tables import order_rows

D = dt.date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def table(spark, folder):
    return pipeline.enrich_order_rows(order_rows(spark, folder)).collect()


@pytest.fixture(scope="module")
def by_customer(table):
    out = defaultdict(list)
    for r in sorted((r for r in table if r["customer_id"] is not None and r["order_date"]),
                    key=lambda r: (r["order_date"], r["row_pos"])):
        out[r["customer_id"]].append(r)
    return out


def value(r):
    return 0 if r["total_sales"] is None or math.isnan(r["total_sales"]) else r["total_sales"]


def test_last_city_matches_brute_force(spark, folder, by_customer):
    want = {}
    for rows in by_customer.values():
        last = today = (None, None)
        day = None
        for r in rows:
            if r["order_date"] != day:
                last, day = today, r["order_date"]
            want[r["row_pos"]] = (r["customer_id"], day, r["city"], r["city_was_missing"], *last)
            if r["city"] != "Unknown":
                today = (r["city"], day)
    got = customers.city_from_earlier_order(spark, folder)
    assert got.columns == ["row_pos", "customer_id", "order_date", "city", "city_was_missing", "last_city", "last_city_date"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert any(w[4] for w in want.values())


def test_last_city_ties(spark):
    """Made-up orders of one customer: the greater position wins within a day, and only there."""
    rows = spark.createDataFrame([
        (9, "C", D(2025, 1, 1), "Pune"), (3, "C", D(2025, 1, 1), "Agra"), (12, "C", D(2025, 1, 1), "Unknown"),
        (1, "C", D(2025, 1, 2), "Unknown"), (2, "C", D(2025, 1, 9), "Delhi"), (4, "C", D(2025, 1, 9), "Unknown"),
        (5, "C", D(2026, 1, 1), "Unknown"), (6, "E", D(2025, 1, 5), "Unknown")],
        "row_pos long, customer_id string, order_date date, city string")
    got = {r["row_pos"]: (r["last_city"], r["last_city_date"]) for r in customers.last_known_city(rows).collect()}
    first, none = ("Pune", D(2025, 1, 1)), (None, None)
    assert got == {9: none, 3: none, 12: none, 1: first, 2: first, 4: first, 5: ("Delhi", D(2025, 1, 9)), 6: none}


def test_bursts_match_brute_force(spark, folder, by_customer):
    want = {}
    for customer, rows in by_customer.items():
        bursts = []
        for r in rows:
            if not bursts or (r["order_date"] - bursts[-1][-1]["order_date"]).days > 30:
                bursts.append([])
            bursts[-1].append(r)
        for i, b in enumerate(bursts):
            away = (b[0]["order_date"] - bursts[i - 1][-1]["order_date"]).days if i else None
            want[customer, i + 1] = (b[0]["order_date"], b[-1]["order_date"], len(b),
                                     pytest.approx(sum(map(value, b))), away)
    got = customers.customer_order_bursts(spark, folder)
    assert got.dtypes == [("customer_id", "string"), ("burst", "int"), ("first_order", "date"), ("last_order", "date"),
                          ("order_rows", "bigint"), ("revenue", "double"), ("days_away", "int")]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


RAW = ("row_pos long, order_id string, order_date string, customer_id string, customer_name string, age double, "
       "gender string, city string, product string, category string, quantity long, unit_price double, total_sales double")
