"""The ten-row edge table: every cleaning and enrichment step on rows chosen to hit one
rule each (made-up rows written for this test)."""

from __future__ import annotations

import datetime as dt

import pytest

from tablecare.operators import profile as P
from tablecare.plans import pipeline
from tablecare.spec import SALES

SCHEMA = ("row_pos long, order_id string, order_date string, customer_id string, "
          "customer_name string, age double, gender string, city string, product string, "
          "category string, quantity long, unit_price double, total_sales double")
ROWS = [
    (1, "O1", "2025-01-04", "C1", "Ann", 25.0, "female", " new delhi ", "t-shirt", "apparel", 2, 50.0, 100.0),
    (2, "O1", "2025-01-04", "C1", "Ann", 25.0, "female", " new delhi ", "t-shirt", "apparel", 2, 50.0, 100.0),
    (3, "O1", "2025-01-04", "C1", "Ann ", 25.0, "Female", "New Delhi", "T-Shirt", "Apparel", 2, 50.0, 100.0),
    (4, "O2", "2025-02-30", "C2", "Bo", None, "MALE", None, "rice", "grocery", 3, 40.0, 999.0),
    (5, "O3", "2025-4-7", "C2", "bo", 26.0, "Male", " None ", "4k tv", "electronics", 1, 150.0, 150.005),
    (6, None, "2024-02-29", "C3", "Cy", 17.0, None, "pune", "rice", "grocery", 4, 50.0, None),
    (7, None, "2025-12-28", "C3", None, 65.0, "Male", "Unknown", "Rice", "Grocery", None, 50.0, 180.0),
    (8, "O4", None, None, "Di", 66.0, "Female", "  ", "Rice", "Grocery", 4, 50.0, 200.0),
    (9, "O5", "25/07/2025", None, "Ed", 45.9, "Male", "NONE", "Rice", "Grocery", 5, 50.0, 250.0),
    (10, "O6", "2025-07-01", "C4", "Ann", 35.0, "Female", "Pune", "Laptop", "Electronics", 10, 500.0, 5000.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def enriched(raw):
    return {r["row_pos"]: r.asDict() for r in pipeline.enrich_order_rows(raw).collect()}


def test_copies_removed_before_text_cleaning(enriched):
    assert sorted(enriched) == [1, 3, 4, 5, 6, 7, 8, 9, 10]


def test_cleaned_values(enriched):
    want = {
        1: ("ROW00001", dt.date(2025, 1, 4), "Ann", 25, "Female", "New Delhi", "T-Shirt", "Apparel", 100.0),
        3: ("ROW00002", dt.date(2025, 1, 4), "Ann", 25, "Female", "New Delhi", "T-Shirt", "Apparel", 100.0),
        4: ("ROW00003", None, "Bo", 30, "Male", "Unknown", "Rice", "Grocery", 120.0),
        5: ("ROW00004", dt.date(2025, 4, 7), "bo", 26, "Male", "Unknown", "4K Tv", "Electronics", 150.005),
        6: ("ROW00005", dt.date(2024, 2, 29), "Cy", 17, None, "Pune", "Rice", "Grocery", None),
        7: ("ROW00006", dt.date(2025, 12, 28), None, 65, "Male", "Unknown", "Rice", "Grocery", 180.0),
        8: ("ROW00007", None, "Di", 66, "Female", "Unknown", "Rice", "Grocery", 200.0),
        9: ("ROW00008", None, "Ed", 45, "Male", "None", "Rice", "Grocery", 250.0),
        10: ("ROW00009", dt.date(2025, 7, 1), "Ann", 35, "Female", "Pune", "Laptop", "Electronics", 5000.0),
    }
    cols = ["row_uid", "order_date", "customer_name", "age", "gender", "city", "product",
            "category", "total_sales"]
    for pos, values in want.items():
        assert tuple(enriched[pos][c] for c in cols) == values, pos


def test_features(enriched):
    want = {
        1: (2025, 1, "January", 1, "Saturday", "18-25", 2),
        3: (2025, 1, "January", 1, "Saturday", "18-25", 2),
        4: (None, None, None, None, None, "26-35", 2),
        5: (2025, 4, "April", 2, "Monday", "26-35", 2),
        6: (2024, 2, "February", 1, "Thursday", None, 0),
        7: (2025, 12, "December", 4, "Sunday", "56-65", 0),
        8: (None, None, None, None, None, None, None),
        9: (None, None, None, None, None, "36-45", None),
        10: (2025, 7, "July", 3, "Tuesday", "26-35", 1),
    }
    cols = ["order_year", "order_month", "order_month_name", "order_quarter", "order_weekday",
            "age_group", "customer_order_count"]
    for pos, values in want.items():
        assert tuple(enriched[pos][c] for c in cols) == values, pos


def test_flags(enriched):
    want = {
        "duplicate_order_id_flag": {1, 3, 6, 7},
        "age_was_missing": {4},
        "city_was_missing": {4, 5, 8},
        "customer_identity_flag": {4, 5},
        "total_sales_outlier_flag": {10},
        "is_weekend": {1, 3, 7},
        "high_value_order": {9, 10},
    }
    for flag, positions in want.items():
        assert {p for p, r in enriched.items() if r[flag]} == positions, flag
        assert all(r[flag] is not None for r in enriched.values())


def test_audit(raw):
    got = {r["step"]: (r["rows_affected"], r["fill_value"])
           for r in pipeline.cleaning_audit(raw).collect()}
    assert got == {
        "duplicate_rows_dropped": (1, None), "duplicate_order_id_rows": (4, None),
        "ages_filled": (1, "30"), "cities_filled": (3, "Unknown"),
        "identity_conflict_rows": (2, None), "totals_repaired": (1, None),
        "total_sales_outliers": (1, None)}


def test_statistics(raw):
    p = pipeline.prepare(raw)
    assert p.stats.median_age == 30.5
    assert (p.stats.total_q1, p.stats.total_q3) == (115.0, 212.5)
    assert (p.stats.lower_fence, p.stats.upper_fence) == (-31.25, 358.75)


def test_absent_column_fails_before_work(raw):
    with pytest.raises(ValueError, match="category"):
        pipeline.enrich_order_rows(raw.drop("category"))


def test_extra_column_passes_profile(raw):
    got = P.profile(raw.drop("category"), SALES,
                    data_cols=[c for c in SALES.business if c != "category"]).collect()
    assert {r["metric"] for r in got} >= {"rows", "outliers"}


def test_absurd_age_does_not_fail_the_job(spark):
    rows = [(1, "O1", "2025-01-01", "C1", "A", 1e20, "F", "X", "P", "C", 1, 1.0, 1.0),
            (2, "O2", "2025-01-02", "C2", "B", 30.0, "F", "X", "P", "C", 1, 1.0, 1.0)]
    out = {r["row_pos"]: r["age"] for r in
           pipeline.clean_order_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: None, 2: 30}


def test_empty_table(spark):
    out = pipeline.enrich_order_rows(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0 and len(out.columns) == 28
    assert {r["step"]: r["rows_affected"] for r in
            pipeline.cleaning_audit(spark.createDataFrame([], SCHEMA)).collect()} == {
        "duplicate_rows_dropped": 0, "duplicate_order_id_rows": 0, "ages_filled": 0,
        "cities_filled": 0, "identity_conflict_rows": 0, "totals_repaired": 0,
        "total_sales_outliers": 0}


def test_one_row_and_all_ages_missing(spark):
    rows = [(1, "O1", "2025-01-01", "C1", "A", None, "f", "x", "p", "c", 2, 1.5, 3.0)]
    out = pipeline.enrich_order_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["age"], r["age_was_missing"], r["age_group"], r["row_uid"],
            r["total_sales_outlier_flag"], r["high_value_order"], r["customer_order_count"]) == \
        (None, True, None, "ROW00001", False, False, 1)


def test_numbering_needs_an_integer_key(spark):
    from tablecare.operators.keys import add_surrogate_key
    with pytest.raises(ValueError, match="integer order key"):
        add_surrogate_key(spark.createDataFrame([("a",)], "k string"), "k", "uid")
