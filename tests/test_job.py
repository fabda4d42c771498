"""The end-to-end job publishes exactly the analysis table, and its side outputs agree
with the standalone profile, comparison and audit on the same input."""

from __future__ import annotations

import math
import os

import pytest
from tablecare.sources.tables import order_rows


ORDER_SCHEMA = ("row_pos long, src_file string, src_row long, loaded_at timestamp, "
                "order_id string, order_date string, customer_id string, customer_name string, "
                "age double, gender string, city string, product string, category string, "
                "quantity long, unit_price double, total_sales double")


def as_map(df, keys, value_cols):
    return {tuple(r[k] for k in keys): tuple(r[v] for v in value_cols) for r in df.collect()}


def close(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_register_gender_mismatches_finds_rows(spark, tmp_path):
    # Made-up order rows and register entries for this test.
    from tablecare.plans import master_data
    rows = [(1, "f", 1, None, "O1", "2025-01-01", "C1", "Ann", 30.0, " male ", "X", "P", "C", 1, 1.0, 1.0),
            (2, "f", 2, None, "O2", "2025-01-01", "C1", "Ann", 30.0, "FEMALE", "X", "P", "C", 1, 1.0, 1.0),
            (3, "f", 3, None, "O3", "2025-01-01", "C2", "Bo", 30.0, "Male", "X", "P", "C", 1, 1.0, 1.0),
            (4, "f", 4, None, "O4", "2025-01-01", "C3", "Cy", 30.0, None, "X", "P", "C", 1, 1.0, 1.0)]
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(str(tmp_path / "order_rows.parquet"))
    spark.createDataFrame([("C1", "Ann", "Female"), ("C2", "Bo", None), ("C3", "Cy", "Male")],
                          "customer_id string, customer_name string, gender string") \
        .write.parquet(str(tmp_path / "customer_register.parquet"))
    got = [tuple(r) for r in master_data.register_gender_mismatches(spark, str(tmp_path)).collect()]
    assert got == [(1, "C1", "Male", "Female")]
