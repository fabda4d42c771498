"""Properties of the analysis table that hold for any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecare.functions.numeric import total_mismatch
from tablecare.plans import pipeline
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return order_rows(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def table(raw):
    return pipeline.enrich_order_rows(raw)


def test_only_copy_removal_changes_the_row_count(raw, table):
    distinct = raw.select(*SALES.business).distinct().count()
    assert table.count() == distinct


def test_row_uid_unique_and_gapless(table):
    n = F.substring("row_uid", 4, 20).cast("long")
    got = table.agg(F.count("*"), F.count_distinct("row_uid"), F.min(n), F.max(n)).first()
    assert got[0] == got[1] == got[3] and got[2] == 1


def test_flags_never_null(table):
    flags = list(SALES.flags) + [SALES.out["weekend"], SALES.out["high_value"]]
    nulls = table.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in flags]).first()
    assert all(v == 0 for v in nulls)


def test_no_mismatch_after_repair(table):
    left = table.agg(F.count_if(total_mismatch(SALES.quantity, SALES.unit_price,
                                               SALES.total_sales))).first()[0]
    assert left == 0


def test_partitioning_changes_nothing(raw, table):
    again = pipeline.enrich_order_rows(raw.repartition(7, "customer_id"))
    assert again.exceptAll(table).count() == 0 and table.exceptAll(again).count() == 0
