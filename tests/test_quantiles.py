"""Exact quantiles against NumPy, including the bracket-narrowing path and ties."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tablecare.operators.quantiles import exact_quantiles, neighbours_at

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def check(spark, values, max_bracket_rows=2_000_000):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    got = exact_quantiles(df, ["x"], PROBS, max_bracket_rows=max_bracket_rows)["x"]
    present = np.array([v for v in values if v is not None and not np.isnan(v)])
    if len(present) == 0:
        assert got == [None] * len(PROBS)
        return
    want = np.quantile(present, PROBS)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12), (got, want)


def test_known_quartiles(spark):
    check(spark, [1.0, 2.0, 3.0, 10.0, None, float("nan")])


def test_empty_and_single(spark):
    check(spark, [None, float("nan")])
    check(spark, [5.0])


def test_narrowing_with_ties(spark):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 50, 20_000).astype(float)) + list(rng.normal(size=5_000))
    check(spark, values, max_bracket_rows=500)


def test_narrowing_all_equal(spark):
    check(spark, [3.0] * 5000, max_bracket_rows=10)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)), min_size=0,
                max_size=60))
def test_random_lists(spark, values):
    check(spark, values, max_bracket_rows=8)


def test_neighbours_by_counting(spark):
    """Made-up values: one very common, some alike in all but the last digits, and the extremes of doubles."""
    values = [0.0] * 500 + [1.0, 1.0000000000000002, 1.0000000000000004, -1e308, 1e308, 5e-324, -0.5] + [7.5 + i / 97 for i in range(300)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for rank in (0, 1, 2, 3, 400, 501, 502, 503, 504, 505, 506, 700, len(values) - 2, len(values) - 1):
        assert neighbours_at(frame, rank, levels=7) == (ordered[rank], ordered[min(rank + 1, len(values) - 1)])


def test_common_value_in_a_wide_bracket(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(frame, ["v"], [0.02, 0.25, 0.5, 0.99], max_bracket_rows=10)["v"]
    assert got == pytest.approx(list(np.quantile(values, [0.02, 0.25, 0.5, 0.99])))
