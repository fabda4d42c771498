"""Scalar and boundary cases of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecare.functions.dates import calendar_columns, parse_date
from tablecare.functions.numeric import band, plain_decimal_text, round_half_even, total_mismatch
from tablecare.functions.text import clean_text, nullify, title_case, trim_outer
from tablecare.spec import AGE_BANDS, SALES, SENTINEL_TEXTS


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("wrap", ["\t", "\n", " ", "　", "\u001f", "\u0085", "  \r "])
def test_trim_strips_unicode_white_space(spark, wrap):
    assert one_col(spark, [f"{wrap}a{wrap}"], "string", trim_outer) == ["a"]


def test_trim_keeps_inner_space_and_zero_width(spark):
    assert one_col(spark, ["a  b", "​a", None, "   "], "string", trim_outer) == \
        ["a  b", "​a", None, ""]


def test_nullify_is_case_sensitive(spark):
    got = one_col(spark, ["nan", "None", "", "NONE", "NaN", "Unknown"], "string",
                  lambda c: nullify(c, SENTINEL_TEXTS))
    assert got == [None, None, None, "NONE", "NaN", "Unknown"]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = one_col(spark, ["t-shirt", "o'neil", "men's", "4k TV", "a_b", "éCOLE", None, ""],
                  "string", title_case)
    assert got == ["T-Shirt", "O'Neil", "Men'S", "4K Tv", "A_B", "École", None, ""]


def test_texts_let_through_equal_the_full_steps(spark):
    """Made-up texts at the edge of what cleaning lets through without its full steps."""
    texts = ["Ann", "Ann Lee", "Ann  Lee", "Ann lee", "AnN", "A B C D E F G H I", "a b c d e f g h i", "None", "Nan", "nan",
             " None", "Ann\n", "\nAnn", "Ann\u3000", "\u00c9cole", "T-Shirt", "x", "", " ", "a\nb", None]
    got = one_col(spark, texts, "string", lambda c: clean_text(c, SENTINEL_TEXTS, True))
    assert got == ["Ann", "Ann Lee", "Ann  Lee", "Ann Lee", "Ann", "A B C D E F G H I", "A B C D E F G H I", None, "Nan", None,
                   None, "Ann", "Ann", "Ann", "\u00c9cole", "T-Shirt", "X", None, None, "A\nB", None]


def test_parse_date_is_strict(spark):
    got = one_col(spark, ["2025-2-5", "2025-02-30", "25/02/2025", "2025", "2025-02-25 10:00:00",
                          "", " 2025-02-05", "2024-02-29", None, "2025-02-05\n"], "string", parse_date)
    assert got == [dt.date(2025, 2, 5), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_calendar_names_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 4),), (dt.date(2025, 4, 7),), (None,)], "d date")
    rows = df.select(*[v.alias(k) for k, v in calendar_columns(F.col("d"), SALES.out).items()]) \
        .collect()
    assert tuple(rows[0]) == (2025, 1, "January", 1, "Saturday", True)
    assert tuple(rows[1]) == (2025, 4, "April", 2, "Monday", False)
    assert tuple(rows[2]) == (None, None, None, None, None, False)


def test_rounding_is_binary_half_even(spark):
    assert one_col(spark, [0.125, 1.015, 0.545, 0.575], "double",
                   lambda c: round_half_even(c, 2)) == [0.12, 1.01, 0.55, 0.57]


def test_tolerance_in_binary_floats(spark):
    df = spark.createDataFrame([(1, 100.0, 100.01), (1, 10.0, 10.01), (1, None, 5.0),
                                (1, float("nan"), 5.0), (None, 2.0, 9.0)],
                               "q long, p double, t double")
    got = [r[0] for r in df.select(total_mismatch("q", "p", "t")).collect()]
    assert got == [True, False, False, False, False]


def test_age_bands_are_right_closed(spark):
    got = one_col(spark, [17, 18, 25, 26, 46, 55, 65, 66, None], "long",
                  lambda c: band(c, AGE_BANDS))
    assert got == [None, "18-25", "18-25", "26-35", "46-55", "46-55", "56-65", None, None]


def test_plain_decimal_round_trips(spark):
    values = [19808390.0, 1.0e-5, 123.45, -2.5e10, 1.7976931348623157e308, 5e-324, 0.0, None]
    got = one_col(spark, values, "double", plain_decimal_text)
    for v, text in zip(values, got):
        if v is None:
            assert text is None
        else:
            assert "E" not in text and float(text) == v


def test_flag_missing_and_truncate(spark):
    from tablecare.operators.clean import flag_missing, truncate_to_int
    df = spark.createDataFrame([(41.9, "a"), (float("nan"), None), (-1.5, "b"), (None, "c")],
                               "age double, city string")
    out = truncate_to_int(flag_missing(df, ["age", "city"]), ["age"]).collect()
    assert [(r["age"], r["age_was_missing"], r["city_was_missing"]) for r in out] == \
        [(41, False, False), (None, True, True), (-1, False, False), (None, True, False)]


def test_title_case_leaves_symbols_alone(spark):
    df = spark.createDataFrame([("5 ⅷ",), ("2Ⅳ",), ("ⓐbc",)], "t string")
    assert [r[0] for r in df.select(title_case("t")).collect()] == ["5 ⅷ", "2Ⅳ", "ⓐBc"]


def test_trimming_strips_every_white_space_character_without_a_pattern(spark):
    """Every character at both ends, against Java's White_Space property."""
    from tablecare.functions.text import trim_outer
    pattern = r"\A[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+\z"
    texts = [f"{chr(i)}{chr(i)}a{chr(i)}b{chr(i)}" for i in range(0x10000) if not 0xd800 <= i < 0xe000] + [" \u3000", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    trimmed = df.select("t", trim_outer("t").alias("got"))
    assert trimmed.where(~F.col("got").eqNullSafe(F.regexp_replace("t", pattern, ""))).count() == 0
    assert "regexp" not in trimmed._jdf.queryExecution().executedPlan().toString()
