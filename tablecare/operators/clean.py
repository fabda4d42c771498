"""Row-level cleaning operators. Each returns a new DataFrame and keeps every row.

Operators that need a statistic of the whole column (median fill, IQR and quantile flags)
compute it exactly with a few distributed aggregates and embed it as a literal, so the
per-row work stays a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.functions.dates import calendar_columns, parse_date
from tablecare.functions.numeric import band, present, repaired_total, total_mismatch
from tablecare.functions.text import clean_text, nullify, title_case, trim_outer
from tablecare.operators.keys import require_columns
from tablecare.operators.quantiles import exact_quantile, exact_quantiles, iqr_fences, outside
from tablecare.spec import SENTINEL_TEXTS


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer Unicode white space (and U+001C-U+001F) from each text column."""
    require_columns(df, cols)
    return df.withColumns({c: trim_outer(c) for c in cols})


def nullify_sentinels(df: DataFrame, cols: Sequence[str],
                      tokens: Sequence[str] = SENTINEL_TEXTS) -> DataFrame:
    """Trim, then turn the exact placeholder texts (``nan``, ``None``, empty) into NULL."""
    require_columns(df, cols)
    return df.withColumns({c: nullify(trim_outer(c), tokens) for c in cols})


def title_case_text(df: DataFrame, cols: Sequence[str], recased: Sequence[str],
                    tokens: Sequence[str] = SENTINEL_TEXTS) -> DataFrame:
    """Trim and null out placeholders in ``cols``; also title-case those in ``recased``."""
    require_columns(df, cols)
    return df.withColumns({c: clean_text(c, tokens, c in recased) for c in cols})


def parse_dates(df: DataFrame, col: str, fmt: str = "yyyy-M-d") -> DataFrame:
    """Replace year-month-day text by a date; anything else becomes NULL, with no flag."""
    require_columns(df, [col])
    return df.withColumn(col, parse_date(col, fmt))


def flag_missing(df: DataFrame, cols: Sequence[str], suffix: str = "_was_missing") -> DataFrame:
    """A non-null flag per column, true where the value is missing (NULL, or NaN for
    floating columns). Set it before the column is filled."""
    from tablecare.functions.numeric import float_columns, is_missing
    require_columns(df, cols)
    floats = float_columns(df)
    return df.withColumns({f"{c}{suffix}": is_missing(c, c in floats) for c in cols})


def truncate_to_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole numbers, truncated toward zero (41.9 gives 41, -1.5 gives -1); NaN is NULL."""
    require_columns(df, cols)
    return df.withColumns({c: present(F.col(c).cast("double")).try_cast("long") for c in cols})


def impute_median(df: DataFrame, col: str, flag: str) -> tuple[DataFrame, int | None]:
    """Flag missing values (NULL or NaN), fill them with the median of the present values,
    then truncate every value toward zero to a whole number.

    Returns the table and the stored fill value (the truncated median), None when no
    value is present (then values stay NULL and every flag is true).
    """
    require_columns(df, [col])
    median = exact_quantile(df, col, 0.5)
    fill = None if median is None else int(median)
    v = present(col)
    filled = F.coalesce(v, F.lit(median).cast("double")).try_cast("long")
    return df.withColumns({flag: v.isNull(), col: filled}), fill


def impute_constant(df: DataFrame, col: str, value, flag: str) -> DataFrame:
    """Flag NULL values and replace them by ``value``; other values stay as stored."""
    require_columns(df, [col])
    return df.withColumns({flag: F.col(col).isNull(),
                           col: F.coalesce(F.col(col), F.lit(value))})


def repair_totals(df: DataFrame, quantity: str, price: str, total: str, scale: int = 2,
                  tol: float = 0.01) -> DataFrame:
    """Overwrite totals off by more than ``tol`` from the rounded product; no flag."""
    require_columns(df, [quantity, price, total])
    return df.withColumn(total, repaired_total(quantity, price, total, scale, tol))


def flag_iqr_outliers(df: DataFrame, col: str, out: str, k: float = 1.5) -> DataFrame:
    """``out`` is true when the value lies strictly outside the ``k`` IQR fences."""
    require_columns(df, [col])
    q1, q3 = exact_quantiles(df, [col], [0.25, 0.75])[col]
    lo, hi = iqr_fences(q1, q3, k)
    return df.withColumn(out, outside(present(col), lo, hi))


def flag_above_quantile(df: DataFrame, col: str, out: str, q: float = 0.75) -> DataFrame:
    """``out`` is true when the value is strictly above the exact ``q`` quantile."""
    require_columns(df, [col])
    threshold = exact_quantile(df, col, q)
    if threshold is None:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, F.coalesce(present(col) > F.lit(threshold), F.lit(False)))


def add_calendar(df: DataFrame, date_col: str, names: dict) -> DataFrame:
    """Year, month, month name, quarter, weekday name and weekend flag of a date column."""
    require_columns(df, [date_col])
    return df.withColumns(calendar_columns(F.col(date_col), names))


def bin_values(df: DataFrame, col: str, out: str, bands) -> DataFrame:
    """Label of the right-closed band holding each value; NULL outside every band."""
    require_columns(df, [col])
    return df.withColumn(out, band(col, bands))
