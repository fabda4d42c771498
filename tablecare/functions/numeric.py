"""Numeric expressions: missing-value handling, rounding, totals and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column, is_float: bool = True) -> Column:
    """The value with NaN turned into NULL, so NULL is the only missing marker.

    Spark sorts NaN above every number and counts it in aggregates, while a missing value
    must be skipped by statistics and comparisons.
    """
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double")) if is_float else col


def is_missing(c: str | Column, is_float: bool) -> Column:
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_float else col.isNull()


def float_columns(df) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}


def round_half_even(x: Column, scale: int = 2) -> Column:
    """Round in binary floating point as ``rint(x * 10**scale) / 10**scale``.

    ``F.round`` and ``F.bround`` work in decimal and give 1.02 for 1.015; this gives 1.01.
    """
    f = float(10 ** scale)
    return F.rint(x * F.lit(f)) / F.lit(f)


def recomputed_total(quantity: str | Column, price: str | Column, scale: int = 2) -> Column:
    """Quantity times unit price rounded to ``scale`` places, NULL when an operand is missing."""
    q = present(_col(quantity).cast("double"))
    p = present(price)
    return round_half_even(q * p, scale)


def total_mismatch(quantity: str | Column, price: str | Column, total: str | Column,
                   scale: int = 2, tol: float = 0.01) -> Column:
    """True when all three operands are present and the total is off by more than ``tol``."""
    r = recomputed_total(quantity, price, scale)
    return F.coalesce(F.abs(r - present(total)) > F.lit(tol), F.lit(False))


def repaired_total(quantity: str | Column, price: str | Column, total: str | Column,
                   scale: int = 2, tol: float = 0.01) -> Column:
    """The recomputed total on mismatching rows; every other row keeps its value."""
    return F.when(total_mismatch(quantity, price, total, scale, tol),
                  recomputed_total(quantity, price, scale)).otherwise(_col(total))


def band(c: str | Column, bands) -> Column:
    """Label of the right-closed band ``(lo, hi]`` holding the value; NULL outside all bands."""
    col = _col(c)
    expr = None
    for lo, hi, label in bands:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def plain_decimal_text(c: str | Column) -> Column:
    """A double as plain decimal text that parses back to the same double (no exponent).

    Spark prints large and small doubles as ``1.2345E7``; the mantissa digits are shifted
    by the exponent instead. NaN and infinities keep Spark's spelling; NULL stays NULL.
    """
    s = _col(c).cast("string")
    pattern = r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3))
    point = F.length(F.regexp_extract(s, pattern, 2)) + \
        F.regexp_extract(s, pattern, 4).cast("int")
    n = F.length(digits)
    plain = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point > 0, F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                  F.substr(digits, point + 1)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    )
    return F.when(s.rlike(pattern), F.concat(sign, plain)).otherwise(s)
