"""Date parsing and calendar features as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text must be a four-digit year, a month and a day of one or two digits each.
STRICT_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "yyyy-M-d") -> Column:
    """Parse year-month-day text to a date; anything else becomes NULL.

    The shape test rejects spaces, times and short or long years, which the formatter
    alone would accept. Impossible days such as 30 February are rejected. A value that is
    already a date passes through. The default format is what a cast reads, which is faster
    than a formatter.
    """
    text = _col(c).cast("string")
    date = text.try_cast("date") if fmt == "yyyy-M-d" else F.try_to_date(text, fmt)
    return F.when(text.rlike(STRICT_DATE_SHAPE), date)


def is_valid_date_text(c: str | Column, fmt: str = "yyyy-M-d") -> Column:
    """True for present text accepted by :func:`parse_date`, false otherwise."""
    return F.coalesce(parse_date(c, fmt).isNotNull(), F.lit(False))


def month_name(d: Column) -> Column:
    """Full English month name ('January'); ``monthname`` would abbreviate."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English day name ('Monday'); ``dayname`` would abbreviate."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; false for a missing date. ``weekday`` counts Monday as 0."""
    return F.coalesce(F.weekday(d) >= 5, F.lit(False))


def calendar_columns(d: Column, names: dict) -> dict[str, Column]:
    """Year, month, month name, quarter, weekday name and weekend flag of a date column."""
    return {
        names["year"]: F.year(d),
        names["month"]: F.month(d),
        names["month_name"]: month_name(d),
        names["quarter"]: F.quarter(d),
        names["weekday"]: weekday_name(d),
        names["weekend"]: is_weekend(d),
    }
