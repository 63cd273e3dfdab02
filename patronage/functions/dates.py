"""Date and timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date | str | None) -> Column:
    """Return a date literal column. ``None`` yields a null date, which never satisfies a comparison."""
    return F.lit(value and str(value)).cast("date")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by :func:`to_month_index`."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def month_difference(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return to_month_index(later) - to_month_index(earlier)


def add_months_with_overflow(date_col: Column, months: int) -> Column:
    """Add months, overflowing excess days into the next month: December 31 minus six months is July 1.

    ``add_months`` would clamp to June 30. Adding two offsets in turn can differ from adding their sum.
    """
    return F.date_add(
        F.add_months(month_start(date_col), months), F.dayofmonth(date_col) - 1
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (later - earlier).cast("decimal(18,6)")


def iso_timestamp(moment: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601, with six fractional digits unless they are all zero."""
    text = F.translate(moment.cast("string"), " ", "T")
    return F.concat(
        F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text),
        F.lit("+00:00"),
    )
