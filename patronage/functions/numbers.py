"""Exact arithmetic and aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MASK_BITS = 64


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio of integers to the nearest integer, ties away from zero; null unless ``denominator`` > 0.

    Integer arithmetic detects ties such as 6.25 - 12.5 exactly, whereas floating-point error can miss them.
    """
    magnitude = F.call_function(
        "div", 2 * F.abs(numerator) + denominator, 2 * denominator
    )
    return F.when(
        denominator > 0, F.when(numerator < 0, -magnitude).otherwise(magnitude)
    )


def per_mille(part: Column, whole: Column) -> Column:
    return rounded_ratio(1000 * part, whole)


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded to one decimal place."""
    return per_mille(part, whole) / 10.0


def percentile_rank(row_count: Column, percentile: int) -> Column:
    """Return the nearest-rank position of a percentile: ``ceil(row_count * percentile / 100)``."""
    return F.call_function("div", row_count * percentile + 99, F.lit(100))


def inclusive_sequence(start: Column, end: Column) -> Column:
    """Return the integers or dates from ``start`` to ``end`` inclusive, or null if ``start`` exceeds ``end``."""
    return F.when(start <= end, F.sequence(start, end))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, for example the number of thresholds exceeded."""
    return sum([condition.cast("int") for condition in conditions], F.lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the values that satisfy the optional ``condition``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def bit(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set. Positions wrap at ``MASK_BITS``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def count_distinct_bits(mask: Column) -> Column:
    """Count the distinct bits set across a group's bitmasks.

    This is a distinct count for low-cardinality values. Unlike ``count_distinct`` or ``collect_set``, it
    buffers only one long per group, so it shares a single hash aggregate with other measures.
    """
    return F.coalesce(F.bit_count(F.bit_or(mask)), F.lit(0)).cast("long")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Call this last so money is summed and ranked exactly."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
