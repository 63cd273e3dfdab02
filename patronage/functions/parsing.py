"""Strict parsing of strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from patronage.sources.schemas import DATE, INT, MONEY, TEXT, TIME

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_HOURS_MINUTES_PATTERN}:[0-5][0-9]"

# A cast alone is too lenient: it trims whitespace, accepts "2026-1-9" and "1e3", and drops extra decimal places.
_PATTERNS_BY_TYPE = {
    DATE: _DATE_PATTERN,
    TIME: _TIMESTAMP_PATTERN,
    INT: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:\.[0-9]{1,2})?",
}


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    return F.when(
        _matches_pattern(text, _PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset as a UTC ``timestamp_ntz``; other input yields null."""
    pattern = (
        rf"{_TIMESTAMP_PATTERN}(?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOURS_MINUTES_PATTERN})"
    )
    # Strip the offset first: a cast to timestamp_ntz ignores it, but rejects offsets beyond 18 hours.
    local_ts = F.left(text, F.length(text) - 6).try_cast(TIME)
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    utc_ts = F.when(text.endswith("Z"), text.try_cast(TIME)).when(
        text.endswith("+00:00"), local_ts
    )
    return F.when(_matches_pattern(text, pattern), utc_ts.otherwise(local_ts - offset))
