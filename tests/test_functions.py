"""Tests for column expressions against hand-computed expected values."""

import re
from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import floor

import pytest
from pyspark.sql import functions as F

from patronage.functions.dates import (
    iso_timestamp,
    to_month_index,
    from_month_index,
    seconds_between,
    add_months_with_overflow,
)
from patronage.functions.numbers import percent, rounded_ratio
from patronage.functions.parsing import parse_instant, parse_value
from patronage.functions.rules import DEFAULT_RULES, Rules, rfm_segment
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import DATE, INT, MONEY, TIME
from tests.support import day, moment


def assert_function_cases(spark, function, arg_types, cases):
    """Assert that ``function`` returns the expected value for each ``(*args, expected)`` case."""
    schema = ", ".join(
        f"argument_{index} {dtype}" for index, dtype in enumerate(arg_types)
    )
    input_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    results = input_df.select("*", function(*map(F.col, input_df.columns))).collect()
    assert list(map(tuple, results)) == cases


@pytest.mark.parametrize(
    ("start", "months", "expected"),
    [
        ("2025-12-31", -3, "2025-10-01"),
        ("2025-12-31", -6, "2025-07-01"),
        ("2025-08-31", -6, "2025-03-03"),
        ("2024-08-31", -6, "2024-03-02"),
        ("2025-12-15", -6, "2025-06-15"),
        ("2025-01-31", 1, "2025-03-03"),
    ],
)
def test_add_months_overflows_into_next_month(spark, start, months, expected):
    assert_function_cases(
        spark,
        lambda value: add_months_with_overflow(value, months),
        ["date"],
        [(day(start), day(expected))],
    )


def test_month_index_round_trips_to_month_start(spark):
    dates = map(day, ["0001-01-31", "1969-12-31", "2024-02-29", "9999-12-31"])
    assert_function_cases(
        spark,
        lambda value: from_month_index(to_month_index(value)),
        ["date"],
        [(d, d.replace(day=1)) for d in dates],
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = moment("2025-03-09T02:30:00.250")
    cases = [(dst_gap_time, moment("2025-03-09T01:30:00"), Decimal("3600.25"))]
    assert_function_cases(spark, seconds_between, ["timestamp_ntz"] * 2, cases)
    cases = [
        (dst_gap_time, "2025-03-09T02:30:00.250000+00:00"),
        (moment("2025-01-01"), "2025-01-01T00:00:00+00:00"),
    ]
    assert_function_cases(spark, iso_timestamp, ["timestamp_ntz"], cases)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    def expected_ratio(num, denom):
        return (
            (1 if num > 0 else -1) * floor(abs(Fraction(num, denom)) + Fraction(1, 2))
            if denom
            else None
        )

    cases = [
        (num, denom, expected_ratio(num, denom))
        for num in [*range(-30, 31), 2**60 + 1]
        for denom in range(9)
    ]
    assert_function_cases(spark, rounded_ratio, ["long", "long"], cases)


def test_percent_rounds_to_one_decimal(spark):
    cases = [
        (1, 16, 6.3),
        (-1, 16, -6.3),
        (2, 3, 66.7),
        (-700, 2001, -35.0),
        (-1, 5000, 0.0),
        (1, 0, None),
    ]
    assert_function_cases(spark, percent, ["long", "long"], cases)


# The malformed values below are synthetic.
@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            DATE,
            {"2024-02-29": day("2024-02-29")},
            ["2025-02-29", "2025-1-9", "2025-01-09 ", "0000-01-01", "2025"],
        ),
        (
            TIME,
            {"2025-03-09T02:30:00": moment("2025-03-09T02:30:00")},
            [
                "2025-01-09",
                "2025-01-09 10:00:00",
                "2025-01-09T24:00:00",
                "2025-01-09T10:00:00Z",
            ],
        ),
        (
            INT,
            {"-2147483648": -(2**31), "007": 7, "-0": 0},
            ["2147483648", "+1", "1.0", "1\n", "४", "-"],
        ),
        (
            MONEY,
            {
                "-249.5": Decimal("-249.50"),
                "9999999999999999.99": Decimal("9999999999999999.99"),
            },
            ["10000000000000000", "1.234", "1.", ".5", "1e3", "1,299.00", "NaN"],
        ),
    ],
)
def test_parse_value_enforces_strict_format(spark, kind, accepted, refused):
    cases = [*accepted.items(), *[(text, None) for text in [*refused, "", None]]]
    assert_function_cases(
        spark, lambda text: parse_value(text, kind), ["string"], cases
    )


@pytest.mark.parametrize(
    ("kind", "sound", "shape", "convert"),
    [
        (DATE, "2024-02-29", r"\d{4}-\d\d-\d\d", day),
        (TIME, "2025-10-30T20:50:50", r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d", moment),
        (
            INT,
            "-214748364",
            r"-?\d+",
            lambda text: int(text) if -(2**31) <= int(text) < 2**31 else None,
        ),
        (MONEY, "-" + "9" * 16 + ".5", r"-?0*\d{1,16}(\.\d\d?)?", Decimal),
    ],
)
def test_parse_value_matches_python_for_single_character_edits(
    spark, kind, sound, shape, convert
):
    def expected(text):
        try:
            return convert(text) if re.fullmatch(shape, text, re.ASCII) else None
        except ValueError:
            return None

    edits = product(range(len(sound) + 1), ["", *"0123456789-+.:TZe \n"], (0, 1))
    variants = sorted(
        {
            sound[:pos] + char + sound[pos + num_removed :]
            for pos, char, num_removed in edits
        }
    )
    assert_function_cases(
        spark,
        lambda text: parse_value(text, kind),
        ["string"],
        [(text, expected(text)) for text in variants],
    )


def test_parse_instant_converts_to_utc(spark):
    cases = [
        ("2025-03-09T02:30:00Z", moment("2025-03-09T02:30:00")),
        ("2025-03-09T02:30:00.5+00:00", moment("2025-03-09T02:30:00.500")),
        ("2025-01-01T03:00:00.000001+05:30", moment("2024-12-31T21:30:00.000001")),
        ("2025-01-01T23:30:00-00:45", moment("2025-01-02T00:15:00")),
        ("2025-01-02T00:00:00+23:00", moment("2025-01-01T01:00:00")),
        ("2025-01-01T00:00:00", None),
        ("2025-01-01T00:00:00.1234567Z", None),
        ("2025-02-30T00:00:00Z", None),
    ]
    assert_function_cases(spark, parse_instant, ["string"], cases)


def test_churn_tier_boundaries(spark):
    cases = [
        (91, 0.0, "CRITICAL"),
        (90, None, "AT_RISK"),
        (31, -35.0, "CRITICAL"),
        (30, -35.0, "AT_RISK"),
        (31, -34.9, "MONITOR"),
        (46, 0.0, "AT_RISK"),
        (45, -15.0, "MONITOR"),
        (45, -14.9, "HEALTHY"),
        (None, None, "HEALTHY"),
    ]
    assert_function_cases(spark, DEFAULT_RULES.churn_tier, ["int", "double"], cases)
    assert_function_cases(
        spark,
        Rules(never_active_worst=True).churn_tier,
        ["int", "double"],
        [(None, None, "CRITICAL")],
    )


def test_rfm_segments_and_estimated_values(spark):
    def segment_and_value(*scores):
        segment = rfm_segment(*scores)
        return F.struct(
            segment, DEFAULT_RULES.estimated_value(F.lit(Decimal("600.00")), segment)
        )

    cases = [
        (4, 4, 4, ("Champion", 2400)),
        (5, 5, 3, ("Loyal", 1200)),
        (3, 3, 1, ("Loyal", 1200)),
        (2, 3, 5, ("At Risk (was active)", 400)),
        (2, 2, 5, ("Lost", 100)),
        (3, 2, 5, ("Developing", 600)),
    ]
    assert_function_cases(spark, segment_and_value, ["int"] * 3, cases)


def test_estimated_value_rounds_half_away_from_zero(spark):
    cases = [
        (Decimal(spend), "Lost", value)
        for spend, value in [("3.00", 1), ("-3.00", -1), ("2.99", 0)]
    ]
    assert_function_cases(
        spark, DEFAULT_RULES.estimated_value, ["decimal(38,2)", "string"], cases
    )


@pytest.mark.parametrize(
    "settings",
    [{"value_months": 64}, {"trend_months": 0}, {"horizon_months": {"Lost": 1}}],
)
def test_rules_reject_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Rules(**settings)
