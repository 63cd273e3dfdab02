"""Per-customer measures computed in a single aggregation over the activity log.

Every measure is a conditional aggregate with a fixed-width buffer. The activity is scanned and shuffled
once, regardless of the number of measures or scoring dates. Partial aggregation handles skew: even an
account with a third of all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import to_month_index, from_month_index
from patronage.functions.numbers import MASK_BITS, bit, count_distinct_bits, total
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.operators.activity import month_block, pack_months, source_bit
from patronage.operators.sets import union_all

Measures = Mapping[str, Column]


def with_activity_counters(activity: DataFrame) -> DataFrame:
    """Add the ``source_mask`` and ``activity_rows`` columns that measures aggregate."""
    return activity.withColumns(
        {"source_mask": source_bit(F.col("source")), "activity_rows": F.lit(1)}
    )


def _effective_date(day: Column | None) -> Column:
    """Return the date column used by measures: ``day`` if given, otherwise ``activity_date``."""
    return F.col("activity_date") if day is None else day


def recency_days(as_of: Column, day: Column | None = None) -> Column:
    """Return the days to ``as_of`` from the last activity on or before it, or null if there is none."""
    day = _effective_date(day)
    return F.datediff(as_of, F.max(F.when(day <= as_of, day)))


def is_inactive_after(as_of: Column) -> Column:
    """Return whether the customer has no activity after ``as_of``."""
    return F.count_if(F.col("activity_date") > as_of) == 0


def value_measures(
    as_of: Column, rules: Rules = DEFAULT_RULES, day: Column | None = None
) -> dict[str, Column]:
    """Build aggregates for recency, frequency, spend and source diversity at ``as_of``."""
    day = _effective_date(day)
    in_window = rules.in_value_window(day, as_of)
    return {
        "recency_days": recency_days(as_of, day),
        "frequency_months": count_distinct_bits(
            F.when(in_window, bit(to_month_index(day)))
        ),
        "monetary_6mo_inr": total("amount", in_window),
        "source_diversity": count_distinct_bits(
            F.when(day <= as_of, F.col("source_mask"))
        ),
    }


def churn_measures(
    as_of: Column, rules: Rules = DEFAULT_RULES, day: Column | None = None
) -> dict[str, Column]:
    """Build aggregates for recency and the activity counts of the two trend periods at ``as_of``."""
    day = _effective_date(day)
    return {
        "recency_days": recency_days(as_of, day),
        "last_3mo_activity": total("activity_rows", rules.in_last_period(day, as_of)),
        "prior_3mo_activity": total("activity_rows", rules.in_prior_period(day, as_of)),
    }


def recent_months(today: Column) -> Column:
    """Aggregate a customer's active months into bitmasks for the block containing ``today`` and the previous one."""
    month_index = to_month_index("activity_date")

    def pack_block(block: Column) -> Column:
        mask = F.bit_or(F.when(month_block(month_index) == block, bit(month_index)))
        return F.struct(block.alias("month_block"), mask.alias("month_mask"))

    return F.array(
        *[pack_block(month_block(to_month_index(today)) - offset) for offset in (0, 1)]
    )


def get_all_month_masks(
    features: DataFrame,
    activity: DataFrame,
    today: Column,
    date_bounds: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's ``signup_date`` and month bitmasks, reusing ``recent_months`` from ``features``.

    ``recent_months`` covers more than five years, so only older activity is rescanned. Parquet predicate pushdown
    skips newer rows for date columns, but not for timestamps without a time zone. The scan is skipped entirely if
    ``date_bounds``, the minimum and maximum ``activity_date``, show that there is no older activity.
    """
    customers = features.select("customer_id", "signup_date")
    recent_masks = features.select(
        *customers.columns, F.inline("recent_months")
    ).dropna(subset="month_mask")
    cutoff_date = from_month_index((month_block(to_month_index(today)) - 1) * MASK_BITS)
    is_older = F.col("activity_date") < cutoff_date
    may_have_older = date_bounds is None or not date_bounds.filter(is_older).isEmpty()
    older_masks = pack_months(
        activity.filter(is_older) if may_have_older else activity.limit(0)
    )
    return recent_masks.unionByName(older_masks.join(customers, "customer_id"))


def measures_to_struct(measures: Measures) -> Column:
    """Wrap measures in a struct to avoid name collisions between scoring dates."""
    return F.struct(*[measure.alias(name) for name, measure in measures.items()])


def union_hub_rows(activity_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Append a row with only ``customer_id`` and ``signup_date`` for each customer to be measured.

    Using a union instead of a join with the hub saves a shuffle and two sorts. Customers with no activity get
    each measure's value for empty input.
    """
    return union_all([activity_counts, customers.select("customer_id", "signup_date")])


def aggregate_per_customer(df: DataFrame, measures: Measures) -> DataFrame:
    """Return ``customer_id``, ``signup_date`` and the ``measures`` for every customer with a hub row."""
    columns = [measure.alias(name) for name, measure in measures.items()]
    return (
        df.groupBy("customer_id")
        .agg(F.max("signup_date").alias("signup_date"), *columns)
        .filter(F.col("signup_date").isNotNull())
    )
