"""Customer tenure months, and the behavior profiles that model activity decay over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import (
    date_literal,
    month_difference,
    to_month_index,
    month_start,
)
from patronage.functions.numbers import MASK_BITS, count_true, inclusive_sequence
from patronage.operators.activity import month_block, pack_months

# Default last day of the reporting period.
TENURE_END = date(2025, 12, 31)


class CustomerProfile(NamedTuple):
    """A behavior profile: share of customers, activity probability in the signup month, and monthly decay rate."""

    name: str
    weight: float
    start_rate: float
    decay: float

    def active_chance(self, month_index: Column) -> Column:
        return self.start_rate * F.pow(1 - self.decay, month_index)


# The five standard behavior profiles.
CUSTOMER_PROFILES = (
    CustomerProfile("loyal_high_value", 0.15, 0.90, 0.02),
    CustomerProfile("steady_regular", 0.30, 0.65, 0.05),
    CustomerProfile("seasonal", 0.20, 0.40, 0.03),
    CustomerProfile("early_churner", 0.20, 0.55, 0.35),
    CustomerProfile("one_time_dabbler", 0.15, 0.20, 0.60),
)


def expand_tenure(customers_df: DataFrame, end_date: date) -> DataFrame:
    """Return one row per customer and month from signup through ``end_date``; later signups have no rows."""
    month_indexes = inclusive_sequence(
        F.lit(0), month_difference(date_literal(end_date), "signup_date")
    )
    return customers_df.withColumn("month_index", F.explode(month_indexes)).withColumn(
        "tenure_month", F.add_months(month_start("signup_date"), F.col("month_index"))
    )


def add_month_bitmasks(customers_df: DataFrame, bitmasks_df: DataFrame) -> DataFrame:
    """Add ``month_masks``, the per-customer map of monthly activity bitmasks used by :func:`active_in`."""
    joined_df = customers_df.join(
        bitmasks_df.select("customer_id", "month_block", "month_mask"),
        "customer_id",
        "left",
    )
    entry = F.when(
        F.col("month_block").isNotNull(), F.struct("month_block", "month_mask")
    )
    # One map entry per 64 calendar months, regardless of how many rows the customer has.
    return joined_df.groupBy(*customers_df.columns).agg(
        F.map_from_entries(F.collect_list(entry)).alias("month_masks")
    )


def active_in(month: Column) -> Column:
    """Return whether the bit for the given calendar month index is set in the row's ``month_masks``."""
    mask = F.try_element_at("month_masks", month_block(month))
    return F.coalesce(F.getbit(mask, month % MASK_BITS) == 1, F.lit(False))


def build_tenure_activity(
    customers_df: DataFrame, activity_df: DataFrame, end_date: date
) -> DataFrame:
    """Return tenure months with ``is_active``. Joins before exploding, while there is one row per customer."""
    customer_masks_df = add_month_bitmasks(
        customers_df.select("customer_id", "signup_date"), pack_months(activity_df)
    )
    is_active = active_in(to_month_index("signup_date") + F.col("month_index"))
    return expand_tenure(customer_masks_df, end_date).select(
        "customer_id", "tenure_month", "month_index", is_active.alias("is_active")
    )


def pick_weighted_group(key: Column, weights: Mapping[str, float]) -> Column:
    """Assign a group deterministically by hashing ``key``, with probabilities proportional to ``weights``."""
    if min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53 * sum(weights.values())
    )
    index = count_true(
        scaled_hash >= bound for bound in accumulate(list(weights.values())[:-1])
    )
    return F.get(F.lit(list(weights)), index)


def project_activity_probability(
    profile_name: Column, month_index: Column, profiles: Sequence[CustomerProfile]
) -> Column:
    """Return the probability of activity in a tenure month for the named profile."""
    probabilities = [
        F.when(profile_name == profile.name, profile.active_chance(month_index))
        for profile in profiles
    ]
    return F.coalesce(*probabilities)
