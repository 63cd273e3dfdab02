"""Behavior profiles as a mixture model of each customer's active and inactive tenure months."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal, to_month_index
from patronage.functions.numbers import inclusive_sequence, total
from patronage.operators.activity import pack_months
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import get_all_month_masks, recent_months
from patronage.operators.tenure import (
    CUSTOMER_PROFILES,
    TENURE_END,
    CustomerProfile,
    active_in,
    add_month_bitmasks,
)
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables

_MAX_PASSES = 2000
# EM has converged once an iteration's mean log-likelihood gain and largest weight change are below these tolerances.
_LOG_LIKELIHOOD_TOLERANCE = 2e-4
_WEIGHT_TOLERANCE = 0.0025
# Clip rates and decays away from 0 and 1 so that no observed month has zero probability.
_EPSILON = 1e-9


def with_history(
    customers: DataFrame, packed_months: DataFrame, end: date
) -> DataFrame:
    """Add ``history``, an array with one activity flag per month from signup through ``end``."""
    first_month = to_month_index("signup_date")
    last_month = to_month_index(date_literal(end))
    active_flags = F.transform(inclusive_sequence(first_month, last_month), active_in)
    customers_with_masks = add_month_bitmasks(customers, packed_months)
    return customers_with_masks.withColumn(
        "history", F.coalesce(active_flags, F.array())
    ).drop("month_masks")


def _log_joint_probability(profile: CustomerProfile) -> Column:
    """Build an aggregate for the log joint probability of a profile and a customer's monthly activity."""
    log_prob_active = math.log(profile.start_rate) + F.col("month_index") * math.log1p(
        -profile.decay
    )
    log_prob = F.when(F.col("is_active"), log_prob_active).otherwise(
        F.log1p(-F.exp(log_prob_active))
    )
    return math.log(profile.weight) + total(log_prob)


def classify_activity_profiles(
    spark: SparkSession,
    data_dir: str,
    end: date = TENURE_END,
    profiles: Sequence[CustomerProfile] = CUSTOMER_PROFILES,
) -> DataFrame:
    """Return each customer's most probable activity profile, its posterior probability and their churn tier.

    Under a profile, the month with index k is active with probability ``start_rate * (1 - decay) ** k``. Ties go
    to the profile listed first.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    scored = materialize(base.churn_scores(recent_months=recent_months(base.today)))
    tiers = scored.select("customer_id", "signup_date", "churn_risk_tier")
    best_score = F.col("best_score")
    normalizer = F.aggregate(
        "log_scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - best_score)
    )
    best_index = F.array_position("log_scores", best_score).cast("int") - 1
    return (
        with_history(tiers, get_all_month_masks(scored, base.activity, base.today), end)
        .select(
            "customer_id",
            "churn_risk_tier",
            F.posexplode_outer("history").alias("month_index", "is_active"),
        )
        .groupBy("customer_id", "churn_risk_tier")
        .agg(F.array(*map(_log_joint_probability, profiles)).alias("log_scores"))
        .withColumn("best_score", F.array_max("log_scores"))
        .select(
            "customer_id",
            F.get(F.lit([profile.name for profile in profiles]), best_index).alias(
                "profile_name"
            ),
            (1 / normalizer).alias("posterior"),
            "churn_risk_tier",
        )
    )


def tiers_by_profile(
    spark: SparkSession, data_dir: str, end: date = TENURE_END
) -> DataFrame:
    """Count customers by churn tier and best-fitting profile to check if the rules flag fast-decaying activity."""
    counts = (
        classify_activity_profiles(spark, data_dir, end)
        .groupBy("churn_risk_tier", "profile_name")
        .agg(F.count("*").alias("customers"))
    )

    def share_of(column: str) -> Column:
        return F.col("customers") / F.sum("customers").over(Window.partitionBy(column))

    shares = {
        "share_of_tier": share_of("churn_risk_tier"),
        "share_of_profile": share_of("profile_name"),
    }
    return counts.withColumns(shares)


class _SufficientStatistics(NamedTuple):
    """Each profile's customer share and expected month counts, indexed by [inactive, active] and month index."""

    mean_log_likelihood: float
    shares: np.ndarray
    months: np.ndarray


def _expectation_step(
    histories: DataFrame, profiles: Sequence[CustomerProfile], max_months: int
) -> _SufficientStatistics:
    """Run the E step in a single pass, with each partition reduced to one vector of partial sums."""
    log_probs = np.array(
        [
            _log_probabilities(profile.start_rate, profile.decay, max_months)
            for profile in profiles
        ]
    )
    log_probs = log_probs.reshape(len(profiles), 2 * max_months)
    log_weights = np.log(
        np.maximum([profile.weight for profile in profiles], np.finfo(float).tiny)
    )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        history = batch["history"]
        customer_counts = batch["customers"].to_numpy()
        lengths = history.value_lengths().to_numpy()
        row_index = np.repeat(np.arange(len(batch)), lengths)
        month_index = (
            np.arange(len(row_index)) - (np.cumsum(lengths) - lengths)[row_index]
        )
        flat_index = (
            history.flatten().to_numpy(zero_copy_only=False) * max_months + month_index
        )
        log_scores = np.array(
            [np.bincount(row_index, row[flat_index], len(batch)) for row in log_probs]
        )
        log_scores = log_scores + log_weights[:, None]
        log_likelihood = np.logaddexp.reduce(log_scores)
        member_counts = customer_counts * np.exp(log_scores - log_likelihood)
        month_counts = [
            np.bincount(flat_index, counts[row_index], 2 * max_months)
            for counts in member_counts
        ]
        return np.concatenate(
            [
                [customer_counts @ log_likelihood],
                member_counts.sum(axis=1),
                *month_counts,
            ]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            map(aggregate_batch, batches),
            np.zeros(1 + len(log_weights) + log_probs.size),
        )
        yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    partial_sums = histories.mapInArrow(aggregate_partition, "slot long, value double")
    sums = np.array(sorted(partial_sums.groupBy("slot").sum("value").collect()))[:, 1]
    log_likelihood, member_counts, month_counts = np.split(sums, [1, 1 + len(profiles)])
    num_customers = member_counts.sum()
    return _SufficientStatistics(
        log_likelihood[0] / num_customers,
        member_counts / num_customers,
        month_counts.reshape(len(profiles), 2, max_months),
    )


def _log_probabilities(
    start_rate: np.ndarray | float, decay: np.ndarray | float, max_months: int
) -> np.ndarray:
    """Return log probabilities with [inactive, active] and month index as the last two axes."""
    log_prob_active = np.log(start_rate)[..., None] + np.log1p(-decay)[
        ..., None
    ] * np.arange(max_months)
    return np.stack([np.log(-np.expm1(log_prob_active)), log_prob_active], axis=-2)


def _maximization_step(
    profile: CustomerProfile, share: float, months: np.ndarray
) -> CustomerProfile:
    """Run the M step for one profile using a coarse-to-fine grid search over rate and decay."""
    rate, decay = profile.start_rate, profile.decay
    # Put the zero offset first so that a tie keeps the current values.
    offsets = np.array([0, *range(-10, 0), *range(1, 11)])
    for spacing in 0.05 / 3 ** np.arange(10):
        grid = np.meshgrid(rate + spacing * offsets, decay + spacing * offsets)
        rates, decays = np.clip(grid, _EPSILON, 1 - _EPSILON).reshape(2, -1)
        best_index = np.argmax(
            (_log_probabilities(rates, decays, months.shape[1]) * months).sum(
                axis=(1, 2)
            )
        )
        rate = rates[best_index]
        decay = decays[best_index]
    return CustomerProfile(profile.name, float(share), float(rate), float(decay))


def fit_profiles(
    customers: DataFrame, start: Sequence[CustomerProfile]
) -> tuple[list[CustomerProfile], float | None]:
    """Fit profiles to the customers' ``history`` by expectation-maximization.

    Return the fitted profiles and their mean log-likelihood, which is never below that of ``start``.
    """
    histories = materialize(
        customers.groupBy("history").agg(F.count("*").alias("customers"))
    )
    max_months = histories.agg(F.max(F.size("history"))).collect()[0][0]
    profiles = list(start)
    if max_months is None:
        return profiles, None
    stats = _expectation_step(histories, profiles, max_months)
    for _ in range(_MAX_PASSES):
        profiles = list(map(_maximization_step, profiles, stats.shares, stats.months))
        previous_stats = stats
        stats = _expectation_step(histories, profiles, max_months)
        gain = stats.mean_log_likelihood - previous_stats.mean_log_likelihood
        if (
            gain < _LOG_LIKELIHOOD_TOLERANCE
            and np.abs(stats.shares - previous_stats.shares).max() < _WEIGHT_TOLERANCE
        ):
            return profiles, float(stats.mean_log_likelihood)
    raise ArithmeticError(f"the profiles have not settled after {_MAX_PASSES} passes")


def fit_activity_profiles(
    spark: SparkSession,
    data_dir: str,
    end: date = TENURE_END,
    start: Sequence[CustomerProfile] = CUSTOMER_PROFILES,
) -> DataFrame:
    """Estimate each profile's weight, starting rate and decay from the customers' active months.

    Profiles are numbered by descending starting rate. The fit is initialized from ``start`` and reaches at
    least the same likelihood.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    customers = with_history(
        base.customers.select("customer_id", "signup_date"),
        pack_months(base.activity),
        end,
    )
    profiles, mean_log_likelihood = fit_profiles(customers, start)
    ranked = sorted(profiles, key=lambda profile: -profile.start_rate)
    return create_literal_df(
        spark,
        [
            (number, *profile[1:], mean_log_likelihood)
            for number, profile in enumerate(ranked, start=1)
        ],
        "profile_number int, weight double, start_rate double, decay double, mean_log_likelihood double",
    )
