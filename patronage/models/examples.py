"""Training and test examples for the predictive models, split by time."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.functions.numbers import total
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import (
    churn_measures,
    measures_to_struct,
    value_measures,
)
from patronage.sources.scratch import materialize

FEATURES = (
    "log_silent_days",
    "log_tenure_days",
    "frequency_months",
    "source_diversity",
    "log_last_period_activity",
    "log_prior_period_activity",
    "log_lifetime_activity",
    "log_past_spend",
    "log_mean_purchase",
)
# Ignore up to this fraction of the earliest rows when finding the start of the history, as they may be outliers.
_OUTLIER_FRACTION = 0.01


class TimeSplit(NamedTuple):
    """Customer snapshots as of two dates, each with subsequent ``churned`` and ``actual_spend_inr`` outcomes."""

    training: DataFrame
    test: DataFrame


def _snapshot(as_of: Column, horizon_days: int, span_days: int) -> Column:
    """Aggregate measures up to ``as_of`` and outcomes after it, rescaling time so ``span_days`` maps to the horizon."""
    scaled_offset = F.ceil(
        F.datediff("activity_date", as_of).cast("long") * horizon_days / span_days
    )
    day = F.date_add(as_of, scaled_offset.cast("int"))
    amount = F.col("amount")
    is_observed = day <= as_of
    is_purchase = amount > 0
    in_horizon = ~is_observed & (day <= F.date_add(as_of, horizon_days))
    in_lookback = is_observed & (day > F.date_sub(as_of, horizon_days))
    scoring_measures = value_measures(as_of, day=day) | churn_measures(as_of, day=day)
    del scoring_measures["monetary_6mo_inr"]
    return measures_to_struct(
        scoring_measures
        | {
            "lifetime_activity": F.count_if(is_observed),
            "lifetime_purchases": F.count_if(is_observed & is_purchase),
            "lifetime_spend": total(amount, is_observed & is_purchase),
            "past_spend_inr": total(amount, in_lookback & is_purchase),
            "actual_spend_inr": total(amount, in_horizon & is_purchase),
            "churned": F.count_if(in_horizon) == 0,
        }
    )


def _build_examples(snapshots: DataFrame, split_name: str, as_of: Column) -> DataFrame:
    tenure_days = F.datediff(as_of, "signup_date")
    mean_purchase = F.try_divide(
        F.col("lifetime_spend").cast("double"), "lifetime_purchases"
    )
    customers = snapshots.filter(tenure_days >= 0).select(
        "customer_id", "signup_date", f"{split_name}.*"
    )
    return customers.withColumns(
        {
            "log_silent_days": F.log1p(F.coalesce("recency_days", tenure_days)),
            "log_tenure_days": F.log1p(tenure_days),
            "log_last_period_activity": F.log1p("last_3mo_activity"),
            "log_prior_period_activity": F.log1p("prior_3mo_activity"),
            "log_lifetime_activity": F.log1p("lifetime_activity"),
            "log_past_spend": F.log1p("past_spend_inr"),
            "log_mean_purchase": F.log1p(F.coalesce(mean_purchase, F.lit(0))),
        }
    )


def _choose_training_span(
    daily_counts: dict[date, int], cutoff: date, horizon_days: int
) -> int:
    """Return the training label window in days: the full horizon if history up to ``cutoff`` is at least twice that.

    A shorter history is split into feature and label windows in the ratio of the full history to the horizon.
    Training then mirrors the prediction task on a shorter time scale, using only real rows.
    """
    days = sorted(day for day in daily_counts if day <= cutoff)
    running_totals = list(accumulate(daily_counts[day] for day in days))
    start = next(
        (
            day
            for day, count in zip(days, running_totals, strict=True)
            if count > _OUTLIER_FRACTION * running_totals[-1]
        ),
        cutoff,
    )
    history = (cutoff - start).days + 1
    return (
        horizon_days
        if history >= 2 * horizon_days
        else math.ceil(history * horizon_days / (history + horizon_days))
    )


def split_by_time(
    base: CustomerBase, horizon_days: int, hold_out: bool = True
) -> TimeSplit:
    """Hold out the last ``horizon_days`` for testing and train on the preceding span, shortened if history is limited.

    The training label window ends on the test snapshot date, which prevents leakage. Both snapshots are
    computed in one aggregation. If ``hold_out`` is false, both shift one span later, so the test set holds
    current customers whose outcomes are not yet known.
    """
    daily_counts = dict(base.activity.groupBy("activity_date").count().collect())
    cutoff = (
        max(daily_counts) - timedelta(horizon_days if hold_out else 0)
        if daily_counts
        else None
    )
    training_span = (
        _choose_training_span(daily_counts, cutoff, horizon_days)
        if cutoff
        else horizon_days
    )
    as_of_dates = {
        "training": F.date_sub(date_literal(cutoff), training_span),
        "test": date_literal(cutoff),
    }
    spans = {"training": training_span, "test": horizon_days}
    measures = {
        name: _snapshot(as_of, horizon_days, spans[name])
        for name, as_of in as_of_dates.items()
    }
    snapshots = materialize(base.measure(measures, as_of_dates["test"]))
    return TimeSplit(
        **{
            name: _build_examples(snapshots, name, as_of)
            for name, as_of in as_of_dates.items()
        }
    )


def build_training_set(examples: DataFrame, label: Column) -> DataFrame:
    """Select ``FEATURES`` and ``label``, partitioned and sorted by customer id so seeded training is reproducible."""
    labelled = examples.select(
        "customer_id", *FEATURES, label.cast("double").alias("label")
    )
    # Estimators make many passes over the data, so both partition size and partition count should grow slowly.
    num_partitions = 1 + math.isqrt(labelled.count()) // 30
    return materialize(
        labelled.repartition(num_partitions, "customer_id").sortWithinPartitions(
            "customer_id"
        )
    )


def has_distinct_labels(training: DataFrame) -> bool:
    """Check for at least two distinct labels, which an estimator needs for a meaningful fit."""
    return bool(training.agg(F.max("label") > F.min("label")).collect()[0][0])


def build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")
