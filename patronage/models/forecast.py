"""A Markov forecast of the churn tiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.numbers import total
from patronage.functions.rules import DEFAULT_RULES, TIERS, Rules
from patronage.operators.customer_base import CustomerBase
from patronage.operators.history import compute_month_end_scores, count_tier_transitions
from patronage.sources.literals import create_literal_df
from patronage.sources.tables import read_tables


def tier_forecast(
    spark: SparkSession, data_dir: str, months: int = 12, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast the monthly customer count of each tier, assuming constant transition probabilities.

    The probabilities are estimated from all observed month-to-month transitions, and month 0 is the latest
    month-end. No customers are added or removed.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    is_latest = F.col("month_end") == F.date_sub(
        month_start(F.date_add(base.today, 1)), 1
    )
    transitions = (
        count_tier_transitions(
            compute_month_end_scores(base.customers, base.activity, base.today, rules)
        )
        .groupBy("from_tier", "to_tier")
        .agg(
            F.sum("customers").alias("moves"),
            total("customers", is_latest).alias("arrived_last"),
        )
    )
    transition_counts = np.zeros((len(TIERS), len(TIERS)))
    tier_sizes = np.zeros(len(TIERS))
    for row in transitions.collect():
        tier_sizes[TIERS.index(row.to_tier)] += row.arrived_last
        if row.from_tier is not None:
            transition_counts[TIERS.index(row.from_tier), TIERS.index(row.to_tier)] = (
                row.moves
            )
    # Treat a tier with no observed outgoing transitions as an absorbing state.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = [
        (months_ahead, tier, float(size))
        for months_ahead in range(months + 1)
        for tier, size in zip(
            TIERS,
            tier_sizes @ np.linalg.matrix_power(transition_matrix, months_ahead),
            strict=True,
        )
    ]
    return create_literal_df(
        spark,
        forecast,
        "months_ahead int, churn_risk_tier string, expected_customers double",
    )
