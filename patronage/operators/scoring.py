"""Value and churn scoring from per-customer features. Each operator adds columns and preserves the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import cast_decimals_to_double, percent
from patronage.functions.rules import (
    DEFAULT_RULES,
    QUINTILES,
    Rules,
    rfm_segment,
    tier_rank,
)
from patronage.operators.ranking import with_ntiles

VALUE_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency_months",
    "monetary_6mo_inr",
    "source_diversity",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "rfm_segment",
    "estimated_ltv_inr",
)
CHURN_COLUMNS = (
    "customer_id",
    "recency_days",
    "last_3mo_activity",
    "prior_3mo_activity",
    "activity_change_pct",
    "churn_risk_tier",
)


def tile_metrics(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the ascending sort expression for each of the three RFM quintile columns."""
    never_active_recency = 2**31 - 1 if rules.never_active_worst else -1
    return {
        "recency_tile": F.coalesce("recency_days", F.lit(never_active_recency)),
        "f_score": F.col("frequency_months"),
        "m_score": F.col("monetary_6mo_inr"),
    }


def with_value_scores(
    features_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add exact recency, frequency and monetary quintiles, the RFM segment and the estimated lifetime value.

    Ties are broken by customer id, so the quintiles are deterministic. ``features_df`` is read several
    times; materialize it first.
    """
    segmented_df = with_segment(
        with_ntiles(
            features_df, tile_metrics(rules), QUINTILES, tie_break="customer_id"
        )
    )
    estimated_ltv = rules.estimated_value(
        F.col("monetary_6mo_inr"), F.col("rfm_segment")
    )
    return segmented_df.withColumn("estimated_ltv_inr", estimated_ltv)


def with_segment(quintiles_df: DataFrame) -> DataFrame:
    """Invert ``recency_tile`` into ``r_score`` so recent activity scores higher, and add the RFM total and segment."""
    scores = QUINTILES + 1 - F.col("recency_tile"), F.col("f_score"), F.col("m_score")
    columns = {
        "r_score": scores[0],
        "rfm_total": sum(scores),
        "rfm_segment": rfm_segment(*scores),
    }
    return quintiles_df.withColumns(columns).drop("recency_tile")


def add_churn_scores(features_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the activity trend and the churn tier. Thresholds apply to the reported trend, rounded to one decimal."""
    recent_activity = F.col("last_3mo_activity")
    prior_activity = F.col("prior_3mo_activity")
    tier = rules.churn_tier(F.col("recency_days"), F.col("activity_change_pct"))
    trend_df = features_df.withColumn(
        "activity_change_pct", percent(recent_activity - prior_activity, prior_activity)
    )
    return trend_df.withColumn("churn_risk_tier", tier)


def get_ltv_sort_order() -> list[Column]:
    return [F.desc("estimated_ltv_inr"), F.asc("customer_id")]


def get_outreach_sort_order() -> list[Column]:
    return [
        tier_rank(F.col("churn_risk_tier")),
        F.desc_nulls_last("recency_days"),
        F.asc("customer_id"),
    ]


def format_ltv_scores(scored_df: DataFrame) -> DataFrame:
    """Format value scores for output, sorted by descending lifetime value."""
    return cast_decimals_to_double(scored_df.select(*VALUE_COLUMNS)).orderBy(
        *get_ltv_sort_order()
    )


def format_churn_scores(scored_df: DataFrame) -> DataFrame:
    """Format churn scores for output, sorted by highest risk tier, then longest inactivity."""
    return scored_df.select(*CHURN_COLUMNS).orderBy(*get_outreach_sort_order())
