"""Backtests of the scoring rules against observed outcomes.

Each backtest scores customers as of a cutoff date and derives their outcomes from later activity in the same
pass. A customer with no activity after the cutoff is considered churned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import add_months_with_overflow
from patronage.functions.numbers import cast_decimals_to_double, total
from patronage.functions.rules import CHURN_INACTIVITY_DAYS, DEFAULT_RULES, TIERS, Rules
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import is_inactive_after
from patronage.operators.sets import left_join_fill_zero
from patronage.operators.statistics import mann_whitney_u_test
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables


def _get_churn_outcomes(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    base = CustomerBase(read_tables(spark, data_dir), rules)
    cutoff = F.date_sub(base.today, CHURN_INACTIVITY_DAYS)
    return base.churn_scores(cutoff, churned=is_inactive_after(cutoff))


def _count_churn(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    return outcomes.groupBy(*group_cols).agg(
        F.count("*").alias("customers"), F.count_if("churned").alias("churned")
    )


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the observed churn rate per risk tier among previously active customers.

    ``lift`` is a tier's churn rate divided by the overall rate. It should decrease from CRITICAL to HEALTHY.
    """
    outcomes = _get_churn_outcomes(spark, data_dir, rules).filter(
        F.col("recency_days").isNotNull()
    )
    counts = materialize(_count_churn(outcomes, "churn_risk_tier"))
    overall_rate = counts.agg(
        F.try_divide(F.sum("churned"), F.sum("customers"))
    ).scalar()
    tiers = create_literal_df(spark, zip(TIERS), "churn_risk_tier string")
    churn_rate = F.try_divide("churned", "customers")
    ratios = {"churn_rate": churn_rate, "lift": F.try_divide(churn_rate, overall_rate)}
    return left_join_fill_zero(tiers, counts).withColumns(ratios)


def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_pct: Sequence[int] = range(-5, -101, -5),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the relative churn risk of flagged versus unflagged customers at each activity-drop threshold.

    A customer is flagged if their activity change is at or below the threshold. Null changes are excluded.
    """
    outcomes = _get_churn_outcomes(spark, data_dir, rules).filter(
        F.col("activity_change_pct").isNotNull()
    )
    thresholds = sorted(set(thresholds_pct))
    is_flagged = F.col("activity_change_pct") <= F.col("threshold_pct")
    counts = (
        _count_churn(outcomes, "activity_change_pct")
        .withColumn("threshold_pct", F.explode(F.lit(thresholds)))
        .groupBy("threshold_pct")
        .agg(
            total("customers", is_flagged).alias("flagged"),
            total("churned", is_flagged).alias("flagged_churned"),
            total("customers", ~is_flagged).alias("unflagged"),
            total("churned", ~is_flagged).alias("unflagged_churned"),
        )
    )
    churn_rates = F.try_divide("flagged_churned", "flagged"), F.try_divide(
        "unflagged_churned", "unflagged"
    )
    threshold_spine = create_literal_df(spark, zip(thresholds), "threshold_pct int")
    return left_join_fill_zero(threshold_spine, counts).withColumn(
        "relative_risk", F.try_divide(*churn_rates)
    )


def activity_drop_rank_test(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a Mann-Whitney U test of whether churned customers had a larger activity drop than retained ones."""
    result = mann_whitney_u_test(
        _get_churn_outcomes(spark, data_dir, rules), "activity_change_pct", "churned"
    )
    return result.withColumnsRenamed({"cases": "churned", "controls": "stayed"})


def diversity_stickiness(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute churn rates by number of sources used, stratified by spend quintile to control for spend."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    cutoff = F.date_sub(base.today, CHURN_INACTIVITY_DAYS)
    outcomes = base.value_scores(cutoff, churned=is_inactive_after(cutoff))
    counts = _count_churn(outcomes, "m_score", "source_diversity")
    return counts.withColumn("churn_rate", F.col("churned") / F.col("customers"))


def ltv_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each segment's estimated LTV as of one value window ago with its actual spend since.

    ``realized_months`` is actual spend divided by prior monthly spend, for comparison with the assumed horizon.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    cutoff = add_months_with_overflow(base.today, -rules.value_months)
    spend_after_cutoff = total("amount", F.col("activity_date") > cutoff)
    segments = cast_decimals_to_double(
        base.value_scores(
            cutoff, later_spend=spend_after_cutoff, churned=is_inactive_after(cutoff)
        )
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("estimated_ltv_inr").alias("estimated_ltv_inr"),
            F.sum("monetary_6mo_inr").alias("past_spend_inr"),
            F.sum("later_spend").alias("actual_spend_inr"),
            F.count_if(~F.col("churned")).alias("still_active"),
        )
    )
    monthly_spend = F.col("past_spend_inr") / rules.value_months
    realized_months = F.when(
        monthly_spend > 0, F.col("actual_spend_inr") / monthly_spend
    )
    return segments.withColumn("realized_months", realized_months)
