"""Customer lifetime value (LTV) and churn risk scores, and the reports derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.functions.numbers import cast_decimals_to_double, total
from patronage.functions.rules import DEFAULT_RULES, Rules, tier_rank, valid_rating
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import churn_measures, value_measures
from patronage.operators.ranking import with_position
from patronage.operators.scoring import (
    CHURN_COLUMNS,
    VALUE_COLUMNS,
    format_churn_scores,
    get_outreach_sort_order,
    get_ltv_sort_order,
    format_ltv_scores,
)
from patronage.sources.schemas import (
    EVENTS,
    SOCIAL,
    SUPPORT,
    TRANSACTIONS,
    WEB_SESSIONS,
)
from patronage.sources.store import publish
from patronage.sources.tables import read_tables

LTV_TABLE = "ltv_scores"
CHURN_TABLE = "churn_risk_scores"

_SUMMARY_SCORE_COLUMNS = ("rfm_segment", "estimated_ltv_inr", "churn_risk_tier")


def ltv_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each customer's recency, frequency and monetary (RFM) quintiles, segment and estimated LTV.

    One row per hub customer, highest LTV first. ``source_diversity``, the number of sources ever used, is
    informational and does not affect any score. LTV is a heuristic, and is negative if refunds exceed purchases.
    """
    scores_df = CustomerBase(read_tables(spark, data_dir), rules).value_scores()
    return publish(format_ltv_scores(scores_df), LTV_TABLE, output_dir)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each customer's days since last activity, activity trend and churn risk tier.

    One row per hub customer, ordered by highest risk tier, then longest inactivity. The trend is null for
    customers with no activity in the prior period, and recency is null for customers who were never active.
    """
    scores_df = CustomerBase(read_tables(spark, data_dir), rules).churn_scores()
    return publish(format_churn_scores(scores_df), CHURN_TABLE, output_dir)


def customer_features(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's LTV and churn features, before ranking or scoring, for use in downstream models."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    return cast_decimals_to_double(
        base.measure(
            value_measures(base.today, rules) | churn_measures(base.today, rules)
        )
    )


def scores_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = date(2025, 8, 31),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return point-in-time LTV and churn scores for customers who had signed up by ``as_of_date``.

    Later rows are ignored, so the result matches a refresh for that date run against the current data.
    """
    scores_df = CustomerBase(read_tables(spark, data_dir), rules).scores(
        date_literal(as_of_date)
    )
    return cast_decimals_to_double(
        scores_df.select(*VALUE_COLUMNS, "activity_change_pct", "churn_risk_tier").drop(
            "rfm_total"
        )
    )


def corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores with never-active customers ranked worst and non-overlapping trend periods."""
    rules = Rules(never_active_worst=True, disjoint_periods=True)
    scores_df = CustomerBase(read_tables(spark, data_dir), rules).scores()
    value_columns = "r_score", "rfm_segment", "estimated_ltv_inr"
    return cast_decimals_to_double(
        scores_df.select(*CHURN_COLUMNS[:2], *value_columns, *CHURN_COLUMNS[2:])
    )


def customer_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish one wide record per customer: hub columns, aggregates from all five sources and both scores.

    Intended for dashboards and lookups. Aggregates cover every stored row, with no date filter; ``avg_csat``
    excludes out-of-range ratings.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    source = F.col("source")
    aggregations = {
        "transaction_count": F.count_if(source == TRANSACTIONS.tag),
        "event_count": F.count_if(source == EVENTS.tag),
        "session_count": F.count_if(source == WEB_SESSIONS.tag),
        "social_count": F.count_if(source == SOCIAL.tag),
        "support_count": F.count_if(source == SUPPORT.tag),
        "total_spend_inr": total("amount"),
        "total_duration_seconds": total("duration_seconds"),
        "total_pages": total("pages_viewed"),
        "unresolved_contacts": F.count_if(F.col("resolved") == 0),
        "avg_csat": F.avg(valid_rating(F.col("csat_score"))),
        "first_activity_date": F.min("activity_date"),
        "last_activity_date": F.max("activity_date"),
    }
    scores_df = base.scores(**aggregations).select(
        "customer_id", *aggregations, *_SUMMARY_SCORE_COLUMNS
    )
    overview_df = cast_decimals_to_double(base.customers.join(scores_df, "customer_id"))
    return publish(overview_df, "customer_overview", output_dir)


def top_ltv_customers(
    spark: SparkSession, data_dir: str, limit: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top customers by estimated LTV, with their region and churn risk tier."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    entry = F.struct(
        (-F.col("estimated_ltv_inr")).alias("order"),
        "customer_id",
        *_SUMMARY_SCORE_COLUMNS,
    )
    # The collected array and the broadcast below hold at most ``limit`` rows.
    top_customers_df = (
        base.scores()
        .orderBy(*get_ltv_sort_order())
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).cast("long").alias("position"), "entry.*")
    )
    enriched_df = base.customers.join(F.broadcast(top_customers_df), "customer_id")
    return cast_decimals_to_double(
        enriched_df.select("position", "customer_id", "region", *_SUMMARY_SCORE_COLUMNS)
    )


def churn_worklist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all customers for outreach by highest risk tier, then longest inactivity."""
    scores_df = CustomerBase(read_tables(spark, data_dir), rules).churn_scores()
    ranked_df = with_position(
        scores_df.select("customer_id", "churn_risk_tier", "recency_days"),
        get_outreach_sort_order(),
    )
    rank = tier_rank(F.col("churn_risk_tier")).alias("tier_rank")
    return ranked_df.select(
        "customer_id", "position", "churn_risk_tier", rank, "recency_days"
    )


def spend_drop_alerts(
    spark: SparkSession, data_dir: str, drop_pct: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return customers whose spend fell by more than ``drop_pct`` percent between the two trend periods.

    Spend often falls before activity does. Only customers with a positive spend in the prior period can be
    flagged.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    activity_date = F.col("activity_date")
    scores_df = base.churn_scores(
        last_spend_inr=total("amount", rules.in_last_period(activity_date, base.today)),
        prior_spend_inr=total(
            "amount", rules.in_prior_period(activity_date, base.today)
        ),
    )
    last_spend = F.col("last_spend_inr")
    prior_spend = F.col("prior_spend_inr")
    change_pct = (100 * (last_spend - prior_spend)).cast("double") / prior_spend.cast(
        "double"
    )
    alerts_df = scores_df.filter(
        (prior_spend > 0) & (100 * last_spend < (100 - drop_pct) * prior_spend)
    )
    return cast_decimals_to_double(
        alerts_df.select(
            "customer_id",
            last_spend,
            prior_spend,
            change_pct.alias("spend_change_pct"),
            "churn_risk_tier",
        )
    )
