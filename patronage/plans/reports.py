"""Summary reports by RFM segment and churn tier."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import cast_decimals_to_double
from patronage.functions.rules import (
    DEFAULT_RULES,
    SEGMENTS,
    TIERS,
    Rules,
    valid_rating,
)
from patronage.operators.customer_base import CustomerBase
from patronage.operators.sets import left_join_fill_zero
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import SUPPORT, TRANSACTIONS
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables


def segment_distribution(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and the minimum, maximum and total estimated LTV per segment."""
    ltv = F.col("estimated_ltv_inr")
    return cast_decimals_to_double(
        CustomerBase(read_tables(spark, data_dir), rules)
        .value_scores()
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customers"),
            F.min(ltv).alias("min_ltv"),
            F.max(ltv).alias("max_ltv"),
            F.sum(ltv).alias("total_ltv"),
        )
    )


def tier_distribution(
    spark: SparkSession,
    data_dir: str,
    by: str = "segment",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count customers per churn tier, overall and for each value of the customers table column ``by``."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    counts = (
        base.churn_scores()
        .select("customer_id", "churn_risk_tier")
        .join(base.customers, "customer_id")
        .groupBy("churn_risk_tier", by)
        .agg(F.count("*").alias("customers"))
    )
    # Aggregate to one row per tier. A window by tier would pull every distinct free-text value into one partition.
    tier_totals = counts.groupBy("churn_risk_tier").agg(
        F.sum("customers").alias("tier_customers")
    )
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy(by))
    return counts.join(F.broadcast(tier_totals), "churn_risk_tier").withColumn(
        f"share_of_{by}", share
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and estimated LTV for every combination of segment and churn tier.

    Shows how much value a retention effort could protect. Empty combinations are zero-filled, and
    ``share_of_ltv`` is null if the overall LTV is zero.
    """
    totals = materialize(
        CustomerBase(read_tables(spark, data_dir), rules)
        .scores()
        .groupBy("rfm_segment", "churn_risk_tier")
        .agg(
            F.count("*").alias("customers"),
            F.sum("estimated_ltv_inr").alias("total_ltv_inr"),
        )
    )
    overall_ltv = totals.agg(F.sum("total_ltv_inr").cast("double")).scalar()
    segment_tiers = create_literal_df(
        spark, product(SEGMENTS, TIERS), "rfm_segment string, churn_risk_tier string"
    )
    grid = cast_decimals_to_double(left_join_fill_zero(segment_tiers, totals))
    return grid.withColumn("share_of_ltv", F.try_divide("total_ltv_inr", overall_ltv))


def support_by_churn_tier(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize support contacts, resolution rate and CSAT by churn tier and support channel.

    Includes all contacts for IDs in the customers table. A contact is resolved only if its flag is exactly 1,
    and rated only if its score is in the valid range.
    """
    tables = read_tables(spark, data_dir)
    rating = valid_rating(F.col("csat_score"))
    customer_contacts = (
        tables[SUPPORT]
        .groupBy("customer_id", "channel")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(F.col("resolved") == 1).alias("resolved"),
            F.count(rating).alias("rated"),
            F.sum(rating).alias("points"),
        )
    )
    return (
        customer_contacts.join(
            CustomerBase(tables, rules).churn_scores(), "customer_id"
        )
        .groupBy("churn_risk_tier", "channel")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.count("*").alias("customers"),
            (F.sum("resolved") / F.sum("contacts")).alias("resolution_rate"),
            F.sum("rated").alias("rated_contacts"),
            F.try_divide(F.sum("points"), F.sum("rated")).alias("avg_csat"),
        )
    )


def segment_spend_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up spend in the value window by segment, product category and sales channel, with subtotals.

    ``detail_level`` is the number of dimensions a row is grouped by; the remaining dimensions are null.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    dimensions = "rfm_segment", "product_category", "channel"
    customer_spend = (
        base.tables[TRANSACTIONS]
        .filter(rules.in_value_window(F.col("transaction_date"), base.today))
        .groupBy("customer_id", "product_category", "channel")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("spend"))
    )
    return cast_decimals_to_double(
        customer_spend.join(base.value_scores(), "customer_id")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("transactions").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("spend").alias("revenue_inr"),
        )
        .select(
            "detail_level", *dimensions, "transaction_count", "customers", "revenue_inr"
        )
    )
