"""Queries on customer activity over time and across sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import cast_decimals_to_double, total
from patronage.operators.activity import (
    MONTHLY_VIEW,
    UNIFIED_VIEW,
    get_active_months,
    normalize_source,
    register_views,
    unify_activity,
)
from patronage.operators.customer_base import CustomerBase
from patronage.operators.sets import union_all, left_join_fill_zero
from patronage.operators.timeline import build_date_spine, asof_join_nearest_day
from patronage.sources.schemas import (
    CUSTOMERS,
    EVENTS,
    SOCIAL,
    SOURCE_TAGS,
    SUPPORT,
    TRANSACTIONS,
    WEB_SESSIONS,
)
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables

# Sources eligible for purchase attribution, in priority order for breaking same-day ties.
TOUCHPOINT_SOURCES = (WEB_SESSIONS, EVENTS, SOCIAL, SUPPORT)


def unified_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the five sources as customer, date and source, and register it as a SQL view.

    Sources differ in grain, so they are unioned rather than joined. No rows are filtered or deduplicated:
    duplicates, refunds and ids missing from the customer hub are all retained.
    """
    register_views(unify_activity(read_tables(spark, data_dir)))
    return spark.table(UNIFIED_VIEW)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar months in which each id was active in any source, and register them as a SQL view."""
    register_views(unify_activity(read_tables(spark, data_dir)))
    return spark.table(MONTHLY_VIEW)


def monthly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's active hub customers, split into new, retained and returned, plus lapsed customers.

    Returns one row per month from the first active month to the last, including gaps. New customers are active
    for the first time, retained customers were also active the previous month, returned customers are active
    again after a gap, and lapsed customers were active the previous month but not this one.
    """
    tables = read_tables(spark, data_dir)
    month = F.col("activity_month")
    previous_month = F.col("previous_month")
    counts_df = materialize(
        get_active_months(
            unify_activity(tables), tables[CUSTOMERS].select("customer_id")
        )
        .withColumn(
            "previous_month",
            F.lag(month).over(Window.partitionBy("customer_id").orderBy(month)),
        )
        .groupBy(month)
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(previous_month.isNull()).alias("new_customers"),
            F.count_if(F.add_months(previous_month, 1) == month).alias(
                "retained_customers"
            ),
            F.count_if(F.add_months(previous_month, 1) < month).alias(
                "returned_customers"
            ),
        )
    )
    previous_counts_df = counts_df.select(
        F.add_months(month, 1).alias("activity_month"),
        F.col("active_customers").alias("active_before"),
    )
    monthly_df = left_join_fill_zero(
        left_join_fill_zero(
            build_date_spine(counts_df, "activity_month", "month"), counts_df
        ),
        previous_counts_df,
    )
    lapsed_count = F.col("active_before") - F.col("retained_customers")
    return monthly_df.withColumn("lapsed_customers", lapsed_count).drop("active_before")


def rolling_active_customers(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Return the exact count of distinct active hub customers for each day and trailing window.

    A customer is counted on each day by their most recent activity, so each active day starts an interval that
    runs until the next one. Identical intervals are aggregated first; only those rows, at most calendar days
    times the longest window, are exploded into days. This avoids a distinct count per window.
    """
    tables = read_tables(spark, data_dir)
    activity_date = F.col("activity_date")
    next_date = F.lead(activity_date).over(
        Window.partitionBy("customer_id").orderBy(activity_date)
    )
    intervals_df = materialize(
        unify_activity(tables)
        .select("customer_id", activity_date)
        .distinct()
        .join(tables[CUSTOMERS], "customer_id", "left_semi")
        .select(
            activity_date,
            F.least(
                F.datediff(next_date, activity_date), F.lit(max(window_days))
            ).alias("length"),
        )
        .groupBy(activity_date, "length")
        .agg(F.count("*").alias("customers"))
    )
    days_since_activity = F.col("age")
    counts_df = (
        intervals_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add(activity_date, days_since_activity).alias("activity_date"))
        .agg(
            *[
                total("customers", days_since_activity < days).alias(f"active_{days}d")
                for days in window_days
            ]
        )
    )
    return left_join_fill_zero(
        build_date_spine(intervals_df, "activity_date", "day"), counts_df
    )


def source_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hub customer counts and total spend, grouped by the exact set of sources each customer has used.

    ``source_set`` joins the source names with a plus sign, and is ``none`` for customers who were never
    active.
    """
    measures = {
        "sources": F.coalesce(F.bit_or("source_mask"), F.lit(0)),
        "spend": total("amount"),
    }
    used_tags = [
        F.when(F.getbit("sources", F.lit(index)) == 1, tag)
        for index, tag in enumerate(SOURCE_TAGS)
    ]
    return cast_decimals_to_double(
        CustomerBase(read_tables(spark, data_dir))
        .measure(measures)
        .groupBy("sources")
        .agg(F.count("*").alias("customers"), F.sum("spend").alias("total_spend_inr"))
        .select(
            F.when(F.col("sources") == 0, "none")
            .otherwise(F.concat_ws("+", *used_tags))
            .alias("source_set"),
            F.bit_count("sources").cast("long").alias("source_diversity"),
            "customers",
            "total_spend_inr",
        )
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute each purchase to the customer's latest touchpoint in another source, on or before the purchase date.

    Refunds and zero amounts are excluded. The touch columns are null if there is no touchpoint within
    ``lookback_days``, and one touchpoint may be credited with multiple purchases.
    """
    tables = read_tables(spark, data_dir)
    touchpoints_df = union_all(
        normalize_source(tables[source], source).select(
            "customer_id",
            F.col("activity_date").alias("match_date"),
            F.lit(rank).alias("match_rank"),
        )
        for rank, source in enumerate(TOUCHPOINT_SOURCES)
    )
    purchases_df = tables[TRANSACTIONS].filter(F.col("amount") > 0)
    return asof_join_nearest_day(
        purchases_df, "transaction_date", touchpoints_df, -lookback_days
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        F.col("amount").cast("double").alias("amount_inr"),
        F.get(F.lit([source.tag for source in TOUCHPOINT_SOURCES]), "match_rank").alias(
            "touch_source"
        ),
        F.col("match_date").alias("touch_date"),
        F.datediff("transaction_date", "match_date").alias("days_before"),
    )
