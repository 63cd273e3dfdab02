"""Per-customer time series operators.

Rows are aggregated to calendar days or fixed time buckets before any window function, so a customer's
window partition is bounded by the date range rather than by the account's activity volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.sets import union_all


def build_date_spine(df: DataFrame, date_col: str, step: str) -> DataFrame:
    """Return one row per "day" or "month" from the earliest to the latest date in ``date_col``."""
    dates = F.sequence(F.min(date_col), F.max(date_col), F.expr(f"INTERVAL 1 {step}"))
    return df.agg(dates.alias(date_col)).select(F.explode(date_col).alias(date_col))


def asof_join_nearest_day(
    df: DataFrame, date_col: str, candidates_df: DataFrame, tolerance_days: int
) -> DataFrame:
    """As-of join each row to its customer's nearest candidate, with nulls if there is no match.

    ``candidates_df`` has ``customer_id``, ``match_date`` and an integer ``match_rank``; same-day ties go to the
    lowest rank. A negative ``tolerance_days`` searches backward from ``date_col`` and a positive one forward;
    the same day is always included. To avoid a many-to-many join, the match is computed once per customer and
    day and then joined back. This spreads a hot customer key across days, and adaptive query execution can
    split a single day further.
    """
    left_df = df.select("customer_id", date_col, F.lit(True).alias("is_asked"))
    right_df = candidates_df.select(
        "customer_id", F.col("match_date").alias(date_col), "match_rank"
    )
    daily_df = (
        union_all([left_df, right_df])
        .groupBy("customer_id", date_col)
        .agg(
            F.max("is_asked").alias("is_asked"), F.min("match_rank").alias("match_rank")
        )
    )
    asof_window = Window.partitionBy("customer_id").orderBy(
        F.desc(date_col) if tolerance_days > 0 else F.asc(date_col)
    )
    candidate = F.when(
        F.col("match_rank").isNotNull(),
        F.struct(F.col(date_col).alias("match_date"), "match_rank"),
    )
    matches_df = (
        daily_df.withColumn(
            "nearest", F.last(candidate, ignorenulls=True).over(asof_window)
        )
        .filter(
            F.col("is_asked")
            & (F.abs(F.datediff(date_col, "nearest.match_date")) <= abs(tolerance_days))
        )
        .select("customer_id", date_col, "nearest.*")
    )
    return df.join(matches_df, ["customer_id", date_col], "left")


def get_time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a ``timestamp_ntz`` value."""
    seconds = (timestamp - F.lit("0001-01-01").cast("timestamp_ntz")).cast("long")
    return F.floor(seconds / int(bucket_size.total_seconds()))


def sessionize_intervals(
    intervals_df: DataFrame, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add ``chain_start``, shared by a customer's intervals that overlap or are at most ``max_gap`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col(start_col) > prev_max_end + F.lit(max_gap)
    )
    flagged_df = intervals_df.withColumn(
        "chain_start", F.when(is_new_session, F.col(start_col))
    )
    return flagged_df.withColumn(
        "chain_start", F.max("chain_start").over(customer_window)
    )
