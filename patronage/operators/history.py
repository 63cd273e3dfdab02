"""Churn scores for every past month-end, from one pass over the activity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.functions.dates import to_month_index, month_start, from_month_index
from patronage.functions.numbers import inclusive_sequence, total
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.operators.scoring import CHURN_COLUMNS, add_churn_scores
from patronage.operators.sets import union_all

HISTORY_COLUMNS = ("customer_id", "month_end", *CHURN_COLUMNS[1:])
_ACTIVITIES_PER_TASK = 2**20
_MONTHS_PER_TASK = 2**21


def _customer_month_window() -> WindowSpec:
    """Return a per-customer window ordered by month-end. Scores and transitions share it to reuse one sort."""
    return Window.partitionBy("customer_id").orderBy("month_end")


def _num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def _num_scoring_partitions(
    customers: DataFrame, activity_count: int, final_month: Column, lookback_months: int
) -> int:
    """Estimate the partition count, assuming an activity affects its own month and the next ``lookback_months``.

    Adaptive query execution would size partitions by the shuffled rows, which are far fewer than the exploded
    rows. Activity is included because it adds months before signup and for customer ids missing from the hub.
    """
    tenure = final_month - to_month_index("signup_date") + 1
    estimated_rows = customers.agg(total(tenure, tenure > 0)).collect()[0][
        0
    ] + activity_count * (lookback_months + 1)
    return _num_partitions(customers.sparkSession, estimated_rows, _MONTHS_PER_TASK)


def _preaggregate_by_month_part(activity: DataFrame, activity_count: int) -> DataFrame:
    """Compute the latest activity date and row count per customer, date bucket (``part``) and input partition.

    A plain aggregation would put all groups in the session's fixed number of shuffle partitions, so the
    partition count is derived from the row count instead. The input partition id salts the key to mitigate skew.
    """
    day = F.col("activity_date")
    keys = ("customer_id", "part", "input_partition")
    # Month-end trend period boundaries fall between the 27th and the 3rd, so days 4-26 can share a bucket.
    date_bucket = F.when(
        F.dayofmonth(day).between(4, 26), F.date_add(month_start(day), 3)
    ).otherwise(day)
    return (
        activity.select(
            "customer_id",
            day,
            date_bucket.alias("part"),
            F.spark_partition_id().alias("input_partition"),
        )
        .repartition(
            _num_partitions(
                activity.sparkSession, activity_count, _ACTIVITIES_PER_TASK
            ),
            *keys,
        )
        .groupBy(*keys)
        .agg(F.max(day).alias("activity_date"), F.count("*").alias("activity_rows"))
        .drop("input_partition")
    )


def compute_month_end_scores(
    customers: DataFrame,
    activity: DataFrame,
    end_date: Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute point-in-time churn scores for each customer and ``month_end`` from signup through ``end_date``.

    Activity is pre-aggregated into date buckets, so the date range bounds the rows per customer. Each bucket
    is then exploded to the few month-ends whose trend periods can include it, and each hub row to all its
    month-ends. Partition counts scale with the number of activity rows and month-ends, so per-task memory does
    not grow with table size.
    """
    day = F.col("activity_date")
    lookback_months = 2 * rules.trend_months
    final_month = to_month_index(F.date_add(end_date, 1)) - 1
    activity_count = activity.count()
    preaggregated = (
        union_all(
            [
                _preaggregate_by_month_part(activity, activity_count),
                customers.select("customer_id", "signup_date"),
            ]
        )
        .repartition(
            _num_scoring_partitions(
                customers, activity_count, final_month, lookback_months
            ),
            "customer_id",
        )
        .groupBy("customer_id", "part", "signup_date")
        .agg(
            F.max(day).alias("activity_date"),
            F.sum("activity_rows").alias("activity_rows"),
        )
    )

    first_month = to_month_index(F.coalesce(day, "signup_date"))
    last_month = F.least(to_month_index(day) + lookback_months, final_month)
    month_end = F.last_day(from_month_index(F.col("month")))
    customer_months = (
        preaggregated.withColumn(
            "month", F.explode(inclusive_sequence(first_month, last_month))
        )
        .groupBy("customer_id", "month")
        .agg(
            F.max("signup_date").alias("signup_date"),
            F.max(day).alias("last_day"),
            total("activity_rows", rules.in_last_period(day, month_end)).alias(
                "last_3mo_activity"
            ),
            total("activity_rows", rules.in_prior_period(day, month_end)).alias(
                "prior_3mo_activity"
            ),
        )
        .withColumn("month_end", month_end)
    )

    features = customer_months.withColumn(
        "recency_days",
        F.datediff("month_end", F.max("last_day").over(_customer_month_window())),
    )
    return add_churn_scores(
        features.filter(F.col("signup_date").isNotNull()), rules
    ).select(*HISTORY_COLUMNS)


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count customers per ``month_end``, ``from_tier`` and ``to_tier``; a customer's first ``from_tier`` is null."""
    previous_tier = F.lag("churn_risk_tier").over(_customer_month_window())
    return (
        history.select(
            "month_end",
            previous_tier.alias("from_tier"),
            F.col("churn_risk_tier").alias("to_tier"),
        )
        .groupBy("month_end", "from_tier", "to_tier")
        .agg(F.count("*").alias("customers"))
    )
