"""Changes in churn tiers and RFM segments over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.functions.numbers import cast_decimals_to_double, total
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import measures_to_struct, value_measures
from patronage.operators.history import (
    HISTORY_COLUMNS,
    compute_month_end_scores,
    count_tier_transitions,
)
from patronage.operators.scoring import with_value_scores
from patronage.operators.sets import union_all
from patronage.sources.layout import partition_by_month, month_partition_value
from patronage.sources.store import Store
from patronage.sources.tables import read_tables

HISTORY_TABLE = "churn_tier_history"


def churn_tier_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_end: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish customer churn scores for every past month-end, or recompute a single ``month_end``.

    Each snapshot uses its month-end as the reference date. The table is partitioned by month-end, so a single
    partition can be overwritten to pick up late-arriving data.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    if month_end is None:
        history = compute_month_end_scores(
            base.customers, base.activity, base.today, rules
        )
    elif (month_end + timedelta(days=1)).day == 1:
        as_of_date = date_literal(month_end)
        history = (
            base.churn_scores(as_of_date)
            .withColumn("month_end", as_of_date)
            .select(*HISTORY_COLUMNS)
        )
    else:
        raise ValueError(f"{month_end} is not the last day of a month")
    store = Store(spark, output_dir)
    layout = partition_by_month("month_end")
    with store.commit():
        if month_end is None or HISTORY_TABLE not in store:
            store.replace(HISTORY_TABLE, history, layout)
        else:
            store.drop_partitions(HISTORY_TABLE, [month_partition_value(month_end)])
            store.append(HISTORY_TABLE, history)
    return store.read(HISTORY_TABLE)


def churn_tier_transitions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customer transitions between each pair of tiers across consecutive month-ends.

    Includes customers whose tier is unchanged. ``month_end`` is the later of the two dates, and the shares for
    each ``from_tier`` sum to 1.
    """
    base = CustomerBase(read_tables(spark, data_dir), rules)
    transitions = count_tier_transitions(
        compute_month_end_scores(base.customers, base.activity, base.today, rules)
    )
    from_tier_total = F.sum("customers").over(
        Window.partitionBy("month_end", "from_tier")
    )
    return transitions.dropna(subset="from_tier").withColumn(
        "share_of_from_tier", F.col("customers") / from_tier_total
    )


def ltv_segment_migration(
    spark: SparkSession,
    data_dir: str,
    days_back: int = 90,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize customers and LTV by segment ``days_back`` days ago and now. Later signups migrate from ``New``."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    prior_date = F.date_sub(base.today, days_back)
    # Aggregate the measures for both dates into one row to avoid joining the prior and current scores.
    snapshots = base.value_scores(
        then=measures_to_struct(value_measures(prior_date, rules))
    ).select(
        "customer_id",
        (F.col("signup_date") <= prior_date).eqNullSafe(True).alias("had_signed_up"),
        F.col("rfm_segment").alias("to_segment"),
        F.col("estimated_ltv_inr").alias("value_now"),
        "then.*",
    )
    prior_scores = with_value_scores(snapshots.filter("had_signed_up"), rules)
    return cast_decimals_to_double(
        union_all([prior_scores, snapshots.filter(~F.col("had_signed_up"))])
        .groupBy(
            F.coalesce("rfm_segment", F.lit("New")).alias("from_segment"), "to_segment"
        )
        .agg(
            F.count("*").alias("customers"),
            total("estimated_ltv_inr").alias("ltv_before_inr"),
            F.sum("value_now").alias("ltv_now_inr"),
        )
    )
