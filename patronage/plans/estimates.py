"""Approximate aggregations that use small, mergeable sketches to avoid shuffling every customer ID."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.numbers import count_true, cast_decimals_to_double, total
from patronage.functions.rules import DEFAULT_RULES, QUINTILES, Rules
from patronage.operators.activity import unify_activity
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import value_measures
from patronage.operators.scoring import tile_metrics, with_segment
from patronage.sources.schemas import SOURCE_TAGS, TRANSACTIONS
from patronage.sources.scratch import materialize
from patronage.sources.store import publish
from patronage.sources.tables import read_tables

SKETCH_TABLE = "monthly_customer_sketches"

# Log2 sketch sizes. Standard error is 0.8% at 16 KB for HLL and 0.55% at about 256 KB for theta.
HLL_LG_CONFIG_K = 14
THETA_SIZE = 15
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MERGE_SALT_BUCKETS = 128


def _get_sketch_key() -> Column:
    """Hash the customer ID to a number, because sketches ignore empty strings."""
    return F.xxhash64("customer_id")


def _get_merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so that no single task has to merge every partial sketch."""
    return (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active customer IDs per month, quarter and year, by source and overall.

    Publishes one HyperLogLog sketch per month and source, then merges those sketches for each period.
    """
    sketches = (
        unify_activity(read_tables(spark, data_dir))
        .groupBy(
            month_start("activity_date").alias("activity_month"),
            "source",
            _get_merge_salt(),
        )
        .agg(
            F.count("*").alias("activity_rows"),
            F.hll_sketch_agg(_get_sketch_key(), HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("activity_month", "source")
        .agg(
            F.sum("activity_rows").alias("activity_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    return (
        publish(sketches, SKETCH_TABLE, output_dir)
        .withColumn("period_kind", F.explode(F.lit(["month", "quarter", "year"])))
        .withColumn(
            "period_start", F.call_function("trunc", "activity_month", "period_kind")
        )
        .withColumn("source", F.explode(F.array("source", F.lit("all"))))
        .groupBy("period_kind", "period_start", "source")
        .agg(
            F.sum("activity_rows").alias("activity_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer ID union and intersection sizes for each source pair, using one theta sketch per source."""
    sketches = (
        unify_activity(read_tables(spark, data_dir))
        .groupBy("source", _get_merge_salt())
        .agg(F.theta_sketch_agg(_get_sketch_key(), THETA_SIZE).alias("sketch"))
    )

    def merge_source_sketches(tag: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col("source") == tag, F.col("sketch")), THETA_SIZE
        ).alias(tag)

    def estimate_overlap(source_a: str, source_b: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(source_a, source_b, THETA_SIZE)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(source_a, source_b)
        )
        return F.struct(
            F.lit(source_a).alias("source_a"),
            F.lit(source_b).alias("source_b"),
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )

    overlaps = [estimate_overlap(*pair) for pair in combinations(SOURCE_TAGS, 2)]
    return sketches.agg(*map(merge_source_sketches, SOURCE_TAGS)).select(
        F.inline(F.array(*overlaps))
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, such as shared or automated accounts, with at least ``1 / one_in`` of activity rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also meet the
    threshold, and at most ``one_in`` buckets can. The second pass computes exact counts for IDs in those buckets.
    """
    activity = unify_activity(read_tables(spark, data_dir))
    bucket = F.pmod(_get_sketch_key(), 16 * one_in)
    bucket_counts = materialize(
        activity.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    )
    total_rows = bucket_counts.agg(total("rows")).collect()[0][0]
    candidate_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("rows") * one_in >= total_rows).collect()
    ]
    return (
        activity.filter(bucket.isin(candidate_buckets))
        .groupBy("customer_id")
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") * one_in >= total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per product category and month."""
    probabilities = {"p50_inr": 0.5, "p90_inr": 0.9, "p99_inr": 0.99}
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        read_tables(spark, data_dir)[TRANSACTIONS]
        .filter(F.col("amount") > 0)
        .groupBy(
            "product_category", month_start("transaction_date").alias("purchase_month")
        )
        .agg(
            F.count("*").alias("purchases"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign RFM scores and segments from approximate quintile cutoffs, without ranking. Ties get equal scores."""
    base = CustomerBase(read_tables(spark, data_dir), rules)
    customer_measures = base.measure(value_measures(base.today, rules))
    features = materialize(
        cast_decimals_to_double(
            customer_measures.drop("signup_date", "source_diversity")
        )
    )
    metrics = tile_metrics(rules)
    probabilities = [quintile / QUINTILES for quintile in range(1, QUINTILES)]
    metrics_df = features.withColumns(metrics)
    all_cutoffs = metrics_df.approxQuantile(
        list(metrics), probabilities, 1 / QUANTILE_ACCURACY
    )
    quintile_cols = {
        name: 1 + count_true(F.col(name) > cutoff for cutoff in cutoffs)
        for name, cutoffs in zip(metrics, all_cutoffs, strict=True)
    }
    score_cols = "r_score", "f_score", "m_score", "rfm_segment"
    return with_segment(metrics_df.withColumns(quintile_cols)).select(
        *features.columns, *score_cols
    )
