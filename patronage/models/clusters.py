"""Customer clustering with k-means, initialized from the rule-based segments.

MLlib's KMeans does not accept initial centroids. Initializing from the segment means makes the result
deterministic, and its within-cluster sum of squares never exceeds the segments', since no iteration increases it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.rules import DEFAULT_RULES, SEGMENTS, Rules
from patronage.operators.customer_base import CustomerBase
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables

Point = Sequence[float]

_MAX_PASSES = 1000
# Clustering has converged when another iteration would reassign at most this fraction of customers.
_CONVERGENCE_FRACTION = 0.01


def standardize(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add ``features`` scaled to mean 0 and standard deviation 1. Constant features become 0."""
    aggregates = [
        F.array(F.avg(col), F.when(F.max(col) > F.min(col), F.stddev_pop(col)))
        for col in features.values()
    ]
    stats = df.agg(*aggregates).collect()[0]
    return df.withColumns(
        {
            name: (col - mean) / stddev if stddev else F.lit(0.0)
            for (name, col), (mean, stddev) in zip(features.items(), stats, strict=True)
        }
    )


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its 1-based ``number``."""

    def build_candidate(cluster_id: int, centroid: Point) -> Column:
        deltas = [
            F.col(name) - value
            for name, value in zip(feature_cols, centroid, strict=True)
        ]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )

    return F.array_min(
        F.array(*[build_candidate(*entry) for entry in enumerate(centroids, start=1)])
    )


def assign_kmeans_clusters(
    points: DataFrame, feature_cols: Sequence[str], group_col: str, num_clusters: int
) -> Column:
    """Assign clusters with Lloyd's algorithm from the ``group_col`` means, with one small aggregation per iteration."""
    mean = F.array(*[F.avg(name) for name in feature_cols]).alias("mean")
    centroids = [
        row.mean for row in sorted(points.groupBy(group_col).agg(mean).collect())
    ]
    if not centroids:
        return F.lit(1)
    previous = F.lit(0)
    for _ in range(_MAX_PASSES):
        if len(centroids) < num_clusters and (
            new_centroid := _find_farthest_point(points, feature_cols, centroids)
        ):
            centroids = [*centroids, new_centroid]
            previous = F.lit(0)
            continue
        current = _nearest_centroid(feature_cols, centroids).number
        assigned = points.withColumns({"current": current, "previous": previous})
        reassigned = F.count_if(F.col("current") != F.col("previous")).alias("moved")
        cluster_stats = sorted(
            assigned.groupBy("current")
            .agg(mean, reassigned, F.count("*").alias("size"))
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= _CONVERGENCE_FRACTION * sum(
            row.size for row in cluster_stats
        ):
            return previous
        centroids = [row.mean for row in cluster_stats]
        previous = current
    raise ArithmeticError(f"the clusters have not settled after {_MAX_PASSES} passes")


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid to seed a cluster, or None if all lie on a centroid."""
    candidate = F.struct(
        _nearest_centroid(feature_cols, centroids).distance, F.array(*feature_cols)
    )
    distance, point = points.agg(F.max(candidate)).collect()[0][0]
    return point if distance > 1e-20 else None


def customer_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group customers with any activity into five clusters by recency, frequency, spend and source diversity.

    Recency and spend are log-transformed, and all four features are standardized. The output includes the
    RFM segment for comparison.
    """
    scored = CustomerBase(read_tables(spark, data_dir), rules).value_scores()
    features = {
        "recency": F.log1p("recency_days"),
        "frequency": F.col("frequency_months"),
        "spend": F.log1p(F.greatest("monetary_6mo_inr", F.lit(0))),
        "diversity": F.col("source_diversity"),
    }
    active_customers = scored.filter(F.col("recency_days").isNotNull())
    points = materialize(
        standardize(active_customers, features).select(
            "customer_id", "rfm_segment", *features
        )
    )
    cluster_id = assign_kmeans_clusters(
        points, list(features), "rfm_segment", len(SEGMENTS)
    )
    return points.select("customer_id", "rfm_segment", cluster_id.alias("cluster_id"))
