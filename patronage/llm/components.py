"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import spool


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return spool(edges_df.filter(F.col("high") != F.col("low")).distinct())


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges between ``one`` and ``other``.

    Roots and isolated nodes are omitted. In each iteration a node's parent is its smallest neighbour. The edge to
    the parent is redirected to the grandparent, and every other edge to the parents of its endpoints, until only
    stars remain (based on Liu and Tarjan, 2019). The edge count never grows, and long chains halve each iteration.
    Skew from huge components is safe: minimums are pre-aggregated, and AQE can split both joins.
    """
    high, low = F.col("high"), F.col("low")
    edges_df = _canonicalize_edges(input_edges_df, F.col("one"), F.col("other"))
    while True:
        neighbours_df = edges_df.select(
            F.stack(F.lit(2), high, low, low, high).alias("node", "neighbour")
        )
        parents_df = spool(
            neighbours_df.groupBy("node")
            .agg(F.min("neighbour").alias("parent"), F.count("*").alias("degree"))
            .filter(F.col("parent") < F.col("node"))
        )
        if parents_df.filter(F.col("degree") > 1).isEmpty():
            return parents_df.select("node", F.col("parent").alias("root"))
        for endpoint in ("high", "low"):
            endpoint_parents_df = parents_df.select(
                F.col("node").alias(endpoint),
                F.col("parent").alias(f"{endpoint}_parent"),
            )
            edges_df = edges_df.join(endpoint_parents_df, endpoint, "left")
        new_high = F.when(F.col("high_parent") == low, high).otherwise(
            F.col("high_parent")
        )
        edges_df = _canonicalize_edges(
            edges_df, new_high, F.coalesce("low_parent", low)
        )
