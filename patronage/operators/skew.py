"""Helpers that let adaptive query execution (AQE) split skewed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clear_partitioning_info(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, hiding from the planner that they are partitioned by ``key``.

    AQE does not split a skewed join that shares its partitioning with an upstream or downstream aggregation,
    so one task would get all rows of a hot key. Apply this between the two to allow the split.
    """
    return df.withColumn(key, F.greatest(key, key))
