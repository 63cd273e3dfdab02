"""Checks for integrity constraints that Parquet does not enforce. Each returns the violating rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``."""
    return df.filter(reduce(or_, map(F.isnull, columns)))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_rows(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows whose ``customer_id`` is not in the hub. Pre-aggregate the input, as the join key may be skewed."""
    return df.join(customers, "customer_id", "left_anti").select(*df.columns)
