"""Partitioning and sort order for incremental tables, so a batch reads and rewrites only affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

BUCKETS_SETTING = "spark.patronage.buckets"


class PartitionLayout(NamedTuple):
    """A table's partition expression and sort order.

    ``partition`` is an integer SQL expression over key columns only. Files are sorted by the ``order`` columns.
    If ``gather`` is set, rows are rebalanced by partition before writing to reduce the number of output files.
    """

    partition: str
    order: Sequence[str]
    gather: bool = True


def month_partition_expr(column: str) -> str:
    return f"year({column}) * 100 + month({column})"


def month_partition_value(day: date) -> int:
    return day.year * 100 + day.month


def partition_by_month(column: str, *extra_sort_columns: str) -> PartitionLayout:
    """Partition by month and sort by date. A late-arriving row touches only its month and its day's row groups."""
    return PartitionLayout(month_partition_expr(column), (column, *extra_sort_columns))


def partition_by_range(column: str, width: int) -> PartitionLayout:
    """Partition into fixed-width ranges, for integer IDs that increase over time."""
    return PartitionLayout(f"{column} div {width}", (column,))


def partition_by_hash(spark: SparkSession, column: str) -> PartitionLayout:
    """Hash-partition keys unsuited to month or range partitioning. The bucket count is fixed at table creation.

    Uses the same hash as Spark's shuffle, so rows that were just grouped by the key need no extra shuffle.
    """
    return PartitionLayout(
        f"pmod(hash({column}), {int(spark.conf.get(BUCKETS_SETTING, '8'))})",
        (column,),
        gather=False,
    )
