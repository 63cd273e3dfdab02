"""Set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def left_join_fill_zero(spine_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join ``counts_df`` onto ``spine_df`` on their shared columns, filling missing counts with zero."""
    join_keys = [name for name in spine_df.columns if name in counts_df.columns]
    return spine_df.join(counts_df, join_keys, "left").fillna(
        0, [name for name in counts_df.columns if name not in join_keys]
    )


def union_with_precedence(
    preferred_df: DataFrame, fallback_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``preferred_df`` with the rows of ``fallback_df`` whose keys are not in ``preferred_df``."""
    return preferred_df.unionByName(
        fallback_df.join(preferred_df, list(keys), "left_anti")
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` upserted, adding ``change_kind``: inserted, updated or unchanged."""
    values = F.struct(*[name for name in target_df.columns if name not in keys])
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return (
        target_df.select(*keys, values.alias("before"))
        .join(source_df.select(*keys, values.alias("after")), list(keys), "full")
        .select(
            *keys,
            F.coalesce(after, before).alias("merged"),
            change_kind.alias("change_kind"),
        )
        .select(*keys, "merged.*", "change_kind")
        .select(*target_df.columns, "change_kind")
    )
