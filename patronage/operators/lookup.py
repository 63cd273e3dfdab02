"""Look up a batch's keys in a much larger table without a full scan or shuffle of that table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import MASK_BITS, bit
from patronage.sources.store import Store, Transform

# The Bloom filter has 2**20 64-bit words, giving a false positive rate of about 1% at five million keys.
_WORD_INDEX_BITS = 20


def build_bloom_filter(keys_df: DataFrame) -> Transform:
    """Build a Bloom filter from ``keys_df``, as a transform for DataFrames with the same key columns and types.

    False positives are possible, so an exact match must follow. The broadcast size is bounded: too many keys
    only make the filter less selective. Spark's built-in runtime filters do not help here, since they require
    a selective predicate on the small side.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    bit1, bit2, bit3 = [
        bit(F.pmod(F.shiftright(key_hash, shift), MASK_BITS)) for shift in (0, 6, 12)
    ]
    key_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(key_mask).alias("filter_bits")
    )
    may_match = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(key_mask) == key_mask
    )
    return lambda rows: rows.join(F.broadcast(filter_df), may_match, "left_semi")


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )


def read_pruned(
    store: Store, table_name: str, keys_df: DataFrame, then: Transform | None = None
) -> DataFrame:
    """Read a table, using its storage layout to skip data that cannot match ``keys_df``.

    The scan is limited to the keys' partitions and their min/max ranges of the sort column. Both filters are
    pushed down as literals, so other files and row groups are skipped regardless of the number of keys.
    """
    layout = store.layout(table_name)
    sort_col = layout.order[0]
    bounds = (
        keys_df.groupBy(F.expr(layout.partition))
        .agg(F.min(sort_col), F.max(sort_col))
        .collect()
    )
    in_range = _any_of(
        [
            F.lit(False),
            *[F.col(sort_col).between(low, high) for _, low, high in sorted(bounds)],
        ]
    )

    def apply_range_filter(rows: DataFrame) -> DataFrame:
        return then(rows.filter(in_range)) if then else rows.filter(in_range)

    return store.read(
        table_name, apply_range_filter, {partition for partition, _, _ in bounds}
    )


def lookup_candidate_rows(
    store: Store, table_name: str, keys_df: DataFrame
) -> DataFrame:
    """Return all table rows that match ``keys_df``, plus some false positives. ``keys_df`` is read twice."""
    return read_pruned(store, table_name, keys_df, build_bloom_filter(keys_df))


def anti_join_table(
    rows: DataFrame, store: Store, table_name: str, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not in the stored table, which must have a storage layout."""
    return rows.join(
        lookup_candidate_rows(store, table_name, rows.select(*join_keys)),
        list(join_keys),
        "left_anti",
    )
