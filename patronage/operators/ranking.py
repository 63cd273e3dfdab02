"""Exact global ranking operators.

An unpartitioned window sends every row to one task. These operators range-partition the rows instead,
and collect only one total per partition. Ending the sort order with a unique column spreads even a heavily
skewed value over many partitions. Ntiles need only their boundary rows, which are selected without a sort.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import count_true, percentile_rank
from patronage.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the partition id in its upper bits and the row index in the lower 33.
_ROW_BITS = 33
# Rows sampled per rank range in each selection pass. A pass narrows the range by a factor of about 30.
_SAMPLE_ROWS = 2**13
_MAX_PASSES = 50


def row_in_partition(row_id: Column) -> Column:
    """Extract a row's zero-based index within its partition from its ``monotonically_increasing_id``."""
    return row_id.bitwiseAND(2**_ROW_BITS - 1)


def _partition_offsets(rows: DataFrame, partition_id: Column, value: Column) -> Column:
    """Return the sum of ``value`` over all partitions preceding each row's partition."""
    totals = dict(rows.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    # Pass the offsets as one string so they reach the JVM in a single call, regardless of the partition count.
    offsets_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")
    return F.get(offsets_array, partition_id.cast("int"))


def with_position(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a consecutive, one-based ``position`` ordered by ``order_by``: a distributed ``row_number``."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so counting and numbering must both read the same materialized partitions.
    materialized_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    row_id = F.col("position")
    partition_offset = _partition_offsets(
        materialized_df, F.shiftright(row_id, _ROW_BITS), F.lit(1)
    )
    return materialized_df.withColumn(
        "position", partition_offset + row_in_partition(row_id) + 1
    )


def with_running_total(
    rows: DataFrame, order_by: SortOrder, value: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value``, ordered by ``order_by``."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            "key_range", F.spark_partition_id()
        )
    )
    partition_offset = _partition_offsets(
        partitioned_df, F.col("key_range"), F.col(value)
    )
    local_running_total = F.sum(value).over(
        Window.partitionBy("key_range").orderBy(*order_by)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + local_running_total
    ).drop("key_range")


@dataclass(frozen=True, eq=False)
class _RankRange:
    """A range of ranks (``places``) for one metric. Its rows satisfy ``reaches_start & ~reaches_stop``."""

    metric: str
    places: range
    reaches_start: Column
    reaches_stop: Column


def _is_at_or_after(value: Column, key: Column, row: tuple) -> Column:
    return (value > row[0]) | ((value == row[0]) & (key >= row[1]))


def _sample_rank_ranges(
    rows: DataFrame, ranges: Sequence[_RankRange], seed: int
) -> list[list[tuple]]:
    """Collect a sorted sample of about ``_SAMPLE_ROWS`` rows per range in one scan, or the whole range if it fits."""
    sample_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 1)
    sample_conditions = [
        r.reaches_start & ~r.reaches_stop & (sample_hash % len(r.places) < _SAMPLE_ROWS)
        for r in ranges
    ]
    # As a filter, the conditions would be inlined into one method that is too long for the JVM to compile.
    table = (
        rows.select(
            "*", F.posexplode(F.array(*sample_conditions)).alias("band", "is_drawn")
        )
        .filter("is_drawn")
        .toArrow()
    )
    samples = [
        table.filter(table["band"].to_numpy() == index) for index in range(len(ranges))
    ]
    return [
        sorted(
            zip(sample[r.metric].to_pylist(), sample["key"].to_pylist(), strict=True)
        )
        for r, sample in zip(ranges, samples, strict=True)
    ]


def _choose_pivots(
    rank_range: _RankRange, sample: list[tuple], ranks: Sequence[int]
) -> list[tuple]:
    """Return the sampled rows three standard deviations to either side of each target rank in the range."""
    margin = math.ceil(1.5 * math.sqrt(len(sample)))
    centers = [
        rank_range.places.index(rank) * len(sample) // len(rank_range.places)
        for rank in ranks
        if rank in rank_range.places
    ]
    pivot_indexes = {
        center + offset for center in centers for offset in (-margin, margin)
    }
    return [
        sample[index] for index in sorted(pivot_indexes) if 0 <= index < len(sample)
    ]


def _split_rank_ranges(
    rows: DataFrame, pivots_by_range: Mapping[_RankRange, list[tuple]]
) -> list[_RankRange]:
    """Split each range at its pivots, computing the pivots' exact ranks in a single aggregation."""
    key = F.col("key")
    columns = {name: F.col(name) for name in rows.columns}
    predicates_by_range = {
        r: [_is_at_or_after(columns[r.metric], key, row) for row in pivots]
        for r, pivots in pivots_by_range.items()
    }
    preceding_counts = F.array(
        *[
            F.count_if(~predicate)
            for predicates in predicates_by_range.values()
            for predicate in predicates
        ]
    )
    pivot_ranks = iter(rows.agg(preceding_counts).collect()[0][0])
    subranges = []
    for rank_range, predicates in predicates_by_range.items():
        rank_bounds = pairwise(
            [
                rank_range.places.start,
                *islice(pivot_ranks, len(predicates)),
                rank_range.places.stop,
            ]
        )
        predicate_pairs = pairwise(
            [rank_range.reaches_start, *predicates, rank_range.reaches_stop]
        )
        subranges += [
            _RankRange(rank_range.metric, range(*bounds), *pair)
            for bounds, pair in zip(rank_bounds, predicate_pairs, strict=True)
        ]
    return subranges


def _select_order_statistics(
    rows: DataFrame, size: int, ranks: Sequence[int]
) -> dict[tuple[str, int], tuple]:
    """Return the (value, key) at each zero-based rank, for every column except ``key``.

    Uses Floyd-Rivest selection: sample to estimate a narrow range around each rank, count exactly to find
    which range contains it, and repeat until the ranges are small enough to collect. No rows are shuffled.
    """
    ranges, results = [
        _RankRange(metric, range(size), F.lit(True), F.lit(False))
        for metric in rows.drop("key").columns
    ], {}
    for seed in range(_MAX_PASSES):
        ranges, pivots_by_range = [
            r for r in ranges if any(rank in r.places for rank in ranks)
        ], {}
        for rank_range, sample in zip(
            ranges, ranges and _sample_rank_ranges(rows, ranges, seed), strict=True
        ):
            if len(sample) == len(rank_range.places):
                results |= {
                    (rank_range.metric, rank): sample[rank - rank_range.places.start]
                    for rank in ranks
                    if rank in rank_range.places
                }
            else:
                pivots_by_range[rank_range] = _choose_pivots(rank_range, sample, ranks)
        if not pivots_by_range:
            return results
        ranges = _split_rank_ranges(rows, pivots_by_range)
    raise ValueError(
        "the rows cannot be told apart; the column that breaks ties must be unique"
    )


def with_ntiles(
    rows: DataFrame, metrics: Mapping[str, Column], num_tiles: int, *, tie_break: str
) -> DataFrame:
    """Add an ``ntile(num_tiles)`` column per non-null metric, breaking ties by the unique column ``tie_break``.

    The first row of each tile is selected as a boundary, with scans shared across metrics, and every row is
    compared with the boundaries. This avoids a sort or join. ``rows`` is read several times; materialize it first.
    """
    key, row_count = F.col(tie_break), rows.count()
    tile_size, remainder = divmod(row_count, num_tiles)
    boundary_ranks = [
        rank
        for tile in range(1, num_tiles)
        if (rank := tile * tile_size + min(tile, remainder)) < row_count
    ]
    metrics_df = rows.select(
        key.alias("key"), *[metric.alias(name) for name, metric in metrics.items()]
    )
    boundaries = _select_order_statistics(metrics_df, row_count, boundary_ranks)
    return rows.withColumns(
        {
            name: 1
            + count_true(
                _is_at_or_after(metric, key, boundaries[name, rank])
                for rank in boundary_ranks
            )
            for name, metric in metrics.items()
        }
    )


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    *,
    tie_break: str,
) -> DataFrame:
    """Compute named percentiles per group: the smallest ``value`` with at least that share of rows at or below it.

    All groups are ranked in one distributed sort, and the target rows are looked up by position, so no task
    has to hold a whole group.
    """
    ranked_df = with_position(
        rows.select(*group_cols, value, tie_break), [*group_cols, value, tie_break]
    )
    positions = [
        F.min("position") - 1 + percentile_rank(F.count("*"), pct)
        for pct in percentiles.values()
    ]
    targets_df = (
        ranked_df.groupBy(*group_cols)
        .agg(F.array(*positions).alias("positions"))
        .select(F.posexplode("positions").alias("index", "position"))
    )
    agg_exprs = [
        F.max(F.when(F.col("index") == i, F.col(value))).alias(name)
        for i, name in enumerate(percentiles)
    ]
    return ranked_df.join(targets_df, "position").groupBy(*group_cols).agg(*agg_exprs)


def split_by_range(rows: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split ``rows`` into ``parts`` ranges of roughly equal size on a non-null integer column."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    fractions = [part / parts for part in range(1, parts + 1)]
    quantiles = (
        rows.agg(F.percentile_approx(column, fractions, 100)).collect()[0][0]
        or [0] * parts
    )
    value, unbounded = F.col(column), [F.lit(True)]
    lower_filters = unbounded + [value > bound for bound in quantiles[:-1]]
    upper_filters = [value <= bound for bound in quantiles[:-1]] + unbounded
    return [
        rows.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
