"""Hamming distance self-join of 64-bit fingerprints, using binary tries.

Trie nodes are traversed in pairs, accumulating the Hamming distance between their prefixes. A pair and all its
descendants are pruned once that distance exceeds the error budget.

Allowing the full budget ``k`` at the root would prune almost nothing in the upper levels. Instead, the bits
are split into ``k + 1`` blocks, with one trie per block, keyed on the fingerprint rotated to start there. By
the cycle lemma, two fingerprints within ``k`` bits have a trie in which their first ``j`` blocks differ in
fewer than ``j`` bits, for every ``j``. The budget can thus start at 0 and grow by 1 per block, missing no match.

Spark expands the upper levels until each node pair has few enough keys for one task. Tasks search the rest locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import lengths_to_offsets, runs
from patronage.sources.scratch import spool

BITS = 64
MAX_KEYS_PER_TASK = 2**15
# Trie levels that Spark descends per iteration, and node pairs that a task expands per iteration.
_STRIDE = 4
_MAX_FRONTIER_SIZE = 2**16
_NODE_PAIR_KEY = ["turn", "low", "high"]


def _block_starts(max_distance: int) -> list[int]:
    return [block * BITS // (max_distance + 1) for block in range(max_distance + 1)]


def error_budgets(max_distance: int) -> np.ndarray:
    """Return the maximum Hamming distance allowed between two prefixes at each depth from 0 to 64."""
    return np.searchsorted(_block_starts(max_distance)[1:], np.arange(BITS + 1))


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _assign_node_pair(
    keys_df: DataFrame, other_prefix: Column, depth: int
) -> DataFrame:
    """Assign each key to the node pair formed by its prefix at ``depth`` and ``other_prefix``."""
    prefix = _node_prefix(depth)
    return keys_df.select(
        "turn",
        "key",
        F.least(prefix, other_prefix).alias("low"),
        F.greatest(prefix, other_prefix).alias("high"),
    )


def _descend(keys_df: DataFrame, depth: int, levels: int, budget: int) -> DataFrame:
    """Reassign keys from node pairs at ``depth`` to the descendant pairs that stay within ``budget``."""
    flip_masks = F.explode(F.sequence(F.lit(0), F.lit(2**levels - 1)))
    xor_mask = F.shiftleft(F.col("low").bitwiseXOR(F.col("high")), levels).bitwiseOR(
        F.col("flips")
    )
    within_budget_df = keys_df.withColumn("flips", flip_masks).filter(
        F.bit_count(xor_mask) <= budget
    )
    return _assign_node_pair(
        within_budget_df,
        _node_prefix(depth + levels).bitwiseXOR(xor_mask),
        depth + levels,
    )


def partition_node_pairs(
    fingerprints_df: DataFrame, max_distance: int, task_keys: int
) -> DataFrame:
    """Return node pairs (``turn``, ``depth``, ``keys``) covering every match, with at most ``task_keys`` keys each."""
    budgets = error_budgets(max_distance)
    depth = int(np.flatnonzero(budgets == 0)[-1])
    rotations_df = fingerprints_df.withColumn(
        "turn", F.explode(F.lit(_block_starts(max_distance)))
    )
    rotated_key = F.expr(
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
    )
    keys_df = _assign_node_pair(
        rotations_df.withColumn("key", rotated_key), _node_prefix(depth), depth
    )
    result_dfs = []
    while keys_df is not None:
        oversized_df = spool(
            keys_df.groupBy(*_NODE_PAIR_KEY).count().filter(F.col("count") > task_keys)
        )
        within_limit_df = keys_df
        next_level_df = None
        levels = min(_STRIDE, BITS - depth)
        if not oversized_df.isEmpty():
            flagged_df = spool(keys_df.join(oversized_df, _NODE_PAIR_KEY, "left"))
            within_limit_df = flagged_df.filter(F.col("count").isNull())
            next_level_df = _descend(
                flagged_df.filter(F.col("count").isNotNull()),
                depth,
                levels,
                int(budgets[depth + levels]),
            )
        has_both_nodes = (F.min(_node_prefix(depth)) == F.col("low")) & (
            F.max(_node_prefix(depth)) == F.col("high")
        )
        grouped_df = within_limit_df.groupBy(*_NODE_PAIR_KEY).agg(
            F.collect_list("key").alias("keys"), has_both_nodes.alias("real")
        )
        candidates_df = grouped_df.filter(F.col("real") & (F.size("keys") > 1))
        result_dfs.append(
            candidates_df.select("turn", F.lit(depth).alias("depth"), "keys")
        )
        keys_df, depth = next_level_df, depth + levels
    return reduce(DataFrame.unionByName, result_dfs)


def _find_near_pairs(
    keys: np.ndarray, pairs: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching keys under the given node pairs.

    A node is a range of sorted ``keys``. Each column of ``pairs`` holds the start and stop of two nodes, their
    depth and the Hamming distance between their prefixes. Depth-first traversal keeps the stack small.
    """
    cumulative_ones = np.zeros((BITS, len(keys) + 1), np.int32)
    for level in range(BITS):
        cumulative_ones[level, 1:] = np.cumsum(keys >> (BITS - 1 - level) & 1)
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= budgets[BITS]
        )
        yield left[is_match], right[is_match]

        a_start, a_stop, b_start, b_stop, depth, distances = pairs[:, ~is_leaf_pair]
        a_bounds = (
            a_start,
            a_stop - cumulative_ones[depth, a_stop] + cumulative_ones[depth, a_start],
            a_stop,
        )
        b_bounds = (
            b_start,
            b_stop - cumulative_ones[depth, b_stop] + cumulative_ones[depth, b_start],
            b_stop,
        )
        children = np.hstack(
            [
                np.stack(
                    [
                        *a_bounds[a : a + 2],
                        *b_bounds[b : b + 2],
                        depth + 1,
                        distances + (a != b),
                    ]
                )
                for a in (0, 1)
                for b in (0, 1)
            ]
        )
        a_start, a_stop, b_start, b_stop, depth, distances = children
        frontier = children[
            :,
            (a_start < a_stop)
            & (b_start < b_stop)
            & (a_start <= b_start)
            & (distances <= budgets[depth]),
        ]
        stack += [
            frontier[:, start : start + _MAX_FRONTIER_SIZE].copy()
            for start in range(0, frontier.shape[1], _MAX_FRONTIER_SIZE)
        ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of ``left`` and ``right`` in place. ``roots`` maps each element to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _link_node_pairs(node_pairs: pa.RecordBatch, budgets: np.ndarray) -> pa.RecordBatch:
    sizes = node_pairs["keys"].value_lengths().to_numpy()
    pair_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = lengths_to_offsets(sizes)
    keys = node_pairs["keys"].flatten().to_numpy().view(np.uint64)
    keys = keys[np.lexsort([keys, pair_indices])]
    depth = node_pairs["depth"].to_numpy()
    start = offsets[:-1]
    stop = offsets[1:]
    prefixes = keys >> (BITS - depth[pair_indices]).astype(np.uint64)
    split = start + np.add.reduceat(prefixes == prefixes[start][pair_indices], start)
    distances = np.bitwise_count(prefixes[start] ^ prefixes[stop - 1])
    pairs = np.stack(
        [start, split, np.where(distances > 0, split, start), stop, depth, distances]
    ).astype(np.int32)

    rotation = node_pairs["turn"].to_numpy()[pair_indices].astype(np.uint64)
    fingerprints, fingerprint_indices = np.unique(
        (keys >> rotation | keys << (BITS - rotation) % BITS).view(np.int64),
        return_inverse=True,
    )
    roots = np.arange(len(fingerprints))
    for left, right in _find_near_pairs(keys, pairs, budgets):
        _union_sets(roots, fingerprint_indices[left], fingerprint_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def _link_batches(
    budgets: np.ndarray, task_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in runs(
            batch["keys"].value_lengths().to_numpy(), max(task_keys, MAX_KEYS_PER_TASK)
        ):
            yield _link_node_pairs(batch[chunk], budgets)


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, task_keys: int = MAX_KEYS_PER_TASK
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each connected component of near-duplicate fingerprints.

    The ``fingerprint`` values must be distinct. Every pair within ``max_distance`` is found, but tasks emit only local
    spanning forests, so a dense cluster does not output all its pairs. ``task_keys`` bounds memory, not results.
    """
    if not 0 <= max_distance < BITS or task_keys < 2:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS - 1}, and task_keys be at least 2"
        )
    find_edges = partial(_link_batches, error_budgets(max_distance), task_keys)
    return partition_node_pairs(fingerprints_df, max_distance, task_keys).mapInArrow(
        find_edges, "one long, other long"
    )
