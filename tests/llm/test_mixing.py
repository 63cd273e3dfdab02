"""Tests for source mix targets against a reference implementation, and for systematic sampling guarantees."""

import math
from collections import Counter
from itertools import cycle

import pytest

from patronage.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from patronage.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    check_and_collect_base_columns,
    to_multiset,
    split_words,
)


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining, uncapped_weights = sizes.total() - sum(capped.values()), {
            s: w for s, w in weights.items() if s not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return sizes, targets | capped
        capped |= newly_capped


def assert_matches_targets(plan, rows):
    sizes, targets = reference_targets(rows)
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            sizes[source], 1
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else [0])
            for row in source_rows
        )
        assert abs(sum(row.copies - rate for row in source_rows if row.size)) < 1.001
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sample_corpus(spark, sample_dir, sample_rows):
    plan = source_mix(spark, sample_dir).collect()
    assert_matches_targets(plan, sample_rows)
    assert all(row.taken == row.copies * row.size for row in plan)


def test_skewed_source_with_excess_redistributed_twice(spark, as_on_a_cluster):
    counts = {"a": 5, "b": 150, "c": 900, "d": 60, None: 100}
    rows = [
        (i, "word " * (i % 7), source)
        for source, count in counts.items()
        for i in range(count)
    ]
    plans = [
        plan_mix(documents(spark, rows, num_partitions), TRAINING_MIX).collect()
        for num_partitions in (1, 5)
    ]
    assert_matches_targets(plans[0], rows)
    assert to_multiset(plans[0]) == to_multiset(plans[1])


def test_named_weights_volume_and_seed(spark):
    df = documents(spark, [(i, "two words", "abc"[i % 3]) for i in range(120)])
    weights = named_weights({"a": 5, "b": 1})
    mixes = [
        mix_sources(df, MixConfig(weights, volume=0.5, seed=seed)).collect()
        for seed in (1, 2)
    ]
    assert all(
        Counter(row.source for row in rows) == {"a": 50, "b": 10} for rows in mixes
    )
    assert to_multiset(mixes[0]) != to_multiset(mixes[1])


def test_edge_case_rows(odd_documents):
    plan = plan_mix(odd_documents, TRAINING_MIX).collect()
    assert_matches_targets(plan, EDGE_CASE_ROWS)
    mixed = check_and_collect_base_columns(mix_sources(odd_documents, TRAINING_MIX))
    assert set(mixed) <= set(EDGE_CASE_ROWS)
    planned = to_multiset(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        to_multiset((doc_id, source) for doc_id, _, source in mixed.elements())
        == planned
    )


def test_empty_input_and_null_text(spark, no_documents):
    assert (
        plan_mix(no_documents, TRAINING_MIX).collect()
        == mix_sources(no_documents, TRAINING_MIX).collect()
        == []
    )
    assert plan_mix(documents(spark, [(1, None, "a")]), TRAINING_MIX).collect() == [
        (1, "a", 0, 0, 0.0, 0)
    ]
