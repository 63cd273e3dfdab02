"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from patronage.llm.components import find_connected_components
from patronage.llm.hamming_trie import partition_node_pairs, find_spanning_edges
from patronage.llm.queries import simhash_components
from patronage.llm.simhash import drop_near_duplicates, near_duplicate_groups
from patronage.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    check_and_collect_base_columns,
    generate_text,
    to_multiset,
    add_conflicting_columns,
    split_words,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_near_duplicate_clusters(fingerprints, max_distance=3):
    return classes(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    clusters = find_near_duplicate_clusters(
        {fingerprint for _, fingerprint in fingerprints}
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in clusters[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


def generate_clustered_fingerprints(max_distance):
    """Generate fingerprint pairs at or just above the Hamming distance threshold, plus one dense cluster.

    Pairs can differ at any bit, including the sign bit.
    """
    rng, fingerprints = random.Random(max_distance), {0, 2**64 - 1, 2**63}
    for _ in range(100):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randrange(2))
            ),
        }
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 6)))
        for _ in range(500)
    }
    return {to_signed_int64(fingerprint) for fingerprint in fingerprints}


@pytest.mark.parametrize(
    ("distance", "task_keys"), [(3, 10_000), (3, 12), (0, 100), (6, 10_000)]
)
def test_trie_join_components_match_all_pairs_reference(spark, distance, task_keys):
    fingerprints = generate_clustered_fingerprints(distance)
    edges = find_spanning_edges(
        create_literal_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        task_keys,
    ).collect()
    assert classes(fingerprints, edges) == find_near_duplicate_clusters(
        fingerprints, distance
    )


def test_splits_skewed_prefix_across_tasks(spark):
    skewed_df = spark.range(3000).select(
        F.shiftrightunsigned(F.xxhash64("id"), 16).alias("fingerprint")
    )
    assert (
        partition_node_pairs(skewed_df, 3, 500).agg(F.max(F.size("keys"))).first()[0]
        <= 500
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(leaf, 300) for leaf in range(100, 300)]
        + [(7, 7), (1, 0)]
    )
    edges += np.random.default_rng(1).integers(-400, 0, (220, 2)).tolist()
    expected = {
        node: min(component)
        for node, component in classes(range(-400, 301), edges).items()
        if node != min(component)
    }
    assert (
        dict(
            find_connected_components(
                create_literal_df(spark, edges, "one long, other long")
            ).collect()
        )
        == expected
    )


def test_sample_corpus(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in reference_groups(sample_rows)
    ]
    assert to_multiset(simhash_components(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_edge_case_rows(odd_documents):
    expected = [
        (doc_id, to_signed_int64(fingerprint), *group)
        for doc_id, fingerprint, *group in reference_groups(EDGE_CASE_ROWS)
    ]
    assert to_multiset(near_duplicate_groups(odd_documents).collect()) == to_multiset(
        expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_on_a_cluster):
    long_text = generate_text(20, words=3000)
    near_duplicates = [
        (21, long_text + " more", "a"),
        (20, long_text.upper(), "b"),
        (None, long_text, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + near_duplicates))
    )
    distinct_rows = {row for row in EDGE_CASE_ROWS if split_words(row[1])}
    assert check_and_collect_base_columns(deduplicated_df) == Counter(
        [*distinct_rows, (1, None, "a"), near_duplicates[1]]
    )


def test_empty_input(no_documents):
    assert (
        near_duplicate_groups(no_documents).collect()
        == drop_near_duplicates(no_documents).collect()
        == []
    )
