"""Tests comparing term extraction and document frequencies with a reference built on a regex and a Counter."""

import re
from collections import Counter

import numpy as np
import pytest

from patronage.llm import terms
from patronage.llm.corpus import read_documents
from patronage.llm.terms import (
    TermBloomFilter,
    TermExtractor,
    compute_document_frequencies,
)
from patronage.sources.literals import create_literal_df


def test_terms_have_code_point_offsets_and_case_insensitive_hashes():
    extracted = TermExtractor()(["😀 Été_été", "", "ab ba", "AB"])
    spans = np.column_stack([extracted.row, extracted.start, extracted.end])
    assert spans.tolist() == [[0, 2, 5], [0, 6, 9], [2, 0, 2], [2, 3, 5], [3, 0, 2]]
    assert [
        extracted.hashes.tolist().index(term_hash) for term_hash in extracted.hashes
    ] == [0, 0, 2, 3, 2]


def test_frequencies_are_exact_when_terms_exceed_task_buffer(
    spark, sample_dir, sample_rows, monkeypatch
):
    monkeypatch.setattr(terms, "_HELD_TERMS", 8000)
    counts = Counter(
        word
        for _, text, _ in sample_rows
        for word in set(re.findall(r"[^\W_]+", text.lower()))
    )
    expected = dict(
        zip(TermExtractor()(list(counts)).hashes.tolist(), counts.values(), strict=True)
    )
    selected_hashes = list(expected)[::2]
    term_filter = TermBloomFilter(
        create_literal_df(spark, zip(selected_hashes), "term long")
    )
    actual = dict(
        compute_document_frequencies(
            read_documents(spark, sample_dir), term_filter
        ).collect()
    )
    assert set(selected_hashes) <= set(actual) and actual.items() <= expected.items()
    assert len(actual) < 1.02 * len(selected_hashes)


@pytest.mark.parametrize("count", [0, 2_000, 30_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    inserted_hashes, absent_hashes = np.split(
        terms.splitmix64_finalize(np.arange(count + 10**6)), [count]
    )
    term_filter = TermBloomFilter(
        create_literal_df(spark, zip(inserted_hashes.tolist()), "term long")
    )
    assert term_filter.admits(inserted_hashes).all()
    assert term_filter.admits(absent_hashes).sum() <= 1
