"""Tests for quality metrics against a Python reference, and the label model against known accuracies and labels."""

from collections import Counter

import numpy as np

from patronage.llm.corpus import read_labels
from patronage.llm.quality_rules import (
    BAD,
    GOOD,
    RULES,
    drop_low_quality,
    estimate_accuracies,
    evaluate_quality,
)
from patronage.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_and_collect_base_columns,
    generate_text,
    to_multiset,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(rows):
    for doc_id, text, _ in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def test_sample_corpus(spark, sample_dir, sample_rows, collect_natively):
    rows = collect_natively(quality_rule_verdicts(spark, sample_dir))
    assert to_multiset(row[: len(BASE_COLUMNS)] for row in rows) == to_multiset(
        reference_metrics(sample_rows)
    )
    labels = dict(read_labels(spark, sample_dir).select("doc_id", "quality").collect())
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in labelled_rows if labels[row.doc_id] == 1]) > 0.98
    )
    assert np.mean([row.kept for row in labelled_rows if labels[row.doc_id] == 0]) < 0.1
    assert not any(row.kept and row.base_failed for row in rows)


def test_base_filter_boundary_values(spark):
    def make_text_with_repeated_ngram(n_words):
        return " ".join(
            ["a b c d e", *(f"w{i}" for i in range(n_words - 10)), "a b c d e"]
        )

    rows = make_document_rows(
        [
            generate_text(1, words=9),
            generate_text(1, words=10),
            make_text_with_repeated_ngram(49),
            make_text_with_repeated_ngram(50),
        ]
    )
    results = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_repeat_words for row in results] == [0, 0, 10, 10]
    assert [row.base_failed for row in results] == [True, False, True, False]


def test_tolerates_one_rule_failure_but_rejects_multiple(spark):
    # Synthetic low-quality text: all caps, runs of symbols and a navigation menu.
    low_quality_texts = [
        generate_text(1).upper().replace(" ", "!! "),
        generate_text(2).replace(" ", "### "),
        " | ".join(generate_text(3, 80, 1).split()),
    ]
    dollar_sign_text = generate_text(4, words=160).replace(" ", " $", 20)
    rows = make_document_rows(
        [
            *low_quality_texts,
            dollar_sign_text,
            *(generate_text(seed) for seed in range(10, 40)),
        ]
    )
    kept_by_id = dict(
        evaluate_quality(documents(spark, rows)).select("doc_id", "kept").collect()
    )
    assert [doc_id for doc_id in sorted(kept_by_id) if not kept_by_id[doc_id]] == [
        0,
        1,
        2,
    ]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.97, 0.6])
    accuracy_on_bad = np.array([0.6, 0.85, 0.7, 0.5, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.02,
    )


def test_edge_case_rows(odd_documents):
    assert to_multiset(
        evaluate_quality(odd_documents).select(*BASE_COLUMNS).collect()
    ) == to_multiset(reference_metrics(EDGE_CASE_ROWS))
    long_rows = [
        row
        for row, metrics in zip(
            EDGE_CASE_ROWS, reference_metrics(EDGE_CASE_ROWS), strict=True
        )
        if metrics[1] >= 80
    ]
    filtered_rows = check_and_collect_base_columns(
        drop_low_quality(odd_documents.filter("doc_id IS DISTINCT FROM -9"))
    )
    assert filtered_rows == to_multiset(row for row in long_rows if row[0] != 12)


def test_empty_input(no_documents):
    assert (
        evaluate_quality(no_documents).collect()
        == drop_low_quality(no_documents).collect()
        == []
    )
