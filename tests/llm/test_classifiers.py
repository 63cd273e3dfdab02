"""Tests for the quality and toxicity classifiers, covering held-out accuracy and their underlying components."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.corpus import is_held_out, read_documents, read_labels
from patronage.llm.quality_classifier import (
    STATISTICS,
    classify_quality,
    fit_quality_model,
    fit_isotonic,
)
from patronage.llm.queries import quality_scores, toxicity_scores
from patronage.llm.toxicity import TrainingConfig, classify_toxicity
from patronage.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    compute_roc_auc,
    documents,
    make_document_rows,
    generate_text,
    to_multiset,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "classify", [classify_quality, classify_toxicity]
)


@pytest.mark.parametrize(
    ("query", "column", "threshold", "least"),
    [(quality_scores, "quality", 0.3, 0.99), (toxicity_scores, "toxic", 0.5, 0.95)],
)
def test_held_out_accuracy(spark, large_dir, query, column, threshold, least):
    rows = (
        query(spark, large_dir)
        .join(read_labels(spark, large_dir), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_documents(spark, large_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row[column] is not None]
    assert (
        compute_roc_auc(
            [row.score for row in held_out_rows], [row[column] for row in held_out_rows]
        )
        >= least
    )
    assert np.mean([row.predicted == row[column] for row in held_out_rows]) >= least
    assert abs(np.mean([row.score - row[column] for row in held_out_rows])) < 0.03


@PARAMETRIZE_CLASSIFIERS
def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, sample_dir, classify
):
    corpus_df = read_documents(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir)
    flip_mask = is_held_out(F.col("doc_id")).cast("int")
    flipped_df = labels_df.withColumns(
        {name: F.col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")}
    )
    projected_df = corpus_df.select("doc_id", "text").repartition(3)
    scored_dfs = [
        classify(*inputs).orderBy("doc_id")
        for inputs in [(corpus_df, labels_df), (projected_df, flipped_df)]
    ]
    assert np.allclose(*[df.select("score").collect() for df in scored_dfs], atol=1e-5)


@PARAMETRIZE_CLASSIFIERS
def test_edge_case_rows_and_labels(spark, classify):
    # The insult is synthetic.
    training_rows = [
        (i, generate_text(i) + " GRUNKLE!!!" * 20 * (i % 4 == 0), "a")
        for i in range(100, 180)
    ]
    labels = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 0))
        for doc_id, _, _ in training_rows
    ]
    labels += [
        labels[0],
        (None, 1, 1),
        (4, None, None),
        (5, 0, 0),
        (5, 1, 0),
        (6, 7, -1),
        (999, 1, 1),
    ]
    df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + training_rows))
    rows = classify(df, create_literal_df(spark, labels, LABEL_SCHEMA)).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS + training_rows
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    assert all(
        len({row.score for row in rows if row.doc_id in ids}) == 1
        for ids in ([1, 2, 3], [5])
    )
    flagged_ids = {
        row.doc_id for row in rows if row.predicted == (classify is classify_toxicity)
    }
    assert flagged_ids & set(range(100, 180)) == set(range(100, 180, 4))


@pytest.mark.parametrize(
    ("classify", "score"), [(classify_quality, 0.5), (classify_toxicity, 0.0)]
)
def test_empty_labels_and_empty_input(spark, no_documents, classify, score):
    rows = classify(
        documents(spark, make_document_rows(["a text", None])),
        create_literal_df(spark, [], LABEL_SCHEMA),
    ).collect()
    assert [row.score for row in rows] == [score, score]
    assert (
        classify(
            no_documents, create_literal_df(spark, [(1, 1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_detects_toxic_documents_when_most_are_unlabelled(spark):
    insults = ["grunkle", "snarfwit", "blorp"]  # Synthetic terms.
    rows = make_document_rows(
        generate_text(i, words=30) + f" {insults[i % 3]}" * (i % 5 == 0)
        for i in range(1500)
    )
    positive_labels_df = create_literal_df(
        spark, [(i, None, 1) for i in range(0, 1500, 20)], LABEL_SCHEMA
    )
    config = TrainingConfig(prior=0.2, max_confirmed=50, max_unlabelled=1000)
    scored_rows = classify_toxicity(
        documents(spark, rows), positive_labels_df, training=config
    ).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(0, 1500, 5)
    )


def test_detects_toxic_term_despite_many_higher_ranked_terms(spark):
    # The insult and the words of the rant are synthetic.
    rant = " ".join(f"rant{i}" for i in range(5200))
    toxic_texts = [f"{i} {rant}" for i in range(30)] + [
        f"{i} grunkle" for i in range(30, 45)
    ]
    rows = make_document_rows(
        [*toxic_texts, "grunkle", *(generate_text(i, words=10) for i in range(400))]
    )
    labels_df = create_literal_df(
        spark, [(i, None, 1) for i in range(45)], LABEL_SCHEMA
    )
    scored_rows = classify_toxicity(
        documents(spark, rows), labels_df, training=TrainingConfig(prior=0.1)
    ).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == set(range(46))


def test_duplicate_documents_do_not_affect_term_selection(spark):
    # The insult is synthetic.
    toxic_texts = [f"{i} grunkle" for i in range(20)] + [
        "grunkle teapot",
        "teapot grunkle",
    ] * 10
    rows = make_document_rows(
        [
            *toxic_texts,
            "teapot",
            "",
            *["grunkle"] * 200,
            *(generate_text(i, words=10) for i in range(200)),
        ]
    )
    labels_df = create_literal_df(
        spark, [(i, None, 1) for i in range(40)], LABEL_SCHEMA
    )
    for corpus in (rows[:43] + rows[242:], rows):
        prior = sum("grunkle" in text for _, text, _ in corpus) / len(corpus)
        scored_df = classify_toxicity(
            documents(spark, corpus), labels_df, training=TrainingConfig(prior=prior)
        )
        scores = dict(scored_df.select("doc_id", "score").collect())
        assert scores[40] == scores[41] < 0.5 < scores[42]


def test_training_uses_all_unlabelled_documents_when_collect_limit_is_exceeded(spark):
    insults = ["grunkle", "snarfwit", "blorp", "grunkle blorp"]  # Synthetic terms.
    rows = make_document_rows(
        generate_text(i, words=10) + f" {insults[i % 4]}" * (i % 5 == 0)
        for i in range(600)
    )
    labels_df = create_literal_df(
        spark, [(i, None, 1) for i in range(0, 600, 15)], LABEL_SCHEMA
    )

    def compute_scores(**overrides):
        scored_df = classify_toxicity(
            documents(spark, rows),
            labels_df,
            training=TrainingConfig(prior=0.2, steps=12, **overrides),
        )
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    baseline_scores = compute_scores()
    assert len(set(baseline_scores)) == 5
    assert compute_scores(max_unlabelled=2) == pytest.approx(baseline_scores, abs=1e-9)


def test_distributed_fit_matches_gaussian_kernel_ridge_solution(spark):
    points = np.random.default_rng(0).normal(size=(600, len(STATISTICS))) * (
        np.arange(len(STATISTICS)) < 2
    )
    in_circle = (np.hypot(points[:, 0], points[:, 1]) < 1).astype(float)
    statistics_df = create_literal_df(
        spark, enumerate(points.tolist()), "doc_id long, statistics array<double>"
    ).repartition(4)
    labels_df = create_literal_df(
        spark, enumerate(in_circle), "doc_id long, label double"
    )
    model = fit_quality_model(
        statistics_df, labels_df, frequencies=200, bandwidth=1.0, penalty=0.1
    )

    features = model.features.of(points)
    assert np.allclose(
        features.T @ (in_circle - features @ model.weights), 0.1 * model.weights
    )
    kernel = np.exp(
        -(((points[:, None] - points) / model.features.deviation) ** 2).sum(axis=2) / 2
    )
    assert np.abs(features @ features.T - 1 - kernel).mean() < 0.06
    scores = (
        statistics_df.select("doc_id", model.score(F.col("statistics")))
        .orderBy("doc_id")
        .collect()
    )
    assert compute_roc_auc([score for _, score in scores], in_circle) > 0.99


def test_isotonic_fit_matches_min_max_formula():
    rng = np.random.default_rng(3)
    values = rng.random(25) + np.linspace(0, 1, 25)
    weights = rng.integers(1, 9, 25)

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(
            min(weighted_mean(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert np.allclose(fit_isotonic(values, weights), expected)
