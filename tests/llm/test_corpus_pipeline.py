"""Integration tests checking that each pipeline stage's output feeds into the next."""

from pyspark.sql import functions as F

import corpus_pipeline
from patronage.sources.scratch import spool
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    to_multiset,
    add_conflicting_columns,
)


def test_applies_each_stage_with_edge_case_rows(spark):
    clean_rows = [(i, generate_text(i), f"site {i % 12}") for i in range(100, 160)]
    boilerplate_rows = [
        (doc_id, f"{text}\nAll of it is ours.", source)
        for doc_id, text, source in clean_rows
    ]
    long_text = generate_text(1, words=3000)
    # A synthetic low-quality document and a pair of near-duplicates.
    injected_rows = [
        (200, generate_text(2).upper().replace(" ", "!! "), "a"),
        (201, long_text, "a"),
        (202, long_text + " The end.", "b"),
    ]
    df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + boilerplate_rows + injected_rows)
    ).withColumn("n_chars", F.length("text"))
    input_dtypes, results = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = spool(stage(spark, df, "unused"))
        results.append(df.collect())
    filtered, stripped, deduplicated, mixed = (
        to_multiset(row[:3] for row in rows) for rows in results[:4]
    )

    assert set(boilerplate_rows + injected_rows[1:]) <= set(filtered)
    assert not {1, 2, 3, 4, 11, 12, 200} & {doc_id for doc_id, _, _ in filtered}
    assert set(clean_rows) <= set(stripped) and stripped.total() == filtered.total()
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert deduplicated == to_multiset(set(stripped) - {injected_rows[2]})
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 3
    assert to_multiset((row.doc_id, row.decoded) for row in results[4]) == to_multiset(
        row[:2] for row in mixed.elements()
    )


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, encoded_df.collect()) == (
        ["doc_id", "ids", "decoded", "n_tokens"],
        [],
    )
