"""Tests for boilerplate removal, checked against exact distinct site counts."""

import duckdb
from pyspark.sql import functions as F

from patronage.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from patronage.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    check_and_collect_base_columns,
    generate_text,
    to_multiset,
    add_conflicting_columns,
)
from tests.support import session_settings


def test_matches_duckdb_on_sample_corpus(spark, sample_dir, collect_natively):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert to_multiset(
        collect_natively(texts_without_boilerplate(spark, sample_dir))
    ) == to_multiset(expected)
    assert any(removed for _, _, removed in expected)


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "notice\n\nmotto\nown\npair", "a"),
        (2, "motto\nmotto\n  notice\r\n", "a"),
        (3, "pair\n\nnotice\nnotice", "b"),
        (4, "notice", None),
        (5, "motto\n\n", "a"),
        (6, None, "c"),
    ]
    df = documents(spark, rows).withColumn("n_chars", F.length("text"))
    cleaned = remove_boilerplate(df, min_sites=3, count_as="lost").orderBy("doc_id")
    assert cleaned.select("text", "n_chars", "lost").collect() == [
        ("\nmotto\nown\npair", 15, 1),
        ("motto\nmotto\n", 12, 1),
        ("pair\n", 5, 2),
        ("", 0, 1),
        ("motto\n\n", 7, 0),
        (None, None, 0),
    ]


def test_threshold_is_exact_with_low_precision_sketch(spark, as_on_a_cluster):
    site_counts = [*range(180, 221), 5, 900]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site {site}")
        for site in range(900)
    ]
    boilerplate = find_boilerplate_lines(
        extract_line_occurrences(documents(spark, rows)), min_sites=200, sketch_bits=6
    ).collect()
    assert sorted(row.sites for row in boilerplate if row.is_exact) == list(
        range(200, 221)
    )
    assert sum(not row.is_exact for row in boilerplate) == 1


def test_heavily_duplicated_text_uses_skew_join(spark, as_on_a_cluster):
    rows = [
        (
            doc_id,
            f"{generate_text(max(doc_id, 600))}\nnotice",
            f"site {max(doc_id, 600)}",
        )
        for doc_id in range(640)
    ]
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        cleaned = remove_boilerplate(documents(spark, rows, partitions=8))
        assert all(
            row.text == generate_text(max(row.doc_id, 600)) for row in cleaned.collect()
        )
    assert "skew=true" in cleaned._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    rows_with_boilerplate = [
        (doc_id, text and f"notice\n{text}", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    cleaned = remove_boilerplate(
        add_conflicting_columns(documents(spark, rows_with_boilerplate)), min_sites=6
    )
    assert check_and_collect_base_columns(cleaned) == to_multiset(EDGE_CASE_ROWS)


def test_handles_empty_input(no_documents):
    assert remove_boilerplate(no_documents).collect() == []
