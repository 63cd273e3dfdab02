"""Tests comparing paragraph differences decoded from sketches with exact set differences."""

import xxhash
from pyspark.sql import functions as F

from patronage.llm.corpus import WHITESPACE_CHARS
from patronage.llm.paragraph_sketch import (
    SKETCH_WIDTH,
    compare_versions,
    paragraph_digests,
    peel_sketch,
    sketch,
    subtract_sketches,
)
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import spool
from tests.llm.support import EDGE_CASE_ROWS, to_multiset


def reference_digests(text):
    paragraphs = {line.strip(WHITESPACE_CHARS) for line in (text or "").split("\n")} - {
        ""
    }
    return {
        int.from_bytes(
            xxhash.xxh64(paragraph.encode(), seed=42).digest(), "big", signed=True
        )
        for paragraph in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def assert_recovered(row, new_text):
    old = reference_digests(row.text)
    new = reference_digests(new_text)
    assert sorted(row.new_changes.removed) == sorted(old - new)
    assert sorted(row.new_changes.added) == sorted(new - old)
    assert row.near_new == (len(old & new) / len(old | new) if old | new else 1)
    assert (row.fingerprint == row.new_fingerprint) == (old == new)


def test_recovers_differences_of_any_size(spark, collect_natively):
    pairs = [
        (make_paragraphs(range(5000)), make_paragraphs(range(shift, 5000 + shift)))
        for shift in (1, 4000)
    ]
    for shift in 0, 3, 30:
        pairs += [
            (
                make_paragraphs(range(size, 2 * size)),
                make_paragraphs(range(size + shift, 3 * size)),
            )
            for size in range(25)
        ]
    pairs += [("a\nb\nb", " b\r\n\na"), (None, ""), (None, "a"), ("a", None)]
    df = create_literal_df(spark, pairs, "text string, later string")
    rows = collect_natively(compare_versions(df, {"new": "later"}))
    for row in rows:
        assert_recovered(row, row.later)
    assert rows[0].new_changes.width == SKETCH_WIDTH < 2000 < rows[1].new_changes.width
    assert len(rows[0].fingerprint) < 1000


def test_compares_stored_sketches_without_source_text(spark):
    versions = [make_paragraphs(range(start, 500)) for start in (0, 2, 300)]
    texts_df = create_literal_df(spark, [versions], "a string, b string, c string")
    sketches_df = spool(
        texts_df.select(
            *[sketch(paragraph_digests(F.col(name))).alias(name) for name in "abc"]
        )
    )
    small_diff, large_diff = sketches_df.select(
        *[peel_sketch(subtract_sketches(F.col("a"), F.col(name))) for name in "bc"]
    ).first()
    assert (set(small_diff.removed), small_diff.added, small_diff.left) == (
        reference_digests(make_paragraphs([0, 1])),
        [],
        [],
    )
    assert large_diff.left


def test_edge_case_rows_and_empty_input(odd_documents):
    compared_df = compare_versions(
        odd_documents.withColumn("later", F.substring("text", 1, 300)), {"new": "later"}
    )
    rows = compared_df.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    for row in rows:
        assert_recovered(row, row.later)
        assert row["row"] == "theirs" != row.fingerprint
    assert compare_versions(odd_documents.filter("false"), {}).collect() == []
