"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from patronage.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "text_key",
        "text_hash",
        "new_text",
        "removed",
        "measures",
        "kept",
        "statistics",
        "score",
    ),
    *(
        "label",
        "terms",
        "spans",
        "fingerprint",
        "root",
        "copies",
        "repeats",
        "size",
        "target",
        "ids",
        "count",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, words=80, words_per_line=20):
    """Generate random sentences with a realistic proportion of stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "a", "to", "in", "is", "it"]

    def generate_word():
        return (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices("aeioubdklmnrst", k=6))
        )

    line_lengths = [
        min(words_per_line, words - start) for start in range(0, words, words_per_line)
    ]
    return "\n".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in line_lengths
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "one", "b"),
    (5, generate_text(5), "b"),
    (5, generate_text(5), "b"),
    (6, generate_text(6), "b"),
    (6, generate_text(66), None),
    (None, generate_text(7), "a"),
    (None, generate_text(7), "a"),
    (None, generate_text(8), "É"),
    (None, None, None),
    (
        -9,
        "ÉCOLE école İß 𝒳😀 漢字 x y\x85z\x1c\x00 it's <s> <|endoftext|>\r\nsame\r\nsame\r\n",
        "",
    ),
    (2**62, generate_text(10, words=30_000), "a"),
    (11, "x" * 50_000, "c"),
    (12, "again and " * 5_000, "c"),
]


def documents(spark, rows, partitions=3):
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def make_document_rows(texts, source="a"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def add_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def to_multiset(rows):
    """Convert rows to a multiset, since row order is not guaranteed and IDs may be null or duplicated."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def check_and_collect_base_columns(df):
    """Assert that the conflicting columns are unchanged, then return the first three columns as a multiset."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert all(set(row[3:]) == {"theirs"} for row in rows)
    return to_multiset(row[:3] for row in rows)


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
