"""Queries that run each corpus operator with standard settings on a data directory's full ``documents`` table.

Where a result can be expressed in plain SQL, a DuckDB reference query is included for the tests to compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.boilerplate import remove_boilerplate
from patronage.llm.corpus import read_documents, read_labels
from patronage.llm.mixing import MixConfig, plan_mix, round_robin_weights
from patronage.llm.personal_data import PII_TYPES
from patronage.llm.quality_classifier import classify_quality
from patronage.llm.quality_rules import evaluate_quality
from patronage.llm.sanitisation import find_sensitive_spans
from patronage.llm.sentence_pieces import encode_documents
from patronage.llm.simhash import near_duplicate_groups
from patronage.llm.token_counts import count_tokens
from patronage.llm.toxicity import classify_toxicity
from patronage.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_vocabulary_path,
)

TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]))
CONTEXT_TOKENS = 1024


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled good."""
    return classify_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the weighted vote of the quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = evaluate_quality(read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "good_probability"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_sensitive_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and return each document's remaining text and removed line count."""
    cleaned = remove_boilerplate(
        read_documents(spark, data_dir), count_as="n_removed_lines"
    )
    return cleaned.select("doc_id", "text", "n_removed_lines")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and byte-level BPE token counts, and whether it exceeds a 1,024-token context."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on confirmed toxic documents and the unlabelled corpus."""
    return classify_toxicity(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and the text decoded from them."""
    model_file = resolve_vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return encode_documents(read_documents(spark, data_dir), model_file, decode=True)


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row, doc_id, source, text IS NULL AS is_null, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM numbered
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed
)
SELECT doc_id,
       CASE WHEN NOT is_null THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text,
       count(*) FILTER (goes) AS n_removed_lines
FROM judged
GROUP BY row, doc_id, is_null
"""
