"""Sanitisation of PII and of the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address is not enough if a name next to it, or in another document, identifies the same person. The
protected *entities* are the values detected by :mod:`patronage.llm.personal_data`. An entity ``c`` has information
content ``-log p(c)``, of which a term ``t`` reveals ``log(p(c | t) / p(c))``, their pointwise mutual information
(PMI). The fraction revealed is the term's *disclosure*: 0 if it is independent of the entity, and 1 if it only
occurs with the entity. All probabilities are fractions of the documents in the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import lengths_to_offsets, chunk_texts
from patronage.llm.corpus import digest, pack_row, unpack_with_text, normalize_text
from patronage.llm.personal_data import find_pii
from patronage.llm.terms import (
    TermBloomFilter,
    TermExtractor,
    compute_document_frequencies,
)
from patronage.operators.skew import clear_partitioning_info
from patronage.sources.scratch import spool

# Span kinds for revealing terms: a hint is generalised, and an identifier is removed.
HINT, IDENTIFIER = "hint", "identifier"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for treating a term as revealing.

    A term co-occurs with an entity in every document that contains both, at any distance. Any rare word in such
    a document would appear to identify the entity, so they must co-occur in at least ``min_contexts`` distinct
    texts. Exact duplicates count once.
    """

    generalise_from: float = 0.95
    remove_from: float = 0.99
    min_contexts: int = 3


def _extract_entities(text: str) -> list[str]:
    """Return the distinct entities in a text, ignoring case and separators in card and phone numbers."""
    entities = set()
    for kind, start, end in find_pii(text):
        value = (
            re.sub(r"\D", "", text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        entities.add(f"{kind}:{value}")
    return sorted(entities)


def _extract_entities_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``text_key`` and the distinct ``entities`` and ``terms`` of each document that contains PII."""
    extract_terms = TermExtractor()
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            entities = [
                _extract_entities(text) for text in batch["text"][chunk].to_pylist()
            ]
            if not any(entities):
                continue
            pii_rows = (
                batch[chunk]
                .append_column("entities", pa.array(entities))
                .filter(list(map(bool, entities)))
            )
            row_terms = (
                extract_terms(pii_rows["text"].to_pylist())
                .distinct(None)
                .sort_by("row")
            )
            counts = np.bincount(row_terms["row"].to_numpy(), minlength=len(pii_rows))
            terms = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), row_terms["term"].combine_chunks()
            )
            yield pii_rows.drop_columns("text").append_column("terms", terms)


def _find_recurring_mentions(
    pii_docs: DataFrame, n_documents: int, min_contexts: int
) -> DataFrame:
    """Return each ``entity`` at risk of disclosure, with the ``text_key`` and ``copies`` of every text containing it.

    Entities that occur in exactly the same texts give every term the same disclosure, so only one representative
    is kept. This avoids a quadratic number of pairs for an address list that appears in many revisions.
    """
    exploded = pii_docs.select("text_key", F.explode("entities").alias("entity"))
    mentions = spool(
        exploded.groupBy("entity", "text_key").agg(F.count("*").alias("copies"))
    )
    recurring_entities = spool(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("contexts"),
            F.bit_xor(F.xxhash64("text_key")).alias("texts_hash"),
        )
        .filter(
            (F.col("contexts") >= min_contexts) & (F.col("with_entity") < n_documents)
        )
        .groupBy("with_entity", "texts_hash")
        .agg(F.min("entity").alias("entity"))
        .drop("texts_hash")
    )
    return spool(mentions.join(recurring_entities, "entity"))


def find_revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` hash that meets the policy's thresholds, with its maximum ``disclosure`` of any entity."""
    texts = documents.select(normalize_text().alias("text"))
    n_documents = documents.count()
    extracted = texts.withColumn("text_key", digest(F.col("text"))).mapInArrow(
        _extract_entities_and_terms,
        "text_key binary, entities array<string>, terms array<long>",
    )
    pii_docs = spool(
        extracted.withColumn(
            "entities", F.transform("entities", lambda entity: F.xxhash64(entity))
        )
    )
    mentions = _find_recurring_mentions(pii_docs, n_documents, policy.min_contexts)
    matched_docs = clear_partitioning_info(
        pii_docs.drop("entities").join(mentions, "text_key", "left_semi"), "text_key"
    )
    terms = spool(matched_docs.dropDuplicates(["text_key"])).select(
        "text_key", F.explode("terms").alias("term")
    )
    candidate_terms = spool(
        terms.groupBy("term").count().filter(F.col("count") >= policy.min_contexts)
    )
    frequencies = spool(
        compute_document_frequencies(texts, TermBloomFilter(candidate_terms))
    )

    information_content = F.log(n_documents / F.col("with_entity"))
    # Above this document frequency, a term misses the threshold even if it occurs in every document with the entity.
    max_doc_frequency = F.ceil(
        F.col("with_entity") * F.exp((1 - policy.generalise_from) * information_content)
    )
    cooccurrences = (
        terms.join(frequencies, "term")
        .join(mentions, "text_key")
        .filter(F.col("documents") <= max_doc_frequency)
        .groupBy("entity", "with_entity", "term", "documents")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("contexts"))
        .filter(F.col("contexts") >= policy.min_contexts)
    )
    pmi = F.log(F.col("with_both") / F.col("documents")) + information_content
    return spool(
        cooccurrences.groupBy("term")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.generalise_from)
    )


def _find_term_occurrences(
    wanted: TermBloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets of terms that pass the Bloom filter, skipping those inside PII, which is masked anyway."""
    extract_terms = TermExtractor()
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            texts = batch["text"][chunk].to_pylist()
            terms = extract_terms(texts)
            selected = wanted.admits(terms.hashes)
            for row in np.unique(terms.row[selected]):
                row_slice = slice(*np.searchsorted(terms.row, [row, row + 1]))
                for _, start, end in find_pii(texts[row]):
                    first_index = np.searchsorted(terms.start[row_slice], start)
                    selected[row_slice][
                        first_index : np.searchsorted(
                            terms.end[row_slice], end, "right"
                        )
                    ] = False
            occurrences = pa.record_batch(
                {"term": terms.hashes, "start": terms.start, "end": terms.end}
            ).filter(selected)
            yield occurrences.append_column(
                "text_key", batch["text_key"][chunk].take(terms.row[selected])
            )


def _pii_spans(text: Column) -> Column:
    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_pii(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [find_pii(value.as_py()) for value in texts], pa.list_(span_type)
        )

    return detect_pii(text)


def _with_spans(
    documents: DataFrame, passthrough: Column, policy: DisclosurePolicy
) -> DataFrame:
    text = normalize_text()
    revealing_terms = find_revealing_terms(documents, policy)
    text_key = digest(text).alias("text_key")
    occurrences = documents.select(text_key, text.alias("text")).mapInArrow(
        partial(_find_term_occurrences, TermBloomFilter(revealing_terms)),
        "term long, start long, end long, text_key binary",
    )
    kind = (
        F.when(F.col("disclosure") >= policy.remove_from, IDENTIFIER)
        .otherwise(HINT)
        .alias("kind")
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct(kind, "start", "end"))).alias(
        "term_spans"
    )
    term_spans = spool(
        occurrences.join(revealing_terms, "term").groupBy("text_key").agg(sorted_spans)
    )
    rows = documents.select(
        passthrough, text_key, _pii_spans(text).alias("spans")
    ).join(term_spans, "text_key", "left")
    return rows.withColumn(
        "spans", F.coalesce(F.concat("spans", "term_spans"), "spans")
    )


def find_sensitive_spans(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, each with a ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are ordered by kind (email, ip, card, phone, hint, identifier) and then by start. A revealing term is
    flagged in every document that contains it. An entity present in all documents has no information to disclose.
    Null and empty texts have no spans. Duplicate rows get identical spans and do not count as extra contexts.
    Null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    return _with_spans(documents, F.col("doc_id"), policy).select("doc_id", "spans")


def _replacement(kind: str, original: str) -> str:
    if kind == HINT:
        return (
            "[number]"
            if original.isnumeric()
            else "[name]" if original[0].isupper() else "[word]"
        )
    return "" if kind == IDENTIFIER else f"[{kind}]"


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["end"] > cursor:
            parts += text[cursor : span["start"]], _replacement(
                span["kind"], text[span["start"] : span["end"]]
            )
            cursor = span["end"]
    return "".join([*parts, text[cursor:]])


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans detected by :func:`find_sensitive_spans` from each row's ``text``.

    PII is replaced with its kind, such as ``[email]``; hints with ``[name]``, ``[number]`` or ``[word]``; and
    identifiers are removed. Overlapping spans are fully redacted. Texts without spans, including null texts, are
    unchanged, as are all other columns except ``n_chars``.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists, strict=True)
        return pa.array(
            [
                _redact_spans(text.as_py(), spans.as_py()) if len(spans) else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    rows = _with_spans(documents, pack_row(), policy)
    return unpack_with_text(
        rows.withColumn("new_text", redact_texts(normalize_text("row.text"), "spans"))
    )
