"""Extract terms (sequences of letters, digits and combining marks in any script) as case-insensitive 64-bit hashes."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    CharacterLookup,
    to_code_points,
    lengths_to_offsets,
    chunk_texts,
)

# Each task pre-aggregates its counts and only flushes them early if it buffers more terms than this.
_HELD_TERMS = 2**19
_MAX_PROBES = 8


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to distribute 64-bit integers uniformly."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


class TermBloomFilter:
    """A Bloom filter of at most 8 MB over a DataFrame's ``term`` column, for membership tests inside tasks.

    There are no false negatives. False positives do not affect results because an exact lookup always follows, but
    one on a common word lets all its occurrences through. Each term therefore sets several bits, giving a false
    positive rate below one in a million for up to a million terms, and 4% at ten million.
    """

    def __init__(self, terms: DataFrame) -> None:
        capacity = max(terms.count(), 2**10)
        self._mask = 2 ** min(capacity.bit_length() + 6, 26) - 1
        # The false positive rate is lowest when the probes set half of the bits.
        self._probes = range(
            min(max(round(math.log(2) * self._mask / capacity), 1), _MAX_PROBES)
        )
        low = F.col("term").bitwiseAND(self._mask)
        high = F.shiftright("term", 32).bitwiseOR(1)
        positions = F.array(
            *[(low + probe * high).bitwiseAND(self._mask) for probe in self._probes]
        )
        bits = terms.select(F.explode(positions).alias("bit"))
        flags = F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("flags")
        words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(flags).toArrow()
        self._words = np.zeros((self._mask + 1) // 64, np.int64)
        self._words[words["word"].to_numpy()] = words["flags"].to_numpy()

    def _is_set(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        positions = (hashes + probe * (hashes >> 32 | 1)) & self._mask
        return (self._words[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        might_contain = self._is_set(hashes, 0)
        for probe in self._probes[1:]:
            candidates = np.flatnonzero(might_contain)
            might_contain[candidates] = self._is_set(hashes[candidates], probe)
        return might_contain


@dataclass
class TermOccurrences:
    """The terms in a batch of texts, in order, each with its ``row``, ``start`` and ``end`` in that text, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def distinct(self, bloom_filter: TermBloomFilter | None) -> pa.Table:
        """Return the distinct (``row``, ``term``) pairs, optionally limited to terms that pass a Bloom filter."""
        selected = (
            slice(None) if bloom_filter is None else bloom_filter.admits(self.hashes)
        )
        pairs = pa.table({"row": self.row[selected], "term": self.hashes[selected]})
        return pairs.group_by(["row", "term"], use_threads=False).aggregate([])


class TermExtractor:
    """Splits texts into :class:`TermOccurrences`. Reuse one instance per task, as it caches character lookups."""

    def __init__(self) -> None:
        self._folded = CharacterLookup(
            lambda c: ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        )

    def __call__(self, texts: Sequence[str]) -> TermOccurrences:
        lowercased = self._folded[to_code_points(" ".join(texts))]
        is_term_char = lowercased > 0
        boundaries = np.flatnonzero(np.diff(is_term_char, prepend=False, append=False))
        start, end = boundaries[::2], boundaries[1::2]
        term_chars = lowercased[is_term_char]
        offsets = lengths_to_offsets(end - start)
        positions = np.arange(len(term_chars)) - np.repeat(offsets[:-1], end - start)
        # A term's hash is the sum of the hashes of its (position, character) pairs.
        hashes = np.diff(
            lengths_to_offsets(splitmix64_finalize(positions << 21 | term_chars))[
                offsets
            ]
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )
        return TermOccurrences(
            row, start - text_starts[row], end - text_starts[row], hashes
        )


def _sum_document_counts(counts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of ``documents`` by ``term``, using bounded memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return sums.rename_columns({"documents_sum": "documents"})

    buffer = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer)) > 2 * _HELD_TERMS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _HELD_TERMS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def compute_document_frequencies(
    texts: DataFrame, bloom_filter: TermBloomFilter
) -> DataFrame:
    """Count the ``documents`` containing each ``term`` that passes ``bloom_filter``. ``text`` must be non-null."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        extract_terms = TermExtractor()
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                row_terms = extract_terms(batch["text"][chunk].to_pylist()).distinct(
                    bloom_filter
                )
                yield pa.table(
                    row_terms["term"].value_counts().flatten(), ["term", "documents"]
                )

    counts = texts.select("text").mapInArrow(
        lambda batches: _sum_document_counts(count_terms(batches)),
        "term long, documents long",
    )
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"))
