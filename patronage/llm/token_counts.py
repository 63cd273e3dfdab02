"""Exact token counts for a byte-level BPE tokenizer, without encoding documents to token ids.

The tokenizer splits text into pre-tokens (roughly words) and applies merges only within each pre-token. Each
distinct pre-token therefore needs to be tokenized only once for the whole corpus, and a document's token count
is the sum of frequency times subword piece count over its pre-tokens.

To avoid skew, that join is split by frequency. The most common pre-tokens, which would be hot keys, go into a
bounded lookup table shipped to every task. Only the long tail is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.batches import (
    CharacterLookup,
    to_code_points,
    split_text_at,
    lengths_to_offsets,
    chunk_texts,
)
from patronage.llm.corpus import digest, normalize_text
from patronage.sources.scratch import spool

# Limits on the per-task lookup table (entry count and bytes per pre-token), which keep it under 25 MB.
MAX_COMMON_PRETOKENS = 2**19
_MAX_COMMON_PRETOKEN_BYTES = 32
_LOOKUP_CHUNK_BYTES = 2**22

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _build_special_token_pattern(tokenizer_json: str) -> str:
    """Build a regex matching the special tokens. Raise ``ValueError`` for unsupported tokenizer configurations."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_options = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_options
    ):
        raise ValueError(
            "only byte-level tokenizers without normaliser, prefix space or token options are supported"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(map(re.escape, longest_first)) or "(?!)"


class PreTokenizer:
    """Vectorized equivalent of the byte-level pre-tokenizer for batches of texts."""

    def __init__(self, special_pattern: str) -> None:
        self._special = re.compile(special_pattern)
        byte_level = ByteLevel(add_prefix_space=False)

        def classify_character(character: str) -> int:
            # Probe the tokenizers library, since its Unicode version may differ from Python's.
            for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
                if len(byte_level.pre_tokenize_str(sample + character)) == 1:
                    return char_class
            return _SPACE

        self._classes = CharacterLookup(classify_character)

    def _starts(
        self, code_points: np.ndarray, segment_starts: np.ndarray
    ) -> np.ndarray:
        """Find pre-token start offsets at character class changes and contractions, keeping a leading space."""
        classes = self._classes[code_points]
        length = len(code_points)
        is_segment_start = np.zeros(length + 3, bool)
        is_segment_start[segment_starts] = True
        is_boundary = is_segment_start.copy()
        is_boundary[1:length] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~is_segment_start[1:length]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:length])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + len(suffix) + 1] = (
                False,
                True,
            )
        return np.flatnonzero(is_boundary[:length])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return each pre-token's row index, the pre-tokens in order, and the special token count per text."""
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        segments = [
            segment for text_segments in split_texts for segment in text_segments
        ]
        joined = "".join(segments)
        segment_starts = lengths_to_offsets([len(segment) for segment in segments])
        starts = self._starts(to_code_points(joined), segment_starts)
        segment_counts = np.array([len(text_segments) for text_segments in split_texts])
        pretoken_counts = np.diff(
            np.searchsorted(starts, segment_starts[lengths_to_offsets(segment_counts)])
        )
        return (
            np.repeat(np.arange(len(texts)), pretoken_counts),
            split_text_at(joined, starts),
            segment_counts - 1,
        )

    def frequencies(self, texts: pa.Array) -> tuple[pa.Table, np.ndarray]:
        """Return ``count_all`` grouped by ``row`` and ``pretoken``, and the special token count per text."""
        tables, special_counts = [], []
        for chunk in chunk_texts(texts):
            row_indices, pretokens, chunk_special_counts = self(texts[chunk])
            pairs = pa.table(
                {
                    "row": row_indices + chunk.start,
                    "pretoken": pretokens.cast(pa.string()),
                }
            )
            tables.append(
                pairs.group_by(["row", "pretoken"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
            special_counts.append(chunk_special_counts)
        return pa.concat_tables(tables).sort_by("row"), np.concatenate(special_counts)


def count_pretoken_pieces(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Count the corpus ``occurrences`` and subword ``pieces`` of each distinct ``pretoken``."""
    special_pattern = _build_special_token_pattern(tokenizer_json)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_pattern)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                pretokens, occurrences = (
                    pre_tokenizer(batch["text"][chunk])[1].value_counts().flatten()
                )
                yield pa.record_batch(
                    {"pretoken": pretokens.cast(pa.string()), "count": occurrences}
                )

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        for pretokens in batches:
            yield pa.array(
                [
                    len(tokenize(to_bytes(pretoken)[0][0]))
                    for pretoken in pretokens.to_pylist()
                ],
                pa.int32(),
            )

    counts = documents.select(normalize_text().alias("text")).mapInArrow(
        count_occurrences, "pretoken string, count long"
    )
    return (
        counts.groupBy("pretoken")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("pieces", count_pieces("pretoken"))
    )


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` short, frequent pre-tokens, using a 252-bucket histogram."""
    is_short = F.octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram = sorted(
        vocabulary.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    common_buckets = [
        index
        for (index, _), total in zip(histogram, running_totals, strict=True)
        if total <= limit
    ]
    return is_short & (bucket >= common_buckets[-1]) if common_buckets else F.lit(False)


def _count_common_tokens(
    special_pattern: str, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token count from special tokens and common pre-tokens, and its rare pre-token frequencies."""
    pre_tokenizer = PreTokenizer(special_pattern)
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _LOOKUP_CHUNK_BYTES):
            frequencies, token_counts = pre_tokenizer.frequencies(batch["text"][chunk])
            pieces = common["pieces"].take(
                pc.index_in(frequencies["pretoken"], common["pretoken"])
            )
            common_counts = pc.multiply(frequencies["count_all"], pieces).fill_null(0)
            np.add.at(
                token_counts, frequencies["row"].to_numpy(), common_counts.to_numpy()
            )
            row_indices, *entries = (
                column.combine_chunks()
                for column in frequencies.filter(pieces.is_null()).columns
            )
            rare_by_text = pa.MapArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(row_indices, minlength=len(token_counts))
                ),
                *entries,
            )
            yield batch[chunk].drop_columns("text").append_column(
                "counted", token_counts
            ).append_column("rare", rare_by_text)


def count_tokens(
    documents: DataFrame, tokenizer_file: str | Path, common: int = MAX_COMMON_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, matching the ``tokenizers`` library.

    No special tokens are added, and any already in the text count as one token each. Null and empty texts have
    0 bytes and 0 tokens. Duplicate rows and rows with duplicate or null ids are counted independently. Other
    columns are ignored, and empty input gives empty output. ``common`` caps the number of pre-tokens in the
    per-task lookup table and does not affect the counts.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary = spool(count_pretoken_pieces(documents, tokenizer_json))
    is_common = _is_common(vocabulary, common)
    common_lookup = (
        vocabulary.filter(is_common)
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )

    text = normalize_text()
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    keyed = documents.select(
        "doc_id", n_bytes, digest(text).alias("text_key"), text.alias("text")
    )
    schema = f"{keyed.drop('text').schema.toNullable().toDDL()}, counted long, rare map<string, long>"
    partial_counts = spool(
        keyed.mapInArrow(
            partial(
                _count_common_tokens,
                _build_special_token_pattern(tokenizer_json),
                common_lookup,
            ),
            schema,
        )
    )

    # Duplicate texts have the same rare pre-tokens, so divide each text's sum by its number of copies.
    rare = partial_counts.select(
        "text_key", F.posexplode("rare").alias("place", "pretoken", "frequency")
    )
    rare_tokens = F.expr("sum(frequency * pieces) div count_if(place = 0)").alias(
        "rare_tokens"
    )
    rare_counts = spool(
        rare.join(vocabulary.filter(~is_common), "pretoken")
        .groupBy("text_key")
        .agg(rare_tokens)
    )
    n_tokens = (F.col("counted") + F.coalesce("rare_tokens", F.lit(0))).alias(
        "n_tokens"
    )
    return partial_counts.join(rare_counts, "text_key", "left").select(
        "doc_id", "n_bytes", n_tokens
    )
