"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts get fingerprints with a small Hamming distance. Fingerprints are deduplicated, a trie self-join
finds edges between close ones, and the connected components of that graph are the near-duplicate groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import find_connected_components
from patronage.llm.corpus import fetch_selected_rows, row_key, normalize_text
from patronage.llm.hamming_trie import BITS, MAX_KEYS_PER_TASK, find_spanning_edges
from patronage.sources.scratch import spool

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def _fingerprint(utf8: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = utf8.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of a non-null text as the bitwise majority of its shingles' XXH64 hashes.

    A-Z is lowercased, and every occurrence of a shingle counts. Tied bits are 0. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(utf8.as_py(), shingle_words) for utf8 in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def _group_near_duplicates(
    documents: DataFrame,
    passthrough: list[Column],
    shingle_words: int,
    max_distance: int,
    task_keys: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``passthrough`` columns, ``fingerprint`` and connected component ``root``."""
    rows = spool(
        documents.select(
            "doc_id",
            *passthrough,
            simhash(normalize_text(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = spool(rows.select("fingerprint").distinct())
    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, task_keys)
    )
    rows_with_root = rows.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return spool(rows_with_root.withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_keys: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the component. Null texts and texts with no words have fingerprint 0 and are matched as usual. Rows with null ids
    still connect other rows; a component with only null ids has a null ``component_id``. Duplicate rows are preserved
    and each counts towards the size. Other columns are ignored, and empty input gives empty output.
    """
    rows = _group_near_duplicates(documents, [], shingle_words, max_distance, task_keys)
    groups = rows.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    return rows.join(spool(groups.filter(F.col("members") > 1)), "root", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_keys: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the whole row.
    """
    rows = _group_near_duplicates(
        documents, [row_key()], shingle_words, max_distance, task_keys
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "row_key"
    )
    distinct_rows = rows.groupBy("root", "doc_id", "row_key").agg(
        (F.count("*") > 1).alias("repeats")
    )
    representatives = distinct_rows.groupBy("root").agg(
        F.min_by(F.struct("row_key", "repeats"), sort_key).alias("first")
    )
    return fetch_selected_rows(
        documents, representatives.select("first.*", F.lit(1).alias("copies"))
    )
