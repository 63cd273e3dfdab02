"""Executor-side helpers for processing Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per character, so batches are processed in chunks of about this size.
CHUNK_BYTES = 2**19


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Chunk non-null texts without splitting any. Each counts one extra byte, which also bounds the row count."""
    return runs(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_text_at(text: str, starts: np.ndarray) -> pa.Array:
    """Return the substrings that begin at the given code point indices, backed by one shared buffer."""
    utf8 = text.encode()
    character_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
    bounds = np.append(character_offsets[starts], len(utf8))
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(utf8)
    )


class CharacterLookup:
    """Maps arrays of code points through a memoized function from characters to non-negative integers."""

    def __init__(self, char_fn: Callable[[str], int]) -> None:
        self._describe = char_fn
        self._known = np.full(0x110000, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        cache_misses = np.unique(code_points[values < 0])
        if not len(cache_misses):
            return values
        self._known[cache_misses] = [
            self._describe(chr(code_point)) for code_point in cache_misses
        ]
        return self._known.take(code_points)
