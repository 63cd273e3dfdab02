"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

The *normalizer* rewrites spaces. The *lexicon* is a trie that consumes characters and, at the end of a piece,
emits its token ID, adds its weight and returns to the root. An out-of-vocabulary character takes a *byte
fallback* arc, which emits the token IDs of its UTF-8 bytes. Composing these with an input produces a lattice of
all segmentations. The encoding is the shortest path through that lattice in the tropical (min-plus) semiring.

A unigram piece's weight is its negative log-probability. Per-piece weights cannot reproduce BPE, but a
segmentation matches BPE if and only if every adjacent pair, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). BPE models therefore add a *merge filter*, whose state is the previous piece
and whose arc weights are 0 or infinity.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.batches import (
    to_code_points,
    split_text_at,
    lengths_to_offsets,
    chunk_texts,
)
from patronage.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_FALLBACK_PENALTY = 10.0
_INSIDE_A_PIECE = True
_PAIR_BITS = 20
# Per-task cache limits: the approximate number of cached word paths, the maximum cached word length, and the
# number of cached weights per piece, which is divided by the squared piece length. This totals a few million
# entries, mostly for short, frequent pieces.
_REMEMBERED_WORDS = 2**18
_WORD_LENGTH = 32
_REMEMBERED_WEIGHTS = 2**11

# For each merge that builds a piece: its score, and the leftmost and rightmost symbols before it is applied.
MergeHistory = list[tuple[float, str, str]]


def _pair_hashes(text: str) -> np.ndarray:
    """Hash each character bigram to ``_PAIR_BITS`` bits."""
    code_points = to_code_points(text)
    return (
        code_points[:-1] * np.uint32(0x9E3779B1)
        + code_points[1:] * np.uint32(0x85EBCA6B)
    ) >> (32 - _PAIR_BITS)


def _merge_history(piece: str, scores: dict[str, float]) -> MergeHistory | None:
    """Return the BPE merges that build ``piece`` from its characters, or None if it is unreachable."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -inf)
            for left, right in zip(symbols, symbols[1:], strict=False)
        ]
        if (best_score := max(pair_scores)) == -inf:
            return None
        history.append((best_score, symbols[0], symbols[-1]))
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*history, (-inf, piece, piece)]


class _MergeFilter:
    """Checks whether BPE allows one piece to follow another. The empty piece represents the start of input."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._history = cache(partial(_merge_history, scores=scores))

    def __call__(self, first: str, second: str) -> bool:
        """Replay both pieces' merges in order, rejecting the pair if a cross-boundary merge takes priority."""
        left = self._history(first)
        right = self._history(second)
        if not first or right is None:
            return right is not None
        while True:
            (left_score, _, left_edge), (right_score, right_edge, _) = left[0], right[0]
            boundary_score = self._scores.get(left_edge + right_edge, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            left, right = (
                (left[1:], right) if left_score >= right_score else (left, right[1:])
            )


class _Arc(dict):
    """An arc that consumes ``piece`` and emits ``output``. Maps the previous piece to a lazily computed arc weight."""

    __slots__ = ("piece", "output", "_weight", "_may_follow")

    def __init__(
        self,
        piece: str,
        output: bytes,
        weight: float,
        may_follow: Callable[[str, str], bool],
    ) -> None:
        self.piece = piece
        self.output = output
        self._weight = weight
        self._may_follow = may_follow

    def __missing__(self, previous: str) -> float:
        weight = self._weight if self._may_follow(previous, self.piece) else inf
        if len(self) < _REMEMBERED_WEIGHTS // len(self.piece) ** 2:
            self[previous] = weight
        return weight


class Encoder:
    """Encodes text to token IDs with the compiled transducer cascade. Reuse one instance per task."""

    def __init__(self, model: PieceModel) -> None:
        trim_rules = (
            [("  +", " "), (f"^ |[ {SPACE_MARK}]+$", "")]
            if model.removes_extra_spaces
            else []
        )
        self._rewrites = trim_rules + (
            [("(?s)^(.)", r" \1")] if model.adds_dummy_prefix else []
        )
        scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._may_follow = (
            _MergeFilter(scores) if model.is_bpe else lambda first, second: True
        )
        self._fallback_weight = (
            1.0 if model.is_bpe else _FALLBACK_PENALTY - min(scores.values())
        )
        # The trie is traversed backward from the end of a piece. Each state is a suffix and maps to its arc, if any.
        self._lexicon = {
            text[start:]: _INSIDE_A_PIECE
            for text in scores
            for start in range(1, len(text) - 1)
        }
        self._byte_ids = {}
        for token_id, (text, score, piece_type) in enumerate(model.pieces):
            output = array("i", [token_id]).tobytes()
            if piece_type == PieceType.NORMAL:
                self._lexicon[text] = _Arc(
                    text, output, 1.0 if model.is_bpe else -score, self._may_follow
                )
            elif piece_type == PieceType.BYTE:
                self._byte_ids[int(text[1:-1], 16)] = output
        piece_bigrams = {
            text[i : i + 2] for text in scores for i in range(len(text) - 1)
        }
        self._may_be_inside = np.zeros(2**_PAIR_BITS, bool)
        self._may_be_inside[_pair_hashes("".join(piece_bigrams))[::2]] = True
        self._remembered: dict[str, bytes] = {}

    def _fallback(self, character: str) -> _Arc:
        output = b"".join(self._byte_ids[byte] for byte in character.encode())
        return _Arc(character, output, self._fallback_weight, self._may_follow)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the normalizer. It is deterministic, so each text maps to exactly one string."""
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return pc.replace_substring(texts, " ", SPACE_MARK)

    def shortest_paths(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each normalized word with the packed token IDs on the shortest path through its lattice.

        Arcs are relaxed on the fly during composition. One path per position is sufficient even with the merge
        filter, since only the BPE encoding of that prefix has a finite weight. Words are processed in sorted
        order so each can reuse the lattice for the prefix it shares with the previous word.
        """
        get_arc, shared_prefix = self._lexicon.get, ""
        best_paths = [(0.0, "", b"")]
        for word in sorted(words):
            while not word.startswith(shared_prefix):
                shared_prefix = shared_prefix[:-1]
            del best_paths[len(shared_prefix) + 1 :]
            for start in range(len(shared_prefix), len(word)):
                end = start + 1
                min_distance = inf
                arc = get_arc(word[start])
                if arc is None:
                    arc = self._fallback(word[start])
                while arc is not None:
                    if arc is not _INSIDE_A_PIECE:
                        distance, previous, _ = best_paths[start]
                        if (total_distance := distance + arc[previous]) <= min_distance:
                            min_distance, best_arc = total_distance, arc
                    start -= 1
                    arc = get_arc(word[start:end]) if start >= 0 else None
                best_paths.append((min_distance, best_arc.piece, best_arc.output))
            outputs = []
            end = len(word)
            shared_prefix = word[:_WORD_LENGTH]
            while end:
                _, piece, output = best_paths[end]
                outputs.append(output)
                end -= len(piece)
            yield word, b"".join(outputs[::-1])

    def _paths_of(self, words: list[str]) -> list[bytes]:
        cached_paths = list(map(self._remembered.get, words))
        new_paths = dict(
            self.shortest_paths(
                word
                for word, path in zip(words, cached_paths, strict=True)
                if path is None
            )
        )
        if len(self._remembered) < _REMEMBERED_WORDS:
            self._remembered.update(
                entry for entry in new_paths.items() if len(entry[0]) <= _WORD_LENGTH
            )
        return [
            path or new_paths[word]
            for word, path in zip(words, cached_paths, strict=True)
        ]

    def _words(self, normalized_texts: list[str]) -> pa.Array:
        """Split each text between characters that are not adjacent in any piece. Every segmentation splits there."""
        joined = "".join(normalized_texts)
        text_starts = lengths_to_offsets([len(text) for text in normalized_texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._may_be_inside.take(_pair_hashes(joined))
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts),
            split_text_at(joined, word_starts[:-1]),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts to token IDs. Texts are split into words, and each distinct word is encoded once."""
        words_by_text = pa.concat_arrays(
            [
                self._words(self.normalise(texts[chunk]).to_pylist())
                for chunk in chunk_texts(texts)
            ]
        )
        words = words_by_text.values.dictionary_encode()
        paths = self._paths_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(paths), np.int32)
        ids_by_word = pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, paths)]) // ids.itemsize, ids
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words_by_text.offsets), ids_by_word.values
        )


class Decoder:
    """Decodes token IDs to text with the inverse cascade. It is deterministic, so no search is needed."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface_bytes(text: str, piece_type: int) -> bytes:
            # 0xFE and 0xFF never occur in UTF-8. Map both to 0xFE so 0xFF can separate the bytes around a control piece.
            if piece_type == PieceType.CONTROL:
                return b"\xff"
            if piece_type == PieceType.BYTE:
                return bytes([min(int(text[1:-1], 16), 0xFE)])
            surface = (
                model.unknown_surface
                if piece_type == PieceType.UNKNOWN
                else text.replace(SPACE_MARK, " ")
            )
            return surface.encode()

        self._surfaces = pa.array(
            [
                get_surface_bytes(text, piece_type)
                for text, _, piece_type in model.pieces
            ],
            pa.large_binary(),
        )
        self._pieces = model.pieces
        self._trims = model.removes_extra_spaces
        self._has_prefix = model.adds_dummy_prefix or model.removes_extra_spaces

    def _added_spaces(self, ids: pa.Array) -> int:
        """Count the leading spaces added by the normalizer."""
        num_spaces = 0
        for token_id in ids if self._has_prefix else ():
            text, _, piece_type = self._pieces[token_id.as_py()]
            num_spaces += piece_type == PieceType.NORMAL and text.startswith(SPACE_MARK)
            if piece_type != PieceType.CONTROL and not (
                self._trims and text == SPACE_MARK
            ):
                break
        return num_spaces

    def __call__(self, ids: pa.Array) -> pa.Array:
        """Decode non-null lists of valid token IDs to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        surfaces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(ids.flatten())
        )
        texts = []
        for token_ids, utf8 in zip(
            ids,
            pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist(),
            strict=True,
        ):
            text = utf8.decode(errors="surrogateescape").replace("\udcff", "")[
                self._added_spaces(token_ids.values) :
            ]
            texts.append(_ESCAPED_BYTE_PATTERN.sub("�", text))
        return pa.array(texts, pa.string())
