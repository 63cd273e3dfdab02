"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages, in that order.
_PIECE, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary with byte fallback. A piece's token ID is its index in ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    adds_dummy_prefix: bool
    removes_extra_spaces: bool
    unknown_surface: str


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start, offset = (
            offset,
            next(end for end in range(offset, len(message)) if message[end] < 0x80) + 1,
        )
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a ``.model`` file, raising ``ValueError`` for unsupported options that would cause incorrect encoding."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        Piece(
            piece[_TEXT].decode(),
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            piece.get(_KIND, 1),
        )
        for piece in (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        )
    ]
    fields_by_number = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(fields_by_number.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    piece_types = [piece.kind for piece in pieces]
    unsupported_checks = {
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": PieceType.USER_DEFINED in piece_types
        or PieceType.UNUSED in piece_types,
        "no byte fallback": piece_types.count(PieceType.BYTE) != 256,
        "another algorithm than BPE or unigram": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
    }
    if unsupported_options := [
        name for name, is_present in unsupported_checks.items() if is_present
    ]:
        raise ValueError(
            f"{path} is not supported, as it has {' and '.join(unsupported_options)}"
        )
    return PieceModel(
        pieces,
        is_bpe=trainer.get(_ALGORITHM) == _BPE,
        adds_dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        removes_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
