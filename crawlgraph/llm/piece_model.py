"""Load the pieces and settings of a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

from crawlgraph import files

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE_MODEL_TYPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_BLANKS = 4
_ESCAPES_BLANKS = 5


class PieceModel(NamedTuple):
    """The merge rank of each piece (rank 0 merges first), and whether a space is prepended to the input text.

    Pieces with equal scores share a rank.
    """

    ranks: dict[str, int]
    dummy_prefix: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for any other model."""
    with files.open_stream(path) as stream:
        fields = list(_iter_protobuf_fields(stream.read()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    checks = {
        "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalizes text": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZES_BLANKS, True),
        "does not mark blanks before words": trainer.get(_BLANK_AS_SUFFIX)
        or not normalizer.get(_ESCAPES_BLANKS, True),
        "has user-defined or unused pieces": any(
            piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
        "has pieces that span words": any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        ),
        "has pieces made of unknown characters": not scores.keys()
        >= set("".join(scores)),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {path} {' and '.join(errors)}")
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return PieceModel(
        {piece: rank_by_score[score] for piece, score in scores.items()},
        bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the file is not a SentencePiece model")
