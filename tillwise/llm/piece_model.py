"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types and protobuf field numbers from the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: pieces in id order, whether a space is prepended, and the unknown token's surface form."""

    pieces: list[Piece]
    dummy_prefix: bool
    unknown_surface: str


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no normalization. Raise ``ValueError`` for unsupported models."""
    fields = list(_fields(Path(path).read_bytes()))
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    unsupported = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "normalization rules": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removal of extra spaces": normalizer.get(_REMOVE_EXTRA_SPACES, True),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} is not supported: it has {', '.join(violations)}")
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces, bool(normalizer.get(_DUMMY_PREFIX, True)), unknown_surface
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_TYPE, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
