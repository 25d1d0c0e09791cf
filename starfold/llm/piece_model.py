"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The character that represents a space in pieces.
SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE = 1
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
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

# An extra normalizer spec that disables the dummy prefix when appended to a serialized model.
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback, whose pieces use plain spaces instead of ``SPACE_MARK``.

    ``ids`` and ``costs`` (negated scores) cover the pieces that merges can produce. ``surfaces``
    holds the bytes that each id decodes to, and ``serialized`` holds the raw model file.
    """

    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    serialized: bytes


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. Raises ``ValueError`` if the model is not BPE,
    lacks byte fallback, normalizes its input or has user-defined pieces.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    model_fields = list(_fields(serialized))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value for number, value in model_fields if number == spec_number
                )
            )
        )
        for spec_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    _require_supported(trainer, normalizer, denormalizer)

    model = PieceModel({}, {}, {}, [], serialized)
    pieces = (
        dict(_fields(value)) for number, value in model_fields if number == _PIECE
    )
    for piece_id, piece in enumerate(pieces):
        text = piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(_PIECE_TYPE, _NORMAL)
        if piece_type == _NORMAL:
            model.ids[text] = piece_id
            model.costs[text] = -struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[
                0
            ]
            surface = text.encode()
        elif piece_type == _BYTE:
            surface = bytes([int(text.strip("<>"), 16)])
            model.byte_ids[surface[0]] = piece_id
        elif piece_type == _UNKNOWN:
            surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        elif piece_type == _CONTROL:
            surface = b""
        else:
            raise ValueError(
                f"unsupported model: {text!r} is a user-defined or unused piece"
            )
        model.surfaces.append(surface)
    return model


def _require_supported(trainer: dict, normalizer: dict, denormalizer: dict) -> None:
    requirements = {
        "be of the merge (BPE) type": trainer.get(_MODEL_TYPE) == _BPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "start each text with a space": normalizer.get(_DUMMY_PREFIX, True),
        "mark spaces": normalizer.get(_ESCAPE_SPACES, True),
        "keep repeated spaces": not normalizer.get(_REMOVE_EXTRA_SPACES, True),
        "map no characters": not any(
            spec.get(_CHARACTER_MAP) for spec in (normalizer, denormalizer)
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"unsupported model: it must {' and '.join(unmet)}")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
