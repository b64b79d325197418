"""Loader for the vocabulary in a SentencePiece BPE model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"
_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece Protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and piece types, indexed by token id. Higher-scoring merges apply first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def standard(cls, model_dir: str | None = None) -> "PieceModel":
        """Load the standard 32,000-piece model from ``model_dir`` (default: ``$TOKENIZER_DIR``)."""
        model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
        if not model_dir:
            raise ValueError(
                f"set TOKENIZER_DIR to the folder that holds {_DEFAULT_MODEL_FILE}"
            )
        return cls.load(f"{model_dir}/{_DEFAULT_MODEL_FILE}")

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file on the driver.

        Only BPE models with byte fallback and no normalization are supported. Any other model
        raises ``ValueError``, since its encoding could not be reproduced exactly.
        """
        model = _parse_protobuf_fields(Path(path).read_bytes())
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [_parse_singular_fields(entry) for entry in model[_PIECES]]
        piece_types = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        requirements = {
            "the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "space marks before words": normalizer.get(_ESCAPE_SPACES, True)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "no normalisation": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP)
            and not normalizer.get(_REMOVE_EXTRA_SPACES, True),
            "no user-defined or unused pieces": set(piece_types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} is not a model with {' and '.join(unmet)}")
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=piece_types,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a Protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field: values[-1] for field, values in _parse_protobuf_fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
