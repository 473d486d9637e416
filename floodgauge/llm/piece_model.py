"""SentencePiece BPE vocabulary, stored as vectorized lookup tables."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE_MARK = "▁"
UNKNOWN_CHARACTER = -1
NO_MERGE = 2**30

# Piece types and field numbers from the SentencePiece model's protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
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
_BPE_MODEL_TYPE = 2


class PieceModel:
    """A BPE model with byte fallback and no input normalisation.

    Pieces are stored with plain spaces in place of the model file's ``SPACE_MARK``.
    """

    def __init__(
        self,
        pieces: Sequence[tuple[str, float, int]],
        dummy_prefix: bool,
        unknown_surface: bytes,
    ):
        self.size = len(pieces)
        self.dummy_prefix = dummy_prefix
        vocab = {
            text.replace(SPACE_MARK, " "): piece_id
            for piece_id, (text, _, kind) in enumerate(pieces)
            if kind == _NORMAL
        }
        if any(
            " " in text.lstrip(" ") or not vocab.keys() >= set(text) for text in vocab
        ):
            raise ValueError(
                "pieces must lie within words and consist of known characters"
            )
        self._characters = _IntHashTable(
            {ord(text): i for text, i in vocab.items() if len(text) == 1}, -1
        )
        self._adjacent = _IntHashTable(
            {
                ord(a) << 32 | ord(b): 1
                for text in vocab
                for a, b in zip(text, text[1:])
            },
            0,
        )
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._merges = _IntHashTable(merges, self.size)
        score_ranks = np.unique(
            [-score for _, score, _ in pieces], return_inverse=True
        )[1]
        self.ranks = np.append(score_ranks, NO_MERGE)

        kinds = np.array([kind for _, _, kind in pieces])
        surfaces = [
            _piece_surface_bytes(text, kind, unknown_surface)
            for text, _, kind in pieces
        ]
        self.byte_ids = np.array(
            sorted(np.flatnonzero(kinds == _BYTE), key=surfaces.__getitem__)
        )
        self.is_control = kinds == _CONTROL
        first_token_surfaces = [
            surface.removeprefix(b" ") if dummy_prefix and kind == _NORMAL else surface
            for surface, kind in zip(surfaces, kinds)
        ]
        # Index ``id`` holds a piece's bytes; ``id + size`` holds its bytes at the start of a text.
        self.surfaces = pa.array(surfaces + first_token_surfaces, pa.large_binary())

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file. Raise ``ValueError`` if its output cannot be matched exactly."""
        model_fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(model_fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field, value in model_fields
            if field == _PIECES
        ]
        requirements = {
            "BPE merges": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "marked spaces": normalizer.get(_ESCAPE_SPACES, True),
            "spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "all spaces kept": not normalizer.get(_REMOVE_EXTRA_SPACES, True),
            "no normalisation": not normalizer.get(_CHARACTER_MAP),
            "no denormalisation": not denormalizer.get(_CHARACTER_MAP),
            "no user-defined or unused pieces": all(
                kind in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for _, _, kind in pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} is not supported; a model needs {', '.join(unmet)}"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return cls(pieces, bool(normalizer.get(_DUMMY_PREFIX, True)), unknown_surface)

    def character_ids(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id of each code point, or ``UNKNOWN_CHARACTER`` if it has none."""
        return self._characters[code_points]

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of code points is adjacent in at least one piece."""
        return self._adjacent[left << 32 | right] > 0

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged piece id, or ``size`` (ranked ``NO_MERGE``) if it has none."""
        return self._merges[left << 32 | right]

    def merged_pair(self, left: int, right: int) -> int:
        """Return the merged piece id of one pair; the scalar version of ``merged``."""
        return self._merges.get(left << 32 | right)


class _IntHashTable:
    """An integer-to-integer hash table that returns a default for missing keys."""

    def __init__(self, entries: dict[int, int], default: int):
        self._keys = pd.Index(np.array(list(entries), np.int64))
        self._values = np.array([*entries.values(), default], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]

    def get(self, key: int) -> int:
        return self._values.item(self._keys.get_loc(key) if key in self._keys else -1)


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_TYPE, _NORMAL)


def _piece_surface_bytes(text: str, kind: int, unknown_surface: bytes) -> bytes:
    if kind == _NORMAL:
        return text.replace(SPACE_MARK, " ").encode()
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return unknown_surface if kind == _UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value (integer or raw bytes) of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("not a SentencePiece model: a number is cut short")
