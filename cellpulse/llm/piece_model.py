"""Load the vocabulary and settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellpulse.llm import arrays
from cellpulse.llm.piece_normalizer import CharacterMap

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_TEXT = 3, 24, 44
_CHARACTER_MAP, _ADDS_SPACE, _TRIMS_SPACES, _MARKS_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = _KINDS = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary, with `SPACE_MARK` replaced by plain spaces.

    `ids` holds the learned pieces, and `reserved` the user-defined ones, which are never split.
    """

    ids: dict[str, int]
    reserved: dict[str, int]
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    unknown_id: int
    is_bpe: bool
    adds_space: bool
    trims_spaces: bool
    character_map: CharacterMap | None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model file.

        Raises ValueError if the model is a word or character model, treats whitespace as a suffix,
        does not escape whitespace, contains unused pieces, or has denormalization rules.
        """
        model = _fields(Path(path).read_bytes())
        trainer, normalizer = (
            _last(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_last(entry) for entry in model[_PIECES]]
        kinds = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        if (
            trainer.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or _last(b"".join(model[_DENORMALIZER])).get(_CHARACTER_MAP)
            or not normalizer.get(_MARKS_SPACES, True)
            or not {_NORMAL, _UNKNOWN} <= set(kinds) <= set(_KINDS)
        ):
            raise ValueError(f"{path} is no plain unigram or BPE model")

        ids, reserved, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, (entry, kind) in enumerate(zip(entries, kinds)):
            text = entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
            if kind in (_NORMAL, _USER_DEFINED):
                (ids if kind == _NORMAL else reserved)[text] = piece_id
                surfaces.append(text.encode())
            elif kind == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            else:
                surfaces.append(
                    trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()) * (kind == _UNKNOWN)
                )
        serialized_map = normalizer.get(_CHARACTER_MAP)
        return cls(
            ids,
            reserved,
            np.array([entry.get(_PIECE_SCORE, 0.0) for entry in entries]),
            pa.array(surfaces, pa.binary()),
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None,
            kinds.index(_UNKNOWN),
            trainer.get(_ALGORITHM) == _BPE,
            bool(normalizer.get(_ADDS_SPACE, True)),
            bool(normalizer.get(_TRIMS_SPACES, True)),
            CharacterMap.parse(serialized_map) if serialized_map else None,
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules to `texts`. Nulls become empty strings."""
        texts = texts.fill_null("")
        is_empty = pc.equal(texts, "")
        if self.character_map:
            mapped = self.character_map.apply(
                *arrays.flatten_bytes(texts), self.reserved
            )
            texts = arrays.binary_array(*mapped).cast(texts.type)
        if self.trims_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if pc.match_substring_regex(texts, SPACE_MARK).true_count:
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.trims_spaces:
            texts = pc.utf8_rtrim(texts, " ")
            is_empty = pc.equal(texts, "")
        if self.adds_space:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
        ids = pc.list_flatten(tokens).fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        bounds = offsets[arrays.lengths_to_offsets(lengths)]

        # Strip the prefix space added by encoding, unless it comes from an unknown or byte piece.
        first_ids = np.append(ids, self.unknown_id)[
            offsets.searchsorted(bounds[:-1], "right") - 1
        ]
        special_ids = [
            self.unknown_id,
            *([] if self.byte_ids is None else self.byte_ids),
        ]
        strip_prefix = self.adds_space & ~np.isin(first_ids, special_ids)
        rows = zip(arrays.binary_array(data, bounds).to_pylist(), strip_prefix.tolist())
        texts = [
            text.removeprefix(b" " * strip).decode(errors="replace")
            for text, strip in rows
        ]
        return pa.array(
            texts, pa.string(), mask=tokens.is_null().to_numpy(zero_copy_only=False)
        )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of int, float or bytes values, keyed by field number."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            value, pos = message[pos : pos + size], pos + size
            fields[field_number].append(
                struct.unpack("<f", value)[0] if wire_type == 5 else value
            )
    return fields


def _last(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }
