"""SentencePiece text normalization, applied before tokenization.

Most published models apply a character map, such as Unicode NFKC, and some define reserved pieces
that must not be normalized. Texts are passed as a contiguous byte buffer with offsets.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from cellpulse.llm import arrays

# Bit fields of a unit in the double-array trie that stores the model's character map.
_LABEL = 0x800000FF
_ENDS_A_KEY = 1 << 8
_FAR_OFFSET = 1 << 9
_VALUE = 0x7FFFFFFF


@dataclass(frozen=True)
class CharacterMap:
    """A trie that maps byte strings to offsets of null-terminated strings in `replacements`."""

    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, blob: bytes) -> Self:
        """Parse a serialized character map: the trie size, the trie, then the replacements."""
        trie_size = int.from_bytes(blob[:4], "little")
        if not 0 < trie_size < len(blob) - 4 or trie_size % 4:
            raise ValueError("the model's character map is damaged")
        units = np.frombuffer(blob, "<u4", trie_size // 4, 4).astype(np.int64)
        return cls(units, np.frombuffer(blob, np.uint8, offset=4 + trie_size))

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, reserved: Collection[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace leftmost-longest matches in each text, leaving `reserved` pieces unchanged."""
        lengths, values = self._longest_keys(data, offsets)
        reserved_starts, reserved_ends = find_piece_matches(data, offsets, reserved)
        lengths[reserved_starts], values[reserved_starts] = (
            reserved_ends - reserved_starts,
            -1,
        )
        starts = np.flatnonzero(lengths)
        starts = starts[
            mark_leftmost_spans(starts, starts + lengths[starts])
            & (values[starts] >= 0)
        ]
        ends = starts + lengths[starts]
        values = values[starts]

        terminators = np.flatnonzero(self.replacements == 0)
        new_lengths = terminators[terminators.searchsorted(values)] - values
        sources, counts = np.zeros((2, 2 * len(starts) + 1), np.int64)
        sources[2::2], sources[1::2] = ends, len(data) + values
        counts[::2], counts[1::2] = (
            np.append(starts, len(data)) - sources[::2],
            new_lengths,
        )
        offset_shifts = arrays.lengths_to_offsets(new_lengths - lengths[starts])
        normalized = np.append(data, self.replacements)[arrays.ranges(sources, counts)]
        return normalized, offsets + offset_shifts[starts.searchsorted(offsets)]

    def _longest_keys(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length (0 if none) and value of the longest key starting at each byte."""
        matches = np.zeros((2, len(data)), np.int32)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), _child_offsets(self.units[0]))
        length = 0
        while len(starts):
            byte, length = data[starts + length], length + 1
            units = self.units[nodes ^ byte]
            valid = np.flatnonzero(units & _LABEL == byte)
            starts, units = starts[valid], units[valid]
            nodes = nodes[valid] ^ byte[valid] ^ _child_offsets(units)
            terminal = np.flatnonzero(units & _ENDS_A_KEY)
            matches[0, starts[terminal]] = length
            matches[1, starts[terminal]] = self.units[nodes[terminal]] & _VALUE
            active = starts + length < text_ends[starts]
            starts, nodes = starts[active], nodes[active]
        return matches


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Return the offset to XOR with each node's index to locate its block of children."""
    return units >> 10 << np.where(units & _FAR_OFFSET, 8, 0)


def find_piece_matches(
    data: np.ndarray, offsets: np.ndarray, pieces: Collection[str]
) -> np.ndarray:
    """Return the sorted start offsets of all `pieces` matches, and the longest match's end at each."""
    spans = []
    if pieces:
        longest_first = sorted(
            (piece.encode() for piece in pieces), key=len, reverse=True
        )
        search = re.compile(b"|".join(map(re.escape, longest_first))).search
        for pos, end in pairwise(offsets.tolist()):
            while match := search(data.data, pos, end):
                spans.append(match.span())
                pos = match.start() + 1
    return np.array(spans, np.int64).reshape(-1, 2).T


def mark_leftmost_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping spans selected by a greedy left-to-right scan."""
    selected, last_end = np.ones(len(starts), bool), 0
    for overlap_index in 1 + np.flatnonzero(
        starts[1:] < np.maximum.accumulate(ends)[:-1]
    ):
        if selected[overlap_index - 1]:
            last_end = ends[overlap_index - 1]
        selected[overlap_index] = starts[overlap_index] >= last_end
    return selected
