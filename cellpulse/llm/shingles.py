"""Word shingling, with similarity sketches and parity bitmaps for comparing shingle sets."""

import numpy as np
import pyarrow as pa

from cellpulse.llm import arrays
from cellpulse.llm.arrays import GOLDEN_GAMMA, mix64

_UNFILLED = np.iinfo(np.uint64).max
_ROUND_BITS = 14
_PLACEMENTS_PER_BATCH = 1 << 13
_BITMAP_BITS_PER_SHINGLE = 4

MAX_SKETCH_WIDTH = (1 << (_ROUND_BITS - 1)) - 1


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `size` consecutive words.

    A shorter text yields one shingle, and a text with no words yields none. Words are split on
    ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def hash_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's `shingle_set` as sorted 64-bit hashes."""
    data, offsets = arrays.flatten_bytes(texts)
    data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    starts, lengths = arrays.word_spans(
        (data != 32) & (data - np.uint8(9) > 4), offsets
    )
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    padded_offsets = arrays.lengths_to_offsets(n_words + size)
    word_hashes = np.zeros(padded_offsets[-1] + size, np.uint64)
    word_hashes[arrays.ranges(padded_offsets[:-1], n_words)] = _hash_words(
        data, starts, lengths
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[step : step + len(hashes)]
    hashes = mix64(hashes)

    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(padded_offsets, n_shingles)
    )
    return [values[arrays.changes(values)] for values in sorted_hashes]


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_blocks = (lengths + 7) >> 3
    word_indices = arrays.lengths_to_parent_indices(n_blocks)
    block_offsets = 8 * arrays.ranges(0, n_blocks)
    remaining_bytes = lengths[word_indices] - block_offsets
    blocks = arrays.keep_low_bytes(
        arrays.load_uint64_windows(data)[starts[word_indices] + block_offsets],
        remaining_bytes,
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(
        hashes,
        word_indices,
        mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes


def sketches(sets: list[np.ndarray], width: int) -> np.ndarray:
    """Compute a similarity sketch of `width` coordinates for each set.

    Two sketches match at each coordinate with probability equal to the sets' Jaccard similarity.

    Implements fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes
    every element to one bin, and a bin keeps the minimum hash from the first round that hits it.
    After `width` rounds, round `width + j` sends every element to bin j, so all bins are filled. A
    set is skipped once its bins are full, which takes O(size + width log width) placements. The
    number of matching coordinates obeys the same Chernoff bounds as for independent MinHashes.
    """
    bins = np.full((len(sets), width), _UNFILLED, np.uint64)
    elements = np.concatenate(sets)
    set_indices = arrays.lengths_to_parent_indices([len(values) for values in sets])
    start_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so small sets can batch many rounds at once.
        end_round = min(
            2 * width, start_round + max(1, _PLACEMENTS_PER_BATCH // len(elements))
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_GAMMA)
        bin_indices = (hashes & 0xFFFFFFFF) * width >> 32
        if end_round > width:
            bin_indices = np.where(rounds < width, bin_indices, rounds % width)
        sort_keys = rounds << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(
            bins.ravel(),
            (set_indices * width + bin_indices.view(np.int64)).ravel(),
            sort_keys.ravel(),
        )
        has_empty_bins = (bins.max(axis=1) == _UNFILLED)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        start_round = end_round
    return bins


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal-sized LSH bands and return one hash per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def parity_bitmaps(sets: list[np.ndarray]) -> pa.ListArray:
    """Build a bitmap for each set by flipping one bit per element.

    Each bitmap has a power-of-two number of 64-bit words. Shared elements cancel when two bitmaps
    are XORed, so the popcount is a lower bound on the size of the sets' symmetric difference (the
    bitmap filter of Sandes, Teodoro and Melo, 2017).
    """
    sizes = [len(values) for values in sets]
    widths = np.array(
        [1 << (_BITMAP_BITS_PER_SHINGLE * size // 64).bit_length() for size in sizes]
    )
    elements = np.concatenate(sets)
    set_indices = arrays.lengths_to_parent_indices(sizes)
    offsets = arrays.lengths_to_offsets(widths)
    words = np.zeros(offsets[-1], np.uint64)
    word_indices = offsets[set_indices] + (
        (elements >> 6).view(np.int64) & (widths[set_indices] - 1)
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (elements & 63))
    return arrays.list_array(words.view(np.int64), widths)


class Bitmaps:
    """A batch of `parity_bitmaps` prepared for pairwise comparison."""

    _WORDS_AT_ONCE = 1 << 16

    def __init__(self, bitmaps: pa.Array):
        words, self._widths = arrays.flatten_lists(bitmaps)
        self._words = words.view(np.uint64)
        self._folds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of the symmetric difference for each pair of rows."""
        min_widths = np.minimum(self._widths[left], self._widths[right])
        lower_bounds = np.zeros(len(left), np.int64)
        for width in np.unique(self._widths):
            pairs = np.flatnonzero(min_widths == width)
            for chunk in arrays.chunks(min_widths[pairs], self._WORDS_AT_ONCE):
                folded, row_indices = self._folded(width)
                diff_bits = (
                    folded[row_indices[left[pairs[chunk]]]]
                    ^ folded[row_indices[right[pairs[chunk]]]]
                )
                lower_bounds[pairs[chunk]] = np.bitwise_count(diff_bits).sum(axis=1)
        return lower_bounds

    def _folded(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold bitmaps of at least `width` words down to that width.

        Returns the folded bitmaps and each row's index into them.
        """
        if width not in self._folds:
            is_foldable = self._widths >= width
            widths = self._widths[is_foldable]
            folded = np.zeros(len(widths) * width, np.uint64)
            target_indices = arrays.lengths_to_parent_indices(widths) * width + (
                arrays.ranges(0, widths) & (width - 1)
            )
            np.bitwise_xor.at(
                folded,
                target_indices,
                self._words[np.repeat(is_foldable, self._widths)],
            )
            self._folds[width] = folded.reshape(-1, width), np.cumsum(is_foldable) - 1
        return self._folds[width]
