"""Suffix array construction for repetitive texts by prefix-free parsing (Boucher et al., 2019)."""

import numpy as np

from cellpulse.llm import arrays

TRIGGER_BYTES = 8
PHRASE_BYTES = 32
# Number of suffix bytes that fit in a 64-bit sort key alongside a length byte.
_KEY_BYTES = 7


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every `width`-byte window by combining hashes of shorter windows."""
    hashed_width = min(width, 8)
    hashes = arrays.mix64(
        arrays.keep_low_bytes(arrays.load_uint64_windows(data), hashed_width)
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = hashes[:-step] * arrays.GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 29
        hashed_width += step
    return hashes[: max(0, len(data) - width + 1)]


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort `positions` by the suffix that runs from each position to the end of its text.

    Texts are split at triggers (windows with a low rolling hash) into phrases that overlap by one
    trigger. The distinct phrases form the dictionary, and their sequence forms the parse. Since no
    phrase has an interior trigger, no phrase suffix is a prefix of another, except at the end of a
    text. Text suffixes can therefore be ordered by their dictionary suffixes, with ties broken by
    the parse suffixes that follow. A repeated phrase is sorted only once.
    """
    starts, ends, text_ends = _split_phrases(data, offsets)
    lengths = ends - starts
    phrases = arrays.binary_array(
        data[arrays.ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    parse = phrases.dictionary_encode()
    dictionary, dictionary_offsets = arrays.flatten_bytes(parse.dictionary)

    suffix_lengths = np.repeat(
        dictionary_offsets[1:], np.diff(dictionary_offsets)
    ) - np.arange(len(dictionary))
    prefix_lengths = np.minimum(suffix_lengths, _KEY_BYTES)
    prefixes = arrays.keep_low_bytes(
        arrays.load_uint64_windows(dictionary)[:-1], prefix_lengths
    ).byteswap()
    dictionary_ranks = _inverse_suffix_array(
        prefixes | prefix_lengths.view(np.uint64), suffix_lengths, _KEY_BYTES
    )

    entry_starts = dictionary_offsets[parse.indices.to_numpy()]
    remaining_phrases = arrays.run_ends(arrays.changes(text_ends)) - np.arange(
        len(starts)
    )
    parse_ranks = _inverse_suffix_array(
        dictionary_ranks[entry_starts], remaining_phrases, 1
    )
    next_parse_ranks = np.where(remaining_phrases > 1, np.roll(parse_ranks, -1) + 1, 0)

    phrase_indices = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        (entry_starts - starts)[phrase_indices] + positions
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_indices])
    ]


def _split_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of each phrase, and the end offset of its text."""

    def find_text_ends(positions: np.ndarray) -> np.ndarray:
        return offsets[np.searchsorted(offsets, positions, "right")]

    triggers = np.flatnonzero(
        rolling_hashes(data, TRIGGER_BYTES) < (1 << 64) // PHRASE_BYTES
    )
    triggers = triggers[triggers + TRIGGER_BYTES <= find_text_ends(triggers)]
    starts = np.union1d(offsets[offsets < len(data)], triggers)
    ends = np.append(starts, len(data))[1:]
    text_ends = find_text_ends(starts)
    return starts, np.minimum(ends + TRIGGER_BYTES, text_ends), text_ends


def _inverse_suffix_array(
    keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array of a collection of strings by prefix doubling.

    `keys` must order the suffixes by their first `depth` symbols. Equal suffixes share a rank.
    """
    ranks = np.zeros(len(keys), np.int64)
    suffixes = sorted_positions = np.arange(len(keys))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = arrays.changes(keys[order])
        ranks[suffixes] = np.maximum.accumulate(sorted_positions * is_group_start)
        tied = np.flatnonzero(
            ~(is_group_start & np.roll(is_group_start, -1))
            & (suffix_lengths[suffixes] >= depth)
        )
        suffixes = suffixes[tied]
        sorted_positions = sorted_positions[tied]
        next_ranks = (ranks.take(suffixes + depth, mode="clip") + 1) * (
            suffix_lengths[suffixes] > depth
        )
        keys = ranks[suffixes] << 32 | next_ranks
        depth = 2 * depth
    return ranks
