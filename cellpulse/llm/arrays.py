"""Array helpers for the work that the operators do inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers well.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `count` steps, for each start and count, end to end."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first of a run of rows that are equal in all `columns`."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def run_ends(first: np.ndarray) -> np.ndarray:
    """For each row, the index just past its run; `first` marks the rows that start one."""
    return np.append(np.flatnonzero(first), len(first))[np.cumsum(first)]


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`, or hold a single heavier element."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, limit: int, overhead: int = 16) -> Iterator[slice]:
    """Slices of whole `texts` of about `limit` bytes, counting `overhead` more for each."""
    return chunks(pc.binary_length(texts).fill_null(0).to_numpy() + overhead, limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` end to end, with their offsets. A null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all `lists` end to end, and the length of each. A null has none."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of `raw_lists`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of `data` on, little-endian and padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(loaded: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Values of `eight_bytes` with all but their first `count` bytes cleared."""
    masks = np.array([(1 << 8 * kept) - 1 for kept in range(9)], np.uint64)
    return loaded & masks[np.minimum(count, 8)]


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of marked bytes; none runs from one text into the next."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[:-1] & in_word[1:]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    return starts, np.flatnonzero(in_word & ~joined[1:]) + 1 - starts


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Batches that are sorted by `keys`, cut again so that no group is divided."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch])
        last = np.flatnonzero(changes(*(rows[key].to_numpy() for key in keys)))[-1]
        if last:
            yield rows[:last]
        held = rows[last:].to_batches()
    if held:
        yield pa.Table.from_batches(held)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mark just enough of the edges (a, b) to connect what they all connect, earliest first."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    node = root = np.arange(len(nodes))
    chosen = np.zeros(len(a), bool)
    edges = np.arange(len(a))
    while len(edges := edges[root[a[edges]] != root[b[edges]]]):
        earliest = np.full(len(node), len(a))
        for end in (a, b):
            np.minimum.at(earliest, root[end[edges]], edges)
        trees = np.flatnonzero(earliest < len(a))
        picks = earliest[trees]
        chosen[picks] = True
        parent = node.copy()
        parent[trees] = root[a[picks]] + root[b[picks]] - trees
        parent = np.where(parent[parent] == node, np.minimum(parent, node), parent)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    return chosen
