"""Subword tokenization using an Aho-Corasick automaton and a single Viterbi pass.

The automaton reads each byte once. Its output links list the pieces that end at that position, and
each one relaxes the position's best score. For a unigram model, the best path is the tokenization.

BPE scores are merge priorities, so the highest-scoring path is not the tokenization used in
training. However, a piece sequence is the BPE encoding of its text if and only if every adjacent
pair is the BPE encoding of its own text. For BPE, the same pass rejects all other transitions.
"""

from collections.abc import Iterable, Mapping
from functools import cache, cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from cellpulse.llm import arrays
from cellpulse.llm.piece_model import PieceModel
from cellpulse.llm.piece_normalizer import mark_leftmost_spans, find_piece_matches

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Score of a reserved piece per byte after its first. Learned pieces score at most 0.
_RESERVED_BONUS = 0.1
_MAX_CHARACTER_BYTES = 4
_NONE = -1
# With fewer fragments than this, vectorized operations are slower than a plain loop.
_MIN_VECTORIZED_BATCH_SIZE = 24


class Automaton:
    """An Aho-Corasick automaton over the pieces' UTF-8 bytes, with failure transitions precomputed.

    `output[state]` is the longest piece that ends in a state, and `output_link[piece]` the next
    shorter one. `knows_character[state]` is true if one of those pieces is a single character.
    """

    def __init__(self, ids: Mapping[str, int], n_ids: int):
        pieces = {text.encode(): piece_id for text, piece_id in ids.items()}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=len)
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}

        self.transitions = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        self.output = np.array([pieces.get(prefix, _NONE) for prefix in prefixes])
        self.output_link = np.full(n_ids, _NONE)
        char_ids = [piece_id for text, piece_id in ids.items() if len(text) == 1]
        self.knows_character = np.isin(self.output, char_ids)
        failure = np.zeros(len(prefixes), np.intp)
        for _, level in groupby(prefixes[1:], len):
            edges = [
                (state_ids[prefix], state_ids[prefix[:-1]], prefix[-1])
                for prefix in level
            ]
            state, parent, byte = np.array(edges).T
            failure[state] = fallback = self.transitions[failure[parent], byte]
            self.transitions[parent, byte] = state
            self.transitions[state] = self.transitions[fallback]
            direct = self.output[state]
            inherited = self.output[fallback]
            self.output_link[direct[direct != _NONE]] = inherited[direct != _NONE]
            self.output[state] = np.where(direct != _NONE, direct, inherited)
            self.knows_character[state] |= self.knows_character[fallback]


class MergeRules:
    """BPE compatibility rules for adjacent pieces, derived from each piece's own merge sequence."""

    _MEMO_BITS = 20

    def __init__(self, model: PieceModel, n_ids: int):
        ids, scores = model.ids, model.scores.tolist()
        if not set("".join(ids)) <= set(ids):
            raise ValueError("every character of a BPE piece must be a piece too")
        priority = {text: scores[piece_id] for text, piece_id in ids.items()}
        self._n_ids = n_ids
        merges = sorted(
            (ids[text[:split]] * n_ids + ids[text[split:]], priority[text])
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_priority = map(
            np.array, zip(*merges, (n_ids**2, -np.inf))
        )

        # Record a piece's first symbol, last symbol and next merge priority at each merge step.
        shape = n_ids, max(map(len, ids))
        self._first, self._last = np.full((2, *shape), n_ids - 1, np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self.reachable = {}
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = ids[symbols[0]]
                self._last[piece_id, step] = ids[symbols[-1]]
                merge_scores = [
                    priority.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if max(merge_scores, default=-np.inf) == -np.inf:
                    break
                pos = merge_scores.index(max(merge_scores))
                self._next[piece_id, step] = merge_scores[pos]
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[text] = piece_id

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << self._MEMO_BITS, -2)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated `left` and `right` as those two pieces."""
        pairs = left * self._n_ids + right
        slots = (
            pairs.view(np.uint64) * arrays.GOLDEN_GAMMA >> (64 - self._MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, self._n_ids)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and check that no merge crosses their boundary."""
        compatible = np.ones(len(left), bool)
        i, j = np.zeros((2, len(left)), np.intp)
        while True:
            cross_pair = (
                self._last[left, i].astype(np.int64) * self._n_ids
                + self._first[right, j]
            )
            pos = np.searchsorted(self._pairs, cross_pair)
            cross_score = np.where(
                self._pairs[pos] == cross_pair, self._pair_priority[pos], -np.inf
            )
            left_score = self._next[left, i]
            right_score = self._next[right, j]
            compatible &= (cross_score <= left_score) | (cross_score < right_score)
            active = compatible & (np.maximum(left_score, right_score) > -np.inf)
            if not active.any():
                return compatible
            i = i + (active & (left_score >= right_score))
            j = j + (active & (left_score < right_score))


class PieceEncoder:
    """Encodes texts as token ids using a `PieceModel`."""

    def __init__(self, model: PieceModel):
        self.model = model
        # Internal ids follow the vocabulary: one per unknown character byte width, then a start id.
        self._unknown = len(model.scores)
        self._start = self._unknown + _MAX_CHARACTER_BYTES
        self._rules = MergeRules(model, self._start + 1) if model.is_bpe else None
        reachable_ids = self._rules.reachable if self._rules else model.ids
        self._automaton = Automaton(reachable_ids | model.reserved, self._start)

        min_score = model.scores[list(model.ids.values())].min()
        self._scores = np.append(
            model.scores, [min_score - _UNKNOWN_PENALTY] * _MAX_CHARACTER_BYTES
        )
        widths = np.diff(arrays.flatten_bytes(model.surfaces)[1])
        self._widths = np.append(widths, np.arange(_MAX_CHARACTER_BYTES) + 1)
        reserved_ids = list(model.reserved.values())
        self._scores[reserved_ids] = np.float32(
            _RESERVED_BONUS * (widths[reserved_ids] - 1)
        )

        # A text can be split at any character boundary whose surrounding byte pair is in no piece.
        self._may_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        encoded_pieces = (text.encode() for text in model.ids | model.reserved)
        byte_pairs = [
            a << 8 | b for piece in encoded_pieces for a, b in pairwise(piece)
        ]
        self._may_cut[byte_pairs] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, preserving nulls.

        No piece crosses a split point, so each distinct fragment is tokenized only once.
        """
        data, offsets = arrays.flatten_bytes(self.model.normalize(texts))
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        splits[offsets] = True
        if self._rules:
            # BPE extracts reserved pieces before merging, so each becomes its own fragment.
            spans = find_piece_matches(data, offsets, self.model.reserved)
            starts, ends = spans[:, mark_leftmost_spans(*spans)]
            splits[starts] = splits[ends] = True
        splits = np.flatnonzero(splits)
        fragments = arrays.binary_array(data, splits).dictionary_encode()

        tokens = self._search(*arrays.flatten_bytes(fragments.dictionary)).take(
            fragments.indices
        )
        ids = tokens.values.to_numpy()
        bounds = tokens.offsets.to_numpy()[splits.searchsorted(offsets)]
        if self.model.byte_ids is None:
            keep_mask = arrays.changes(
                ids, arrays.lengths_to_parent_indices(np.diff(bounds))
            )
            keep_mask |= ids != self.model.unknown_id
            ids = ids[keep_mask]
            bounds = arrays.lengths_to_offsets(keep_mask)[bounds].astype(np.int32)
        return pa.ListArray.from_arrays(bounds, ids, mask=texts.is_null())

    def _search(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids on each fragment's Viterbi path.

        Each byte step is vectorized across fragments; the few longest finish in a scalar loop.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        # A fragment has a lattice node before its first byte and after every byte.
        starts = offsets[longest_first]
        start_nodes = offsets[longest_first] + longest_first
        best_scores = np.full(len(data) + len(lengths), -np.inf)
        last_ids = np.full(len(best_scores), self._start)
        best_scores[start_nodes] = 0

        def relax(nodes: np.ndarray, pieces: np.ndarray) -> None:
            sources = nodes - self._widths[pieces]
            scores = best_scores[sources] + self._scores[pieces]
            improved = np.flatnonzero(scores > best_scores[nodes])
            if self._rules:
                improved = improved[
                    self._rules.allow(last_ids[sources[improved]], pieces[improved])
                ]
            targets = nodes[improved]
            best_scores[targets], last_ids[targets] = scores[improved], pieces[improved]

        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_widths = np.zeros(len(data), np.int8)
        char_widths[char_offsets[1:] - 1] = np.diff(char_offsets)

        automaton = self._automaton
        states = np.zeros(len(lengths), np.intp)
        for step, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            pos, nodes = starts[:n_active] + step, start_nodes[:n_active] + step + 1
            if n_active < _MIN_VECTORIZED_BATCH_SIZE:
                for state, node, start, end in zip(
                    states, nodes, pos, offsets[longest_first + 1]
                ):
                    tail = zip(
                        data[start:end].tolist(), char_widths[start:end].tolist()
                    )
                    self._carry_on(
                        int(state),
                        enumerate(tail, int(node)),
                        best_scores.data,
                        last_ids.data,
                    )
                break
            states = automaton.transitions[states[:n_active], data[pos]].astype(np.intp)
            unknown = np.flatnonzero(
                (char_widths[pos] > 0) & ~automaton.knows_character[states]
            )
            ends, pieces = nodes, automaton.output[states]
            while len(matched := np.flatnonzero(pieces != _NONE)):
                ends, pieces = ends[matched], pieces[matched]
                relax(ends, pieces)
                pieces = automaton.output_link[pieces]
            if len(unknown):
                relax(
                    nodes[unknown],
                    char_widths[pos[unknown]] + np.intp(self._unknown - 1),
                )
        return self._trace_back(data, offsets, last_ids)

    def _carry_on(
        self, state: int, tail: Iterable, best_scores: memoryview, last_ids: memoryview
    ) -> None:
        """Finish one fragment's Viterbi pass in a scalar loop.

        `tail` yields (node, (byte, character width)) for each remaining byte.
        """
        automaton = self._automaton
        transitions = self._automaton.transitions.data

        @cache
        def get_edges(state: int, width: int) -> list[tuple[int, int, float]]:
            pieces = [automaton.output[state]]
            while pieces[-1] != _NONE:
                pieces.append(automaton.output_link[pieces[-1]])
            is_unknown = width > 0 and not automaton.knows_character[state]
            pieces[-1:] = [self._unknown + width - 1] * is_unknown
            return [
                (int(p), int(self._widths[p]), float(self._scores[p])) for p in pieces
            ]

        @cache
        def is_allowed(left: int, right: int) -> bool:
            return (
                not self._rules
                or self._rules.allow(np.array([left]), np.array([right])).item()
            )

        for node, (byte, char_width) in tail:
            state = transitions[state, byte]
            for piece, width, piece_score in get_edges(state, char_width):
                score = best_scores[node - width] + piece_score
                if score > best_scores[node] and is_allowed(
                    last_ids[node - width], piece
                ):
                    best_scores[node], last_ids[node] = score, piece

    def _trace_back(
        self, data: np.ndarray, offsets: np.ndarray, last_ids: np.ndarray
    ) -> pa.ListArray:
        ids_by_end = np.full(len(data), _NONE, np.int32)
        fragment = np.arange(len(offsets) - 1)
        end = offsets[1:]
        while len(fragment):
            ids_by_end[end - 1] = pieces = last_ids[end + fragment]
            end = end - self._widths[pieces]
            active = end > offsets[fragment]
            fragment, end = fragment[active], end[active]

        unknown = np.flatnonzero(ids_by_end >= self._unknown)
        if self.model.byte_ids is None:
            ids_by_end[unknown] = self.model.unknown_id
        else:
            widths = self._widths[ids_by_end[unknown]]
            fallback_positions = arrays.ranges(unknown + 1 - widths, widths)
            ids_by_end[fallback_positions] = self.model.byte_ids[
                data[fallback_positions]
            ]
        ends = np.flatnonzero(ids_by_end != _NONE)
        return arrays.list_array(ids_by_end[ends], np.diff(ends.searchsorted(offsets)))
