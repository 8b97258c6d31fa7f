"""Score Arrow batches against models that are small enough to broadcast.

A native Spark term lookup requires a join, followed by a shuffle to aggregate by text. Doing the
lookup inside the task makes scoring a simple projection.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellpulse.functions.text import STOP_WORDS
from cellpulse.models.alphabet import Alphabet

SCORE_SCHEMA = (
    "evidence array<double>, margin double, first_token string, last_token string"
)

# (vocabulary, labels x terms weight matrix). A trailing zero column handles unknown terms.
PackedTopics = tuple[pa.Array, np.ndarray]
# (vocabulary, bigram codes, idf * weight per bigram). A trailing zero handles unknown bigrams.
PackedPairs = tuple[pa.Array, pa.Array, np.ndarray]


def pack_topics(
    weights: pa.Table, labels: list[str], max_bytes: int
) -> PackedTopics | None:
    """Pack the weights for `labels`, excluding stop words. Return None if over `max_bytes`."""
    weights = weights.filter(
        pc.field("label").isin(labels) & ~pc.field("term").isin(STOP_WORDS)
    )
    vocab = pc.unique(weights["term"])
    if 8 * len(labels) * len(vocab) > max_bytes:
        return None
    matrix = np.zeros((len(labels), len(vocab) + 1))
    indices = _lookup_indices(weights["label"], pa.array(labels)), _lookup_indices(
        weights["term"], vocab
    )
    np.add.at(matrix, indices, weights["weight"].to_numpy())
    return vocab, matrix


def pack_vectors(vectors: pa.Table, num_labels: int) -> PackedTopics:
    """Pack a table with one row per `term` and an array of per-label `weights`."""
    matrix = np.zeros((num_labels, len(vectors) + 1))
    offset = 0
    for chunk in vectors["weights"].chunks:
        matrix[:, offset : offset + len(chunk)] = (
            chunk.flatten().to_numpy().reshape(-1, num_labels).T
        )
        offset += len(chunk)
    return vectors["term"].combine_chunks(), matrix


def pack_pairs(idf: pa.Table, weights: pa.Table) -> PackedPairs:
    """Pack idf * weight for the bigrams present in both tables."""
    joined = idf.join(weights, "term", join_type="inner")
    joined = joined.filter(pc.equal(pc.count_substring(joined["term"], " "), 1))
    words = pc.list_flatten(pc.split_pattern(joined["term"], " "))
    vocab = pc.unique(words)
    word_ids = _lookup_indices(words, vocab)
    codes, bigram_ids = np.unique(
        word_ids[::2] * (len(vocab) + 1) + word_ids[1::2], return_inverse=True
    )
    effects = joined["idf"].to_numpy() * joined["weight"].to_numpy()
    return vocab, pa.array(codes), _sum_by_group(bigram_ids, effects, len(codes) + 1)


def split_tokens(
    texts: pa.Array, alphabet: Alphabet
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize `texts`, returning all tokens in order and the index of each token's source text."""
    token_lists = pc.split_pattern(alphabet.spaced_tokens(texts), " ")
    is_non_empty = pc.not_equal(token_lists.flatten(), "")
    token_text_ids = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    return (
        token_lists.flatten().filter(is_non_empty).dictionary_encode(),
        token_text_ids,
    )


def score(
    batch: pa.ListArray,
    alphabet: Alphabet,
    topics: PackedTopics | None,
    bigrams: PackedPairs | None,
) -> pa.Array:
    """Return a `SCORE_SCHEMA` struct per row, scoring its texts as if concatenated with spaces.

    Adjacent summaries of a cell share most of their texts, so each distinct text is scored once.
    Each row then sums the scores of its texts and of the bigrams that cross text boundaries.
    """
    texts = batch.flatten().fill_null("").dictionary_encode()
    tokens, token_text_ids = split_tokens(texts.dictionary, alphabet)
    token_ids = tokens.indices.to_numpy()
    token_counts = np.bincount(token_text_ids, minlength=len(texts.dictionary))

    text_ids, row_ids = (
        texts.indices.to_numpy(),
        pc.list_parent_indices(batch).to_numpy(),
    )
    has_tokens = token_counts[text_ids] > 0
    text_ids, row_ids = text_ids[has_tokens].astype(np.intp), row_ids[has_tokens]
    last_pos = np.cumsum(token_counts)[text_ids] - 1
    first_pos = last_pos - token_counts[text_ids] + 1

    def sum_by_row(source_text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            row_ids,
            _sum_by_group(source_text_ids, values, len(token_counts))[text_ids],
            len(batch),
        )

    evidence = np.zeros((len(batch), 0))
    if topics:
        vocab, matrix = topics
        word_ids = _lookup_indices(tokens.dictionary, vocab)[token_ids]
        evidence = np.stack(
            [sum_by_row(token_text_ids, weights[word_ids]) for weights in matrix],
            axis=1,
        )

    margin = np.zeros(len(batch))
    if bigrams:
        word_ids = _lookup_indices(tokens.dictionary, bigrams[0])[token_ids]
        inner_weights = _lookup_bigram_weights(bigrams, word_ids[:-1], word_ids[1:]) * (
            token_text_ids[:-1] == token_text_ids[1:]
        )
        boundary_weights = _lookup_bigram_weights(
            bigrams, word_ids[last_pos[:-1]], word_ids[first_pos[1:]]
        ) * (row_ids[:-1] == row_ids[1:])
        margin = sum_by_row(token_text_ids[1:], inner_weights) + _sum_by_group(
            row_ids[1:], boundary_weights, len(batch)
        )

    row_bounds = np.searchsorted(row_ids, np.arange(len(batch) + 1))
    is_empty = row_bounds[:-1] == row_bounds[1:]
    offsets = pa.array(np.arange(len(batch) + 1) * evidence.shape[1], pa.int32())
    fields = {
        "evidence": pa.ListArray.from_arrays(offsets, evidence.ravel()),
        "margin": pa.array(margin),
        "first_token": tokens.take(first_pos).take(
            pa.array(row_bounds[:-1], mask=is_empty)
        ),
        "last_token": tokens.take(last_pos).take(
            pa.array(row_bounds[1:] - 1, mask=is_empty)
        ),
    }
    for name in ("first_token", "last_token"):
        fields[name] = fields[name].dictionary_decode()
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in `value_set`, or `len(value_set)` if it is missing."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.intp)
    )


def _lookup_bigram_weights(
    bigrams: PackedPairs, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    vocab, codes, effects = bigrams
    return effects[
        _lookup_indices(pa.array(left_ids * (len(vocab) + 1) + right_ids), codes)
    ]


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(float, copy=False)
