"""A text classifier using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of words and character n-grams, so a misspelling not seen in
training still shares most of its embeddings with the correctly spelled word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellpulse.llm import arrays

NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_TEXT_BYTES_PER_BATCH = 1 << 20
# Pad every bag with this many neutral subwords so that a single word cannot dominate a short text.
_PADDING = 200
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class _WordIndex(NamedTuple):
    """The distinct words in a batch of texts, with the word and text index of each occurrence."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        starts, lengths = arrays.word_spans(in_word, offsets)
        words = arrays.binary_array(
            data[in_word], arrays.lengths_to_offsets(lengths)
        ).dictionary_encode()
        text_idx = arrays.lengths_to_parent_indices(
            np.diff(starts.searchsorted(offsets))
        )
        return cls(words.dictionary, words.indices.to_numpy().astype(np.intp), text_idx)

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (distinct word index, hash bucket) arrays for whole words, then each n-gram size."""
        delimited = pc.binary_join_element_wise(
            "<", self.distinct.cast(pa.string()), ">", ""
        )
        utf32_bytes = (
            arrays.flatten_bytes(delimited)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, "<u4")
        lengths = pc.utf8_length(delimited).to_numpy()
        word_idx = arrays.lengths_to_parent_indices(lengths)
        positions = arrays.ranges(0, lengths)

        word_hashes = np.zeros(len(lengths), np.uint64)
        np.add.at(
            word_hashes,
            word_idx,
            arrays.mix64(positions.view(np.uint64) << 32 | code_points),
        )
        yield np.arange(len(lengths)), _hash_to_bucket(word_hashes)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        remaining = lengths[word_idx] - positions
        for size in range(1, NGRAM_SIZES.stop):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * arrays.GOLDEN_GAMMA
            if size in NGRAM_SIZES:
                ngram_starts = np.flatnonzero(remaining >= size)
                yield word_idx[ngram_starts], _hash_to_bucket(hashes[ngram_starts])


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


class _SubwordMatrix(NamedTuple):
    """A sparse (COO) matrix of the relative frequency of each in-vocabulary subword per text."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_index: np.ndarray) -> Self:
        words = _WordIndex.of(texts)
        word_idx, buckets = map(np.concatenate, zip(*words.subwords()))
        bag_sizes = (
            np.bincount(words.text, np.bincount(word_idx)[words.word], len(texts))
            + _PADDING
        )

        vocab_idx = bucket_index[buckets]
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        in_vocab = in_vocab[np.argsort(word_idx[in_vocab])]
        counts = np.bincount(word_idx[in_vocab], minlength=len(words.distinct))
        entries = arrays.ranges(
            arrays.lengths_to_offsets(counts)[words.word], counts[words.word]
        )
        coords = (
            np.repeat(words.text, counts[words.word]) << 32
            | vocab_idx[in_vocab][entries]
        )
        coords, frequencies = np.unique(coords, return_counts=True)
        return cls(
            coords >> 32, coords & 0xFFFFFFFF, frequencies / bag_sizes[coords >> 32]
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a `SubwordClassifier`.

    Up to `vocabulary` subwords get an embedding, ranked by G-test statistic. Each needs a statistic
    of at least `min_evidence` and an absolute log ratio of class rates of at least `min_contrast`.
    All others contribute zero to the average. Each step drops a `dropout` fraction of the subwords
    to simulate misspellings, so the model learns to predict from the remaining ones.
    """

    dimensions: int = 16
    vocabulary: int = 20_000
    min_evidence: float = 20.0
    min_contrast: float = 1.5
    steps: int = 150
    learning_rate: float = 0.05
    weight_decay: float = 1e-5
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with `embeddings` for the subwords in `buckets` and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Jointly train the embeddings and softmax layer on `texts` and their boolean `labels`.

        If either class is missing, the model predicts the smoothed positive rate for every text.
        """
        buckets, contrast = _select_discriminative_buckets(texts, labels, settings)
        if not len(buckets):
            zero_params = np.zeros((0, settings.dimensions)), np.zeros(
                (settings.dimensions, 2)
            )
            return cls(
                buckets, *zero_params, np.log(np.bincount(labels, minlength=2) + 1.0)
            )
        bucket_index = _build_bucket_index(buckets)
        matrices = []
        for chunk in arrays.text_chunks(texts, _TEXT_BYTES_PER_BATCH):
            features = _SubwordMatrix.of(texts[chunk], bucket_index)
            matrices.append(features._replace(text=features.text + chunk.start))
        features = _SubwordMatrix(*map(np.concatenate, zip(*matrices)))
        return cls(buckets, *_fit_with_adam(features, labels, contrast, settings))

    def probabilities(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the positive-class probability of each text in `batches`, one chunk at a time."""
        bucket_index = _build_bucket_index(self.buckets)
        for texts in batches:
            for chunk in arrays.text_chunks(texts, _TEXT_BYTES_PER_BATCH):
                features = _SubwordMatrix.of(texts[chunk], bucket_index)
                n_texts = chunk.stop - chunk.start
                yield _softmax(
                    features, n_texts, self.embeddings, self.weights, self.bias
                )[:, 1]


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _select_discriminative_buckets(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed and the absolute log ratio of each one's class rates."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for chunk in arrays.text_chunks(texts, _TEXT_BYTES_PER_BATCH):
        words = _WordIndex.of(texts[chunk])
        occurrences = np.sort(words.text << 32 | words.word)
        text_idx, word_idx = np.divmod(
            occurrences[arrays.changes(occurrences)], 1 << 32
        )
        parent_idx, subword_buckets = map(np.concatenate, zip(*words.subwords()))
        for label in (False, True):
            doc_freq = np.bincount(
                word_idx[labels[chunk][text_idx] == label],
                minlength=len(words.distinct),
            )
            np.add.at(
                counts[int(label)],
                subword_buckets,
                doc_freq.astype(np.float32)[parent_idx],
            )

    totals = counts.sum(axis=1, keepdims=True, dtype=float)
    buckets = np.flatnonzero((counts.sum(axis=0) > 1) & totals.all())
    observed = counts[:, buckets]
    expected = observed.sum(axis=0) * totals / max(1, totals.sum())
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    log_lift = np.log((observed + totals / max(1, totals.sum())) / expected)
    contrast = np.abs(log_lift[1] - log_lift[0])
    eligible = np.flatnonzero(
        (g_statistic >= settings.min_evidence) & (contrast >= settings.min_contrast)
    )
    selected = eligible[
        np.argsort(-g_statistic[eligible], kind="stable")[: settings.vocabulary]
    ]
    return buckets[selected], contrast[selected]


def _softmax(
    features: _SubwordMatrix,
    n_texts: int,
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> np.ndarray:
    # The layer is linear, so it can be applied to the embeddings before they are averaged.
    subword_logits = (embeddings @ weights).T
    logits = [
        np.bincount(features.text, features.share * row[features.subword], n_texts)
        for row in subword_logits
    ]
    logits = np.column_stack(logits) + bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_with_adam(
    features: _SubwordMatrix,
    labels: np.ndarray,
    contrast: np.ndarray,
    settings: TrainingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize the cross-entropy with Adam and return the embeddings, weights and bias.

    A discriminative subword is a tiny fraction of a text, so its embedding needs a large norm. Each
    is therefore scaled by its `contrast`, so weight decay penalizes uninformative subwords most.
    """
    rng = np.random.default_rng(settings.seed)
    targets = np.eye(2)[labels.astype(int)]
    scale = _PADDING * contrast[:, None] / 10
    params = [
        np.zeros((len(contrast), settings.dimensions)),
        rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2)),
        np.zeros(2),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    vectors, weights, bias = params
    for step in range(1, settings.steps + 1):
        masked_freq = features.share * (
            rng.random(len(features.share)) >= settings.dropout
        )
        predicted = _softmax(
            features._replace(share=masked_freq),
            len(labels),
            scale * vectors,
            weights,
            bias,
        )
        errors = (predicted - targets) / len(labels)
        subword_grads = [
            np.bincount(features.subword, masked_freq * e[features.text], len(scale))
            for e in errors.T
        ]
        subword_grads = scale * np.column_stack(subword_grads)
        gradients = [
            subword_grads @ weights.T + settings.weight_decay * vectors,
            vectors.T @ subword_grads + settings.weight_decay * weights,
            errors.sum(axis=0),
        ]
        step_size = settings.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return scale * vectors, weights, bias
