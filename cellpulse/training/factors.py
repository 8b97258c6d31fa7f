"""Principal components of word co-occurrence, computed by block power iteration on Spark.

The co-occurrence matrix is never materialized. With X as the document-term matrix, each pass over
the documents multiplies a block of vectors by X'X. Words are hashed into `BUCKETS` rows, so every
word is included and the block size is bounded regardless of vocabulary size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode, lit, pmod, size, xxhash64

BUCKETS = 1 << 18

_ROWS_PER_STRIPE = 1 << 12
_ACCUMULATION_CHUNK_SIZE = 1 << 11
_ROTATION_STEPS = 30
# Multiple of the mean frequency added to each word's scale, to dampen chance co-occurrences.
_DAMPING = 5


def term_bucket(term: Column | str) -> Column:
    """Return the hash bucket for a term."""
    return pmod(xxhash64(term), lit(BUCKETS)).cast("int")


class WordFactors:
    """Up to `n_factors` latent factors of materialized `documents`, each a set of word `buckets`.

    The principal components of observed minus expected co-occurrence are varimax-rotated to give
    sparse loadings (Rohe and Zeng, "Vintage Factor Analysis with Varimax", 2023).
    """

    def __init__(self, documents: DataFrame, n_factors: int, passes: int):
        self._documents = documents.select("buckets")
        exploded = documents.select(
            explode("buckets").alias("bucket"), size("buckets").alias("n")
        )
        stats = (
            exploded.groupBy("bucket").agg(count("*"), F.sum(1 / exploded.n)).toArrow()
        )
        self._buckets, doc_freq, diagonal = (
            c.to_numpy() for c in stats.sort_by("bucket").columns
        )
        totals = (doc_freq - diagonal + np.finfo(float).eps)[:, None]
        scale = np.sqrt(totals + _DAMPING * totals.mean())

        iterate = np.random.default_rng(0).standard_normal(
            (len(diagonal), n_factors)
        ) * np.sqrt(totals)
        for _ in range(passes):
            basis = np.linalg.qr(iterate).Q
            block = basis / scale
            expected = (
                diagonal[:, None] * block + totals @ (totals.T @ block) / totals.sum()
            )
            iterate = (self._multiply(block) - expected) / scale
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ iterate)
            # Anticorrelated words give negative eigenvalues; shift so that those components decay.
            iterate -= min(0, eigenvalues[0]) / 2 * basis
        components = iterate @ eigenvectors
        components *= np.sqrt(eigenvalues.clip(0)) / np.linalg.norm(
            components, axis=0
        ).clip(1e-300)
        self._loadings = _varimax(components) / scale

    def closest(self, buckets: Column | str) -> Column:
        """Return the zero-based index of the highest-scoring factor for each document."""
        broadcast = self._broadcast(self._loadings)

        @arrow_udf("long")
        def assign_factor(documents: pa.Array) -> pa.Array:
            known_buckets, loadings = broadcast.value
            doc_idx, row_idx = _occurrence_indices(documents, known_buckets)
            scores = np.zeros((len(documents), loadings.shape[1]))
            _accumulate_rows(scores, doc_idx, loadings, row_idx)
            return pa.array(np.argmax(scores, axis=1))

        return assign_factor(buckets)

    def _broadcast(self, block: np.ndarray):
        vectors = np.ascontiguousarray(block, np.float32)
        return self._documents.sparkSession.sparkContext.broadcast(
            (self._buckets, vectors)
        )

    def _multiply(self, block: np.ndarray) -> np.ndarray:
        """Compute X'X @ `block`, where each document is a unit-norm row of X."""
        broadcast = self._broadcast(block)
        schema = "first long, stripe binary"

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            known_buckets, vectors = broadcast.value
            product = np.zeros_like(vectors)
            for (documents,) in (batch.columns for batch in batches):
                doc_idx, row_idx = _occurrence_indices(documents, known_buckets)
                means = np.zeros((len(documents), vectors.shape[1]))
                _accumulate_rows(means, doc_idx, vectors, row_idx)
                means /= np.bincount(doc_idx)[:, None]
                row_idx, doc_idx = np.divmod(
                    np.sort(row_idx * len(means) + doc_idx), len(means)
                )
                _accumulate_rows(product, row_idx, means, doc_idx)
            for offset in range(0, len(known_buckets), _ROWS_PER_STRIPE):
                stripe = product[offset : offset + _ROWS_PER_STRIPE].tobytes()
                yield pa.record_batch({"first": [offset], "stripe": [stripe]})

        def sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for partial in (row for batch in batches for row in batch.to_pylist()):
                values = np.frombuffer(partial["stripe"], np.float32)
                totals[partial["first"]] = totals.get(
                    partial["first"], 0
                ) + values.astype(float)
            for offset, total in totals.items():
                yield pa.record_batch({"first": [offset], "stripe": [total.tobytes()]})

        partials = self._documents.mapInArrow(multiply_partition, schema)
        stripes = (
            partials.repartition("first")
            .mapInArrow(sum_stripes, schema)
            .toArrow()
            .sort_by("first")
        )
        broadcast.destroy()
        return np.frombuffer(b"".join(stripes["stripe"].to_pylist())).reshape(
            block.shape
        )


def _occurrence_indices(
    documents: pa.Array, known_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and the index into `known_buckets` for each word occurrence."""
    bucket_to_row = np.zeros(BUCKETS, np.intp)
    bucket_to_row[known_buckets] = np.arange(len(known_buckets))
    return (
        pc.list_parent_indices(documents).to_numpy(),
        bucket_to_row[documents.flatten().to_numpy()],
    )


def _accumulate_rows(
    totals: np.ndarray, dst_idx: np.ndarray, rows: np.ndarray, src_idx: np.ndarray
) -> None:
    """Sum `rows[src_idx]` into `totals[dst_idx]` in cache-sized chunks.

    `dst_idx` must be sorted in ascending order.
    """
    for start in range(0, len(dst_idx), _ACCUMULATION_CHUNK_SIZE):
        chunk = slice(start, start + _ACCUMULATION_CHUNK_SIZE)
        group_starts = np.flatnonzero(np.diff(dst_idx[chunk], prepend=-1))
        values = rows.take(src_idx[chunk], axis=0)
        totals[dst_idx[chunk][group_starts]] += np.add.reduceat(
            values, group_starts, dtype=float
        )


def _varimax(loadings: np.ndarray) -> np.ndarray:
    """Rotate the columns so each has a few large positive entries, and sort by descending skew."""
    rotated = loadings
    for _ in range(_ROTATION_STEPS):
        squares = rotated * rotated
        u, _, vt = np.linalg.svd(
            loadings.T @ (rotated * (squares - squares.mean(axis=0)))
        )
        rotated = loadings @ (u @ vt)
    skew = (rotated * rotated * rotated).sum(axis=0)
    return (rotated * np.sign(skew))[:, np.argsort(-np.abs(skew))]
