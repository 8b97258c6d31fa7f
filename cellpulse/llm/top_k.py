"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks. Each task indexes one shard and
runs one query block against it, then the per-shard results are merged. Neither side is broadcast,
so both can scale.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    zip_with,
)

from cellpulse.llm import arrays
from cellpulse.llm.frames import is_finite

# If both vectors' squared norms are below this limit, no partial sum can overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_FIRST_SEGMENT, _SEGMENT_GROWTH = 1024, 8


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense `vectors` for `top_k`: one term per dimension, with weight floor(scale * x).

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm
    large enough to overflow a 64-bit score. Vectors with fewer dimensions are treated as zero-padded.
    """
    scaled_df = vectors.select(
        vectors[id_column].alias("id"),
        transform(vectors[vector_column], lambda x: x.cast("double") * scale).alias(
            "scaled"
        ),
    )
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    return scaled_df.filter(
        is_finite(scaled_df.scaled) & (squared_norm < _MAX_SQUARED_NORM)
    ).select(
        "id",
        transform("scaled", lambda _, dimension: dimension).alias("terms"),
        transform("scaled", lambda x: floor(x)).alias("weights"),
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the `k` highest-scoring rows of `corpus` for each query, as (query_id, rank, id, score).

    Both inputs are sparse vectors: an integer `id` and parallel integer arrays `terms` and
    `weights`. Weights may be negative. The score is the inner product, with ties broken by smaller
    id. If there are fewer than `k` rows, all are returned. `exclude_self` skips the row with the
    query's own id. Each task holds about `shard_rows` corpus vectors and `block_rows` queries.

    Rows with a null anywhere in those columns, or with arrays of unequal length, are dropped. An
    empty vector scores 0. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    n_rows = corpus.count()
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1, math.ceil(n_rows / shard_rows), min(parallelism, n_rows // _FIRST_SEGMENT)
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, exclude_self)

    shards = _partition_and_replicate(
        corpus, ("shard", n_shards), ("block", n_blocks)
    ).groupBy("shard", "block")
    blocks = _partition_and_replicate(
        queries, ("block", n_blocks), ("shard", n_shards)
    ).groupBy("shard", "block")
    hits = shards.cogroup(blocks).applyInArrow(
        search, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("id").cast("long"),
        *(col(c).cast("array<long>") for c in ("terms", "weights")),
    )
    pair_validity = zip_with(
        "terms", "weights", lambda t, w: t.isNotNull() & w.isNotNull()
    )
    return df.filter(
        col("id").isNotNull() & forall(pair_validity, lambda is_valid: is_valid)
    )


def _partition_and_replicate(
    df: DataFrame, partition_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Deduplicate by id, hash-partition along `partition_axis` and replicate across `replica_axis`."""
    df = df.groupBy("id").agg(F.min(struct("terms", "weights")).alias("vector"))
    return df.select(
        "id",
        "vector.*",
        pmod(F.hash("id"), lit(partition_axis[1])).alias(partition_axis[0]),
        explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(replica_axis[0]),
    )


class Segment:
    """An inverted index over a set of rows, with the min and max weight of each posting list."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        terms, lengths = arrays.flatten_lists(rows["terms"])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        docs = arrays.lengths_to_parent_indices(lengths)[order]
        postings = np.flatnonzero(arrays.changes(terms, docs))
        self._docs = docs[postings]
        self._weights = np.add.reduceat(
            arrays.flatten_lists(rows["weights"])[0][order], postings
        )
        self._terms, starts = np.unique(terms[postings], return_index=True)
        self._starts = np.append(starts, len(postings))
        self._least = np.minimum.reduceat(self._weights, starts)
        self._greatest = np.maximum.reduceat(self._weights, starts)

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, needed: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the rows that score at least `needed` for a query."""
        term_idx = np.searchsorted(self._terms, terms)
        is_indexed = term_idx < np.searchsorted(self._terms, terms, "right")
        term_idx = term_idx[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            weights * self._least[term_idx], weights * self._greatest[term_idx]
        ).clip(0)
        order = np.argsort(upper_bounds)
        query = list(zip(term_idx[order].tolist(), weights[order].tolist()))

        # The first i terms add at most prefix_bounds[i]; they are non-essential if that is below `needed`.
        prefix_bounds = list(accumulate(upper_bounds[order].tolist(), initial=0))
        n_non_essential = max(0, bisect_left(prefix_bounds, needed) - 1)
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in query[n_non_essential:]:
            docs, doc_weights = self._postings(term)
            np.add.at(scores, docs, weight * doc_weights)

        candidates = np.flatnonzero(scores >= needed - prefix_bounds[n_non_essential])
        scores = scores[candidates]
        for i in reversed(range(n_non_essential)):
            if not len(candidates):
                break
            term, weight = query[i]
            docs, doc_weights = self._postings(term)
            positions = np.minimum(docs.searchsorted(candidates), len(docs) - 1)
            scores += weight * doc_weights[positions] * (docs[positions] == candidates)
            is_competitive = scores >= needed - prefix_bounds[i]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term], self._starts[term + 1])
        return self._docs[span], self._weights[span]


def _segments(shard: pa.Table) -> Iterator[Segment]:
    """Yield segments of increasing size in id order, so most rows are searched with a high threshold."""
    shard, size = shard.sort_by("id"), _FIRST_SEGMENT
    while shard.num_rows:
        yield Segment(shard[:size])
        shard, size = shard[size:], size * _SEGMENT_GROWTH


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    segments = list(_segments(shard))
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        block["id"].to_numpy(), block["terms"], block["weights"]
    ):
        query = terms.values.to_numpy(), weights.values.to_numpy()
        ids = scores = np.zeros(0, np.int64)
        for segment in segments:
            # Later segments have larger ids, which lose ties, so they must beat the k-th score.
            min_score = int(scores[-1]) + 1 if len(ids) == k else -math.inf
            candidate_ids, candidate_scores = segment.reaching(*query, min_score)
            ids = np.append(ids, candidate_ids)
            scores = np.append(scores, candidate_scores)
            top_idx = np.argsort(-scores, kind="stable")[: k + 1]
            if exclude_self:
                top_idx = top_idx[ids[top_idx] != query_id]
            ids = ids[top_idx[:k]]
            scores = scores[top_idx[:k]]
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"])
