"""Detect near-duplicate vectors with iterative quantisation (ITQ) and multi-index hashing.

Learned rotations turn each vector into a balanced binary code (Gong and Lazebnik, 2011). The code
is split into substrings, each the key of one hash table (Norouzi, Punjani and Fleet, 2012). Vectors
that share a key and lie within a Hamming radius are then compared by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from cellpulse.llm import arrays
from cellpulse.llm.buckets import assign_tiles, map_tiles, tile_pairs
from cellpulse.llm.frames import (
    components,
    fingerprint,
    is_finite,
    share,
    with_kept_flag,
)
from cellpulse.sources.scratch import ScratchScope, materialize

_ITERATIONS = 20
# Centring balances the bits but widens angles, without limit as the centre nears the unit sphere.
_MAX_CENTRE = 0.4
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Quantiser:
    """Centres and rotates vectors to produce one `key_bits`-bit key per hash table."""

    centre: np.ndarray
    axes: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: pa.Array, threshold: float, key_bits: int, miss_rate: float
    ) -> Self:
        """Fit enough hash tables for a false-negative rate of about `miss_rate` at `threshold`."""
        dimensions = int(np.bincount(arrays.flatten_lists(sample)[1]).argmax())
        points = _normalize_vectors(sample, dimensions)
        mean = points.mean(axis=0)
        centre = mean / max(1, np.linalg.norm(mean) / _MAX_CENTRE)

        half_chord = math.sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
        flip_rate = max(1e-3, 2 * math.asin(half_chord) / math.pi)
        num_tables = math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - flip_rate) ** key_bits))
        )
        num_bits = num_tables * key_bits
        rng = np.random.default_rng(0)
        rotations = [
            learn_rotation(points - centre, rng) for _ in range(0, num_bits, dimensions)
        ]
        radius = math.ceil(num_bits * flip_rate + 6 * math.sqrt(num_bits * flip_rate))
        return cls(centre, np.hstack(rotations)[:, :num_bits], key_bits, radius)

    def keys(self, vectors: pa.Array) -> np.ndarray:
        """Encode each vector as a row of integer keys, one per hash table."""
        bits = (
            _normalize_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.axes > 0
        return bits.reshape(len(bits), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred `points` with the vertices of a hypercube.

    Starts from a random rotation, then alternates between assigning each point to its nearest
    vertex and solving the orthogonal Procrustes problem for those vertices.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vh
    return rotation


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    miss_rate: float = 1e-4,
    sample_rows: int = 4096,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, `n_links`, `component_id`, `kept`.

    Vectors with the same dimension, and the same `group_column` value if given, match if the index
    finds the pair and their double-precision cosine similarity is at least `threshold`. `n_links`
    counts a row's direct matches. `component_id` is the minimum id in its connected component, and
    `kept` is true only for that id.

    Rotations are learned from at most `sample_rows` distinct vectors, and every row is indexed.
    Key length grows with the logarithm of the row count, and hash tables are added to maintain
    `miss_rate`, which assumes at least a few dozen dimensions. Buckets are compared in blocks of
    `block_rows`.

    A row has no matches if its id or group is null, or its vector is null, empty, all zeros or
    contains a null or non-finite element. Duplicate rows match like any other identical vectors,
    and rows with the same id share a component. Other columns are ignored, and empty input returns
    an empty result.
    """
    if not 0.8 <= threshold <= 1:
        raise ValueError(
            "binary codes tell pairs apart only for a threshold from 0.8 to 1"
        )
    df = vectors.select(
        vectors[id_column].cast("long").alias("id"),
        vectors[vector_column].alias("vector"),
        (vectors[group_column] if group_column else lit(0)).alias("group"),
    )
    is_valid = df.id.isNotNull() & df.group.isNotNull() & is_finite(df.vector)
    is_valid &= exists("vector", lambda x: x != 0)
    df = df.withColumn("digest", when(is_valid, fingerprint("group", "vector")))

    with ScratchScope(vectors.sparkSession) as scope:
        distinct_vectors = (
            df.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("id").alias("least"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
                first(fingerprint("group", size("vector"))).alias("space"),
            )
        )
        distinct_vectors = distinct_vectors.withColumn(
            "id", monotonically_increasing_id()
        )
        distinct_vectors = materialize(distinct_vectors, "vectors")
        clusters = distinct_vectors.selectExpr(
            "digest", "copies - 1 AS n_links", "least AS component"
        )
        if (num_distinct := distinct_vectors.count()) > 1:
            sample = (
                distinct_vectors.orderBy("digest")
                .limit(sample_rows)
                .toArrow()["vector"]
            )
            quantiser = Quantiser.fit(
                sample, threshold, max(16, num_distinct.bit_length()), miss_rate
            )
            matches = materialize(
                _search(distinct_vectors, quantiser, threshold, block_rows),
                "neighbours",
            )
            clusters = materialize(
                _build_duplicate_clusters(distinct_vectors, matches), "classes"
            )

        result = df.select("id", "digest").join(clusters, "digest", "left")
        result = result.select(
            "id",
            zeroifnull("n_links").alias("n_links"),
            coalesce("component", "id").alias("component_id"),
        )
        result = scope.keep(result, "near-duplicate-vectors")
    return with_kept_flag(result).withColumnRenamed("id", id_column)


def _search(
    distinct_vectors: DataFrame, quantiser: Quantiser, threshold: float, block_rows: int
) -> DataFrame:
    """Return partial match counts (id, links) and enough edges (a, b) to preserve connectivity."""
    get_quantiser = share(distinct_vectors.sparkSession, quantiser)
    radius = quantiser.radius

    @arrow_udf("array<long>")
    def compute_hash_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in map(get_quantiser().keys, batches):
            yield arrays.list_array(keys.ravel(), [keys.shape[1]] * len(keys))

    encoded = materialize(
        distinct_vectors.drop("digest").withColumn("keys", compute_hash_keys("vector")),
        "codes",
    )
    index_entries = encoded.select(
        "id", "space", posexplode("keys").alias("table", "key")
    ).select(
        "id",
        "table",
        xxhash64("space", "table", "key").alias("bucket"),
        col("id").alias("label"),
        lit(1).alias("weight"),
    )
    return map_tiles(
        assign_tiles(index_entries, block_rows).join(encoded, "id"),
        lambda tiles: _rerank(tiles, radius, threshold),
        "id long, links long, a long, b long",
    )


def _rerank(tiles: pa.Table, radius: int, threshold: float) -> Iterator[pa.RecordBatch]:
    table_ids, min_ids, copy_counts = (
        tiles[name].to_numpy() for name in ("table", "least", "copies")
    )
    keys = arrays.flatten_lists(tiles["keys"])[0].reshape(len(table_ids), -1)
    space_ids = tiles["space"].combine_chunks().dictionary_encode().indices.to_numpy()
    values, lengths = _scaled_values(tiles["vector"])
    match_counts = np.zeros(len(table_ids), np.int64)

    for left, right in tile_pairs(tiles):
        left, right = _filter_first_collisions(left, right, keys, table_ids)
        is_candidate = (space_ids[left] == space_ids[right]) & (
            np.bitwise_count(keys[left] ^ keys[right]).sum(axis=1) <= radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = _cosine_similarities(values, lengths, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        in_forest = arrays.spanning_forest(min_ids[left], min_ids[right])
        yield _build_result_batch(
            a=min_ids[left[in_forest]], b=min_ids[right[in_forest]]
        )
    yield _build_result_batch(
        id=tiles["id"].to_numpy()[match_counts > 0],
        links=match_counts[match_counts > 0],
    )


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        {name: columns.get(name, null_column) for name in ("id", "links", "a", "b")}
    )


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray, table_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs by keeping each only in the first hash table where its keys collide."""
    for table_id, table_keys in enumerate(keys.T):
        is_new = (table_keys[left] != table_keys[right]) | (table_ids[left] <= table_id)
        left, right = left[is_new], right[is_new]
    is_collision = (table_ids[left] == table_ids[right]) & (
        keys[left, table_ids[left]] == keys[right, table_ids[left]]
    )
    return left[is_collision], right[is_collision]


def _cosine_similarities(
    values: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.zeros(len(left))
    for length in np.unique(lengths):
        matrix = values[np.repeat(lengths == length, lengths)].reshape(-1, length)
        row_indices = np.cumsum(lengths == length) - 1
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        pairs = np.flatnonzero(lengths[left] == length)
        for chunk in arrays.chunks(lengths[left[pairs]], _VALUES_PER_BATCH):
            left_rows = row_indices[left[pairs[chunk]]]
            right_rows = row_indices[right[pairs[chunk]]]
            dot_products = np.einsum("ij,ij->i", matrix[left_rows], matrix[right_rows])
            similarities[pairs[chunk]] = dot_products / np.sqrt(
                squared_norms[left_rows] * squared_norms[right_rows]
            )
    return similarities


def _build_duplicate_clusters(
    distinct_vectors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return (digest, n_links, component) for each distinct vector."""
    match_counts = (
        matches.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    labels = components(matches.filter(col("a").isNotNull()).select("a", "b"))
    joined = distinct_vectors.join(match_counts, "id", "left").join(
        labels.toDF("least", "root"), "least", "left"
    )
    return joined.select(
        "digest",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("root", "least").alias("component"),
    )


def _scaled_values(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `flatten_lists` output as float64, scaled by powers of two so squares stay finite."""
    values, lengths = arrays.flatten_lists(vectors)
    values = values.astype(np.float64)
    max_abs = np.maximum.reduceat(
        np.abs(values), arrays.lengths_to_offsets(lengths)[:-1]
    )
    return np.ldexp(values, -np.repeat(np.frexp(max_abs)[1], lengths)), lengths


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise `vectors` after zero-padding or wrapping them around to fit `dimensions`."""
    values, lengths = _scaled_values(vectors)
    flat_indices = (
        arrays.lengths_to_parent_indices(lengths) * dimensions
        + arrays.ranges(0, lengths) % dimensions
    )
    matrix = np.bincount(flat_indices, values, len(lengths) * dimensions).reshape(
        -1, dimensions
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
