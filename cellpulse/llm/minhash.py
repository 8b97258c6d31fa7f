"""Near-duplicate detection using MinHash signatures, LSH banding and exact verification.

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs when
they share an LSH band. Only connected components are needed, so pairs are checked in two passes:

1. Small blocks of each bucket yield a spanning forest of their most likely edges. This connects a
   cluster of near-duplicates of any size with a linear number of comparisons.
2. Every candidate pair that still spans two components is checked, so no connection is missed.

In both passes, an exact bound from parity bitmaps prunes most pairs before any text is shuffled,
and an edge is accepted only after it is verified against the full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from cellpulse.llm import arrays, shingles
from cellpulse.llm.buckets import assign_tiles, map_tiles, tile_pairs
from cellpulse.llm.frames import broadcast_if_small, components, uniform, with_kept_flag
from cellpulse.sources.scratch import ScratchScope, materialize

_TEXT_BYTES_PER_BATCH = 1 << 18
# Per-row overhead, in shingles, which bounds the size of blocks of very short texts.
_ROW_OVERHEAD = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity, LSH and block size settings for near-duplicate detection.

    LSH misses a pair of similarity s with probability at most about (1 - s**rows)**bands. By
    default that is two in a million at the threshold, and five in a billion at 0.8. `block_docs`
    and `block_shingles` set the first- and second-pass block sizes and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows: int = 5
    block_docs: int = 96
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
        if not 0 < self.bands * self.rows <= shingles.MAX_SKETCH_WIDTH:
            raise ValueError(
                f"bands * rows must be from 1 to {shingles.MAX_SKETCH_WIDTH}"
            )


def near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for each row of `docs`.

    Two documents match if the Jaccard similarity of their `shingles.shingle_set`s meets the
    threshold. `component_id` is the minimum id in the connected component, and only that document
    is `kept`.

    Texts are never truncated. A row with a null id, or with null or blank text, matches nothing
    and is kept. Rows with the same id are treated as one document with the matches of all its
    texts, and each row is returned. Other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(
        docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")
    )
    with ScratchScope(docs.sparkSession) as scope:
        signatures = materialize(_compute_signatures(texts, settings), "sketches")
        unique_docs = signatures.filter(col("digest").isNotNull()).groupBy("digest")
        unique_docs = unique_docs.agg(
            F.min("id").alias("id"), first("bands").alias("bands")
        )
        unique_docs = materialize(unique_docs, "distinct-sets")

        labels = _cluster_verified_pairs(_shared_buckets(unique_docs), texts, settings)
        clusters = unique_docs.join(labels, "id", "left")
        clusters = clusters.select(
            "digest", coalesce("component", "id").alias("component")
        )
        rows = signatures.join(materialize(clusters, "classes"), "digest", "left")
        rows = rows.select(
            "id", "n_shingles", coalesce("component", "id").alias("component_id")
        )
        rows = scope.keep(rows, "near-duplicates")
    return with_kept_flag(rows).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` whose id `near_duplicates` keeps, preserving all columns.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """
    clusters = near_duplicates(
        docs, settings, id_column=id_column, text_column=text_column
    )

    def join_on_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(id_column))
        return df.join(ids, df[id_column] == ids[id_column], how)

    retained_docs = join_on_id(docs, clusters.filter(~col("kept")), "anti")
    counts = (
        clusters.filter(col("kept") & isnotnull(id_column)).groupBy(id_column).count()
    )
    duplicate_ids = materialize(counts.filter(col("count") > 1), "repeated-ids")
    if duplicate_ids.isEmpty():
        return retained_docs
    deduped = join_on_id(retained_docs, duplicate_ids, "semi").dropDuplicates(
        [id_column, text_column]
    )
    return join_on_id(retained_docs, duplicate_ids, "anti").union(deduped)


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each row's shingle count, LSH band keys and shingle set digest.

    The digest is null for rows with a null id or no shingles, since they cannot match.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = settings.bands * settings.rows
        for batch in batches:
            for chunk in arrays.text_chunks(
                batch["text"], _TEXT_BYTES_PER_BATCH, overhead=width
            ):
                sets = shingles.hash_shingle_sets(
                    batch["text"][chunk], settings.shingle_words
                )
                keys = shingles.band_keys(
                    shingles.sketches(sets, width), settings.bands
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "n_shingles": [len(hashes) for hashes in sets],
                        "digest": [
                            hashlib.blake2b(s, digest_size=16).digest() for s in sets
                        ],
                        "bands": arrays.list_array(
                            keys.ravel(), [settings.bands] * len(sets)
                        ),
                    }
                )

    df = texts.mapInArrow(
        hash_batches, "id long, n_shingles long, digest binary, bands array<long>"
    )
    is_matchable = col("id").isNotNull() & (col("n_shingles") > 0)
    return df.withColumn("digest", when(is_matchable, col("digest")))


def _shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return (bucket, id, members, least) rows for LSH buckets with more than one document.

    Near-duplicates share most of their bands, so buckets with identical members are deduplicated.
    """
    entries = unique_docs.select("id", explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min("id").alias("least"),
        bit_xor(xxhash64("id")).alias("roster"),
    )
    buckets = bucket_stats.filter(col("members") > 1).groupBy(
        "members", "least", "roster"
    )
    buckets = materialize(
        buckets.agg(F.min("bucket").alias("bucket")).drop("roster"), "buckets"
    )
    return materialize(entries.join(buckets, "bucket"), "bucket-members")


def _cluster_verified_pairs(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components of the verified pairs among each bucket's `members`."""
    candidate_ids = broadcast_if_small(
        materialize(members.select("id").distinct(), "candidate-ids")
    )
    candidates = texts.join(candidate_ids, "id", "left_semi").distinct()
    candidates = materialize(_with_bitmaps(candidates, settings), "candidates")

    initial_pairs = _generate_candidate_pairs(
        _build_initial_tiles(members, settings), candidates, settings, forest_only=True
    )
    edges = materialize(_confirm(initial_pairs, candidates, settings), "links")
    labels = components(edges)

    labeled_docs = candidates.join(labels, "id", "left").select(
        "id",
        coalesce("component", "id").alias("label"),
        (col("n_shingles") + _ROW_OVERHEAD).alias("weight"),
    )
    tiles = assign_tiles(members.join(labeled_docs, "id"), settings.block_shingles)
    remaining_pairs = _generate_candidate_pairs(
        tiles, candidates, settings, forest_only=False
    )
    new_edges = materialize(_confirm(remaining_pairs, candidates, settings), "links")
    return (
        labels
        if new_edges.isEmpty()
        else components(labels.toDF("a", "b").union(new_edges))
    )


def _with_bitmaps(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def add_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_chunks(batch["text"], _TEXT_BYTES_PER_BATCH):
                sets = shingles.hash_shingle_sets(
                    batch["text"][chunk], settings.shingle_words
                )
                rows = batch[chunk].append_column(
                    "n_shingles", pa.array(map(len, sets))
                )
                yield rows.append_column("bitmap", shingles.parity_bitmaps(sets))

    return texts.mapInArrow(
        add_bitmaps, "id long, text string, n_shingles long, bitmap array<long>"
    )


def _build_initial_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Split each bucket into small tiles that share only the document with the minimum id."""
    n_blocks = ceil(col("members") / settings.block_docs)
    tiles = when(col("id") == col("least"), sequence(lit(0), n_blocks - 1))
    tiles = tiles.otherwise(array(floor(uniform("id") * n_blocks)))
    return members.select(
        "bucket", "id", col("id").alias("label"), explode(tiles).alias("tile")
    ).withColumn("side", lit(0))


def _generate_candidate_pairs(
    tiles: DataFrame,
    candidates: DataFrame,
    settings: MinHashSettings,
    *,
    forest_only: bool,
) -> DataFrame:
    """Return the pairs (a, b) in `tiles` that pass the size and bitmap filters.

    With `forest_only`, return only a spanning forest of the pairs with the highest Jaccard bounds.
    """
    threshold = settings.threshold - 1e-9

    def generate_pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = rows["id"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        bitmaps = shingles.Bitmaps(rows["bitmap"])
        for a, b in tile_pairs(rows):
            size_mask = np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(
                sizes[a], sizes[b]
            )
            a, b = a[size_mask], b[size_mask]
            total_size = sizes[a] + sizes[b]
            min_difference = bitmaps.least_difference(a, b)
            upper_bound = (total_size - min_difference) / (total_size + min_difference)
            selected = np.flatnonzero(upper_bound >= threshold)
            if forest_only:
                selected = selected[np.argsort(-upper_bound[selected], kind="stable")]
                selected = selected[
                    arrays.spanning_forest(ids[a[selected]], ids[b[selected]])
                ]
            a, b = ids[a[selected]], ids[b[selected]]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    rows = tiles.select("id", "bucket", "tile", "side", "label").join(
        candidates.drop("text"), "id"
    )
    return materialize(
        map_tiles(rows, generate_pairs, "a long, b long").distinct(), "pairs"
    )


def _confirm(
    pairs: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the `pairs` whose exact Jaccard similarity on unhashed shingles meets the threshold."""
    threshold = Fraction(str(settings.threshold))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_text, set_a = None, set()
        for batch in batches:
            is_match = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                if (text := text_a.as_py()) != cached_text:
                    cached_text = text
                    set_a = shingles.shingle_set(text, settings.shingle_words)
                set_b = shingles.shingle_set(text_b.as_py(), settings.shingle_words)
                overlap = len(set_a & set_b)
                is_match.append(
                    overlap >= threshold * (len(set_a) + len(set_b) - overlap)
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    for side in "ba":
        text = col("text").cast("binary").alias(f"text_{side}")
        pairs = pairs.join(candidates.select(col("id").alias(side), text), side)
    return pairs.mapInArrow(verify_pairs, "a long, b long")
