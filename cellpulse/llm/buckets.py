"""Pairwise comparison within hash buckets, with bounded task size regardless of skew.

Large buckets are split into blocks. A tile pairs a block with itself or with another block, and
tiles are distributed across tasks. Pairs are generated only inside a task, as bounded batches of
row indices.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from cellpulse.llm import arrays
from cellpulse.sources.scratch import materialize

_TILE_KEYS = ("bucket", "tile")
_PAIRS_PER_BATCH = 1 << 18


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign `members` (bucket, id, label, weight) to tiles, adding `tile` and `side` columns.

    Any two members of a bucket with different labels are paired in exactly one tile. Blocks of a
    bucket's highest-weight label are not paired with each other, so a large group of known matches
    costs work linear in its size.
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    has_hot_label = max_weight > block_weight
    layouts = label_weights.groupBy("bucket").agg(
        count("*").alias("labels"),
        when(has_hot_label, F.max(struct("weight", "label")).label).alias("main"),
        when(has_hot_label, ceil(max_weight / block_weight))
        .otherwise(0)
        .alias("main_blocks"),
        ceil(
            (total_weight - when(has_hot_label, max_weight).otherwise(0)) / block_weight
        ).alias("blocks"),
    )
    layouts = materialize(
        layouts.filter(col("labels") > 1).drop("labels"), "bucket-layouts"
    )

    is_hot_label = col("label") == col("main")
    num_blocks = col("blocks")
    id_hash = xxhash64("id")
    block_index = when(
        is_hot_label, num_blocks + pmod(id_hash, "main_blocks")
    ).otherwise(pmod(id_hash, num_blocks))
    num_paired_blocks = when(is_hot_label, num_blocks).otherwise(
        num_blocks + col("main_blocks")
    )
    assignments = members.join(layouts, "bucket").withColumn("own", block_index)
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return assignments.select(
        *members.columns,
        (greatest("own", "other") * num_blocks + least("own", "other")).alias("tile"),
        signum(col("own") - col("other")).cast("byte").alias("side"),
    )


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to Arrow tables of complete tiles from `df`, sorted as `tile_pairs` requires."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in arrays.rebatch_by_group(batches, _TILE_KEYS):
            yield from func(tiles)

    return (
        df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "label")
        .mapInArrow(process_partition, schema)
    )


def tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in `tiles`, in bounded batches."""
    bucket, tile, label, side = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "label", "side")
    )
    candidate_starts = arrays.run_ends(arrays.changes(bucket, tile, label))
    candidate_counts = arrays.run_ends(arrays.changes(bucket, tile)) - candidate_starts
    for chunk in arrays.chunks(candidate_counts, _PAIRS_PER_BATCH):
        left = chunk.start + arrays.lengths_to_parent_indices(candidate_counts[chunk])
        right = arrays.ranges(candidate_starts[chunk], candidate_counts[chunk])
        is_tile_pair = side[left] == -side[right]
        yield left[is_tile_pair], right[is_tile_pair]
