"""Skew-tolerant ranking, chunking and running totals for batch DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

_CHUNKS_PER_PARTITION = 8
_MAX_CHUNKS = 20_000
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per group with their `rank`. Tasks shuffle only a local top N."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= top_n)


def top_within_partitions(
    df: DataFrame, key: str, order_cols: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Compute `top_per_group` without a shuffle.

    The input must already be partitioned by `key`, a non-null integer column.
    """

    def take_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_rank = 0
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            ranks = np.arange(1, len(keys) + 1) - keys.searchsorted(keys)
            ranks[keys == last_key] += last_rank
            last_key, last_rank = keys[-1], ranks[-1]
            yield batch.append_column("rank", pa.array(ranks, pa.int32())).filter(
                ranks <= top_n
            )

    sorted_df = df.sortWithinPartitions(key, *order_cols)
    return sorted_df.mapInArrow(take_top_n, df.withColumn("rank", lit(0)).schema)


def with_chunks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Split hot keys into ranges of `order_cols` with similar row counts.

    Adds `is_cut`, which flags keys that were split, and `chunk`, which is non-decreasing in sort
    order within a key. The boundaries are a sample of a few rows per shuffle partition. They are
    embedded in the plan, so chunks stay the same across reuses of the result and task retries.
    """
    keyed = df.withColumns(
        {"_key": xxhash64(lit(0), *keys), "_at": struct(*keys, *order_cols)}
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_chunks = min(n_partitions * _CHUNKS_PER_PARTITION, _MAX_CHUNKS)
    sample = keyed.sample(min(1.0, target_chunks / max(df.count(), 1)), seed=0)
    key_by_boundary = dict(
        sample.select(to_json("_at", _LOSSLESS_JSON_OPTIONS), "_key").collect()
    )

    boundaries_json = lit(f"[{','.join(key_by_boundary)}]")
    boundaries = sort_array(
        from_json(
            boundaries_json,
            ArrayType(keyed.schema["_at"].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )
    )
    split_keys = ", ".join(f"{key}L" for key in set(key_by_boundary.values()))
    is_split = expr(f"_key IN ({split_keys})" if split_keys else "false")

    def bisect_step(index: Column, bit: Column) -> Column:
        candidate = index.bitwiseOR(bit)
        return when(
            try_element_at(boundaries, candidate) <= col("_at"), candidate
        ).otherwise(index)

    bits = lit(
        [1 << power for power in range(len(key_by_boundary).bit_length(), -1, -1)]
    )
    chunk = when(is_split, aggregate(bits, lit(0), bisect_step)).otherwise(0)
    return keyed.withColumns({"is_cut": is_split, "chunk": chunk}).drop("_key", "_at")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of `value_cols` with its cumulative sum per key, including the current row.

    This is a window sum that splits hot keys, or the whole DataFrame if there are no keys, across
    tasks. `keys` and `order_cols` must be non-null and together identify each row uniquely. The
    input is scanned several times, so it should be materialized or cheap to recompute from storage.
    """
    chunked = with_chunks(df, keys, order_cols)

    # Only split keys need offsets from preceding chunks: at most two rows per boundary.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = (
        F.sum(F.sum(name)).over(preceding_window).alias(f"_before_{name}")
        for name in value_cols
    )
    chunk_offsets = chunked.filter("is_cut").groupBy(*keys, "chunk").agg(*offset_exprs)

    running_window = Window.partitionBy(*keys, "chunk").orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        chunked.withColumns(
            {name: F.sum(name).over(running_window) for name in value_cols}
        )
        .join(broadcast(chunk_offsets), [*keys, "chunk"], "left")
        .withColumns(
            {name: expr(f"{name} + zeroifnull(_before_{name})") for name in value_cols}
        )
        .select(*df.columns)
    )
