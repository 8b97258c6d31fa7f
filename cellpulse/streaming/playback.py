"""Replay a stored table as a streaming source, to backfill history or test a job."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellpulse.defaults import COMPRESSION
from cellpulse.sources import files
from cellpulse.sources.tables import Source

# Session config key for the approximate maximum number of backlog rows per micro-batch.
BATCH_ROWS_SETTING = "spark.cellpulse.backlog.batchRows"
DEFAULT_BATCH_ROWS = 4_000_000

# Target batch count for a processing-time replay, subject to the batch size limits below.
_TARGET_REPLAY_BATCHES = 40
_MIN_PLAYED_ROWS, _MAX_PLAYED_ROWS = 500, 10_000


def get_backlog_batch_rows(spark: SparkSession) -> int:
    """Return the configured number of backlog rows per micro-batch."""
    return int(spark.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS)))


def backlog(df: DataFrame, staging_dir: str) -> Source | None:
    """Stage `df` as a source of bounded batches in arrival order, or return None if it fits in one.

    The watermark only advances between batches. Batching limits a job's state to one batch plus
    the open windows, regardless of the length of the history.
    """
    n_batches = math.ceil(df.count() / get_backlog_batch_rows(df.sparkSession))
    if n_batches <= 1:
        return None
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    source = Source(staging_dir, files_per_batch=n_tasks)
    return _write_source_files(
        _range_partition_and_sort(df, ["received_at"], n_batches * n_tasks), source
    )


def compute_rows_per_batch(n_rows: int) -> int:
    """Return the batch size for replaying `n_rows` rows in processing time.

    A batch takes at least a second, so larger tables are replayed at a higher rate. However, all
    posts in a batch are live at once, and a cell's summaries grow quadratically with its share of
    them. The batch size is therefore capped, after which larger tables produce more batches.
    """
    return min(
        max(math.ceil(n_rows / _TARGET_REPLAY_BATCHES), _MIN_PLAYED_ROWS),
        _MAX_PLAYED_ROWS,
    )


def create_replay_source(
    df: DataFrame,
    staging_dir: str,
    rows_per_batch: int | None = None,
    order: Sequence[str] = ("received_at",),
    as_text: str | None = None,
) -> Source:
    """Stage `df` as a source sorted by `order`, in batches of about `rows_per_batch` rows.

    If `as_text` is set, only that column is written, as lines of text. The default batch size is
    derived from the row count by `compute_rows_per_batch`.
    """
    n_rows = df.count()
    n_batches = math.ceil(n_rows / (rows_per_batch or compute_rows_per_batch(n_rows)))
    sorted_df = _range_partition_and_sort(df, order, max(1, n_batches))
    if as_text:
        return _write_source_files(
            sorted_df.select(as_text), Source(staging_dir, "text", files_per_batch=1)
        )
    return _write_source_files(sorted_df, Source(staging_dir, files_per_batch=1))


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[str], n_partitions: int
) -> DataFrame:
    return df.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)


def _write_source_files(sorted_df: DataFrame, source: Source) -> Source:
    codec = COMPRESSION if source.format == "parquet" else "none"
    sorted_df.write.save(source.path, source.format, compression=codec)
    files.set_mtimes_in_name_order(sorted_df.sparkSession, source.path)
    return source


def split_by_range(df: DataFrame, order: str, n_splits: int) -> Iterator[DataFrame]:
    """Split `df` into up to `n_splits` similar-sized ranges of non-null numeric column `order`."""
    boundaries = df.approxQuantile(
        order, [i / n_splits for i in range(1, n_splits)], 0.001
    )
    for low, high in pairwise([-math.inf, *sorted(set(boundaries)), math.inf]):
        yield df.filter((col(order) > low) & (col(order) <= high))
