"""Shared query inputs: DataFrames and streaming sources for the posts in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.posts import assign_located_cells, read_posts
from cellpulse.sources.scratch import ScratchScope
from cellpulse.sources.tables import Source, read_table, table_source
from cellpulse.streaming.playback import backlog


def post_source(data_dir: str) -> Source:
    """Return the source for the `raw_posts` table."""
    return table_source(data_dir, "raw_posts")


@contextmanager
def stream_in_arrival_order(
    spark: SparkSession, data_dir: str, table: str = "raw_posts"
) -> Iterator[Source]:
    """Yield a streaming source that replays a table in arrival order, in bounded batches."""
    with ScratchScope(spark) as scope:
        batched_source = backlog(
            read_table(spark, data_dir, table), scope.path("inbox")
        )
        yield batched_source or table_source(data_dir, table)


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivered row as a post, including duplicates."""
    return read_posts(spark, post_source(data_dir))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated posts with their grid cells."""
    return assign_located_cells(posts(spark, data_dir))
