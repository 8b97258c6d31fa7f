"""Backfill the summary feed from stored posts."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellpulse.defaults import TTL
from cellpulse.functions.times import DAY
from cellpulse.models import Models
from cellpulse.operators.classify import classify_cells
from cellpulse.operators.posts import assign_located_cells, read_posts
from cellpulse.operators.tracking import cell_updates, to_single_entries
from cellpulse.operators.windows import suppress_origin
from cellpulse.sources.tables import Source, read_output, write_by_day

FEED_SCHEMA = (
    "emit_ts timestamp, cell_lat bigint, cell_lng bigint, n bigint, post_id bigint, lat double, "
    "lng double, text string, topic string, sentiment string"
)


def backfill_feed(
    spark: SparkSession,
    source: Source,
    models: Models,
    target_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write labelled updates and tombstones for a UTC date range and return the table.

    Each delivery is added to its cell once. Both bounds are inclusive, and None leaves that end
    unbounded. Only the day partitions written are overwritten. A day's output does not depend on
    the requested range, because posts still within their TTL at the range start are also read.
    """
    posts = read_posts(spark, source)
    in_range = lit(True)
    if first_day:
        start = datetime.combine(first_day, time(), UTC)
        posts = posts.filter(col("received_at") >= start - TTL)
        in_range &= col("emit_ts") >= start
    if last_day:
        end = datetime.combine(last_day, time(), UTC) + DAY
        posts = posts.filter(col("received_at") < end)
        in_range &= col("emit_ts") < end

    updates = cell_updates(to_single_entries(assign_located_cells(posts))).filter(
        in_range
    )
    feed = classify_cells(suppress_origin(updates), models).drop(
        "post_lat", "post_lng", "texts"
    )
    write_by_day(feed, target_path, "emit_ts")
    return read_output(spark, target_path, FEED_SCHEMA)
