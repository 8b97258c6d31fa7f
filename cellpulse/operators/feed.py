"""Transform posts into messages for the point and summary channels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from cellpulse.defaults import CELLS_PER_DEGREE, TTL, WINDOW
from cellpulse.functions.geo import (
    CELL_COLUMNS,
    WORLD_BOUNDS,
    BoundingBox,
    is_at_origin,
)
from cellpulse.functions.messages import (
    POINT_CHANNEL,
    SUMMARY_CHANNEL,
    point_message,
    summary_message,
    trace_line,
)
from cellpulse.functions.text import concat_texts
from cellpulse.functions.times import SlidingWindow
from cellpulse.models import Models
from cellpulse.operators.classify import classify_cells
from cellpulse.operators.posts import filter_bbox, filter_keywords, assign_located_cells
from cellpulse.operators.tracking import BLOCK_SIZE, to_single_entries, replay_windows
from cellpulse.operators.windows import explode_windows


@dataclass(frozen=True)
class FeedSettings:
    """Bounding box and cell tracking settings for a feed.

    With `replay`, a post is added to its cell at the end of every window that contains it;
    otherwise it is added once, on arrival. `conflate` emits only the last summary per cell and
    timestamp, which keeps the output linear in the number of posts in a hot cell. A hot cell's
    summaries are distributed across tasks in blocks of `block_size`. `step` is the arrival-time
    interval published at once; a longer step is cheaper when processing a backlog. Neither
    `block_size` nor `step` affects message content.
    """

    box: BoundingBox = WORLD_BOUNDS
    cells_per_degree: int = CELLS_PER_DEGREE
    window: SlidingWindow = WINDOW
    ttl: timedelta = TTL
    replay: bool = True
    conflate: bool = False
    block_size: int = BLOCK_SIZE
    step: timedelta = WINDOW.slide


def filter_feed_posts(
    posts: DataFrame, keywords: Sequence[str], settings: FeedSettings
) -> DataFrame:
    """Return the posts inside the feed's bounding box that match any of the keywords."""
    return filter_keywords(filter_bbox(posts, settings.box), keywords)


def build_feed_entries(posts: DataFrame, settings: FeedSettings) -> DataFrame:
    """Build cell entries from the posts that have coordinates."""
    cells = assign_located_cells(posts, settings.cells_per_degree)
    return (
        replay_windows(cells, settings.window)
        if settings.replay
        else to_single_entries(cells)
    )


def _message_columns(channel: str, message: Column) -> list[Column]:
    return [lit(channel).alias("channel"), message.alias("message")]


def build_point_messages(entries: DataFrame) -> DataFrame:
    """Build point channel messages with each entry's coordinates."""
    return entries.select(
        "emit_ts", "post_id", *_message_columns(POINT_CHANNEL, point_message())
    )


def build_summary_messages(labelled_updates: DataFrame) -> DataFrame:
    """Build summary messages with each update's cell, centroid, count, text, topic and sentiment."""
    return labelled_updates.select(
        "emit_ts", "post_id", *_message_columns(SUMMARY_CHANNEL, summary_message())
    )


def build_feed_messages(updates: DataFrame, models: Models) -> DataFrame:
    """Build messages for both channels in one pass over a batch or micro-batch of cell updates.

    Summaries at the origin are suppressed and not classified. Each message keeps its cell columns
    and `n`, which determine the order of a cell's messages within the same `emit_ts`.
    """
    visible_texts = when(~is_at_origin(), col("texts"))
    labelled = classify_cells(
        updates.drop("text").withColumn("texts", visible_texts), models
    )
    summary = when(col("texts").isNotNull(), summary_message())
    point = when(col("post_id").isNotNull(), point_message("post_lat", "post_lng"))
    message_structs = array(
        struct(*_message_columns(SUMMARY_CHANNEL, summary)),
        struct(*_message_columns(POINT_CHANNEL, point)),
    )
    messages = labelled.withColumn("text", concat_texts("texts")).select(
        "emit_ts", "post_id", inline(message_structs), *CELL_COLUMNS, "n"
    )
    return messages.filter(col("message").isNotNull())


def trace_lines(cells: DataFrame, window: SlidingWindow = WINDOW) -> DataFrame:
    """Return `window_end` and a log `line` for each located post in each window."""
    return explode_windows(cells.withColumn("line", trace_line()), window).select(
        "window_end", "line"
    )


def audit_journal(journal: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each `journal` line to the message counts and last summary published for its post."""
    is_summary = col("channel") == SUMMARY_CHANNEL
    entry_count = substring_index(substring_index("message", "\t", 1), ":", -1).cast(
        "long"
    )
    message_stats = (
        messages.filter(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            count_if(~is_summary).alias("n_points"),
            count_if(is_summary).alias("n_summaries"),
            max_by("message", when(is_summary, struct("emit_ts", entry_count))).alias(
                "last_summary"
            ),
        )
    )
    return journal.join(message_stats, "post_id", "left").select(
        col("payload").alias("line"),
        col("received_at").alias("stamped_at"),
        "status",
        "post_id",
        *(zeroifnull(name).alias(name) for name in ("n_points", "n_summaries")),
        "last_summary",
    )
