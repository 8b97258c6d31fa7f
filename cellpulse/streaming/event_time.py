"""Event-time streaming jobs for posts that arrive out of order.

Lateness depends only on a post's own event and arrival timestamps, never on micro-batch
boundaries, and the watermark never drops an on-time post.
"""

from datetime import timedelta

from pyspark.sql import SparkSession

from cellpulse.defaults import ALLOWED_DELAY, TTL, WINDOW
from cellpulse.functions.times import SlidingWindow
from cellpulse.operators.posts import is_late, assign_located_cells, project_geo
from cellpulse.operators.tracking import cell_updates, to_single_entries
from cellpulse.operators.windows import EVENT_TIME_ORDER, summarize_windows
from cellpulse.sources.tables import Source
from cellpulse.streaming.job import StreamJob

WINDOW_SUMMARIES = (
    "window_end timestamp, cell_lat bigint, cell_lng bigint, n bigint, lat double, lng double, "
    "text string"
)
CELL_UPDATES = (
    "emit_ts timestamp, cell_lat bigint, cell_lng bigint, n bigint, post_id bigint, lat double, "
    "lng double, text string"
)


def event_time_windows(
    spark: SparkSession,
    source: Source,
    target: str,
    late_target: str,
    checkpoint: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    window: SlidingWindow = WINDOW,
) -> StreamJob:
    """Append `WINDOW_SUMMARIES` windowed on `created_at`; route late raw rows to `late_target`."""
    job = StreamJob(spark, source, checkpoint)
    late_condition = is_late(allowed_delay)
    cells = assign_located_cells(project_geo(job.input.filter(~late_condition)))
    watermarked = job.with_watermark(cells, "created_at", allowed_delay)
    summaries = summarize_windows(watermarked, window, EVENT_TIME_ORDER).drop(
        "window_start", "texts"
    )
    job.append("summaries", summaries, target)
    return job.append("late", job.input.filter(late_condition), late_target)


def event_time_tracking(
    spark: SparkSession,
    source: Source,
    target: str,
    checkpoint: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    ttl: timedelta = TTL,
    step: timedelta = WINDOW.slide,
) -> StreamJob:
    """Append `CELL_UPDATES` and tombstones per `step` in event-time order, dropping late posts."""
    job = StreamJob(spark, source, checkpoint)
    cells = assign_located_cells(project_geo(job.input.filter(~is_late(allowed_delay))))
    entries = job.with_watermark(
        to_single_entries(cells, "created_at"), "emit_ts", allowed_delay
    )
    updates = cell_updates(entries, ttl, step=step).drop(
        "post_lat", "post_lng", "texts"
    )
    return job.append("updates", updates, target)
