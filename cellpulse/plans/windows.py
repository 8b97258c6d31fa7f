"""Sliding-window queries over grid cells."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.jobs.windows import EventTimeSummaries, store_window_groups
from cellpulse.models import Models
from cellpulse.operators import feed, windows
from cellpulse.operators.classify import classify_cells
from cellpulse.operators.posts import assign_cell
from cellpulse.operators.tracking import BULK_SLICE
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import scratch_path
from cellpulse.sources.tables import read_output
from cellpulse.streaming import event_time
from cellpulse.streaming import windows as streams

_EVENT_TIME_ORDER_DESC = "created_at DESC, post_id DESC, received_at DESC"


@with_session_defaults
def summarize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cells in each window with their centroid and text."""
    return windows.summarize_windows(inputs.cells(spark, data_dir)).drop("texts")


SUMMARIZE_WINDOWS_SQL = f"""
WITH {sql.CELLS}, {sql.WINDOW_SUMMARIES}
SELECT window_end - INTERVAL 5 SECOND AS window_start, * FROM summaries"""


@with_session_defaults
def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map's window summaries in batch, labelled with topic and sentiment."""
    summaries = windows.suppress_origin(
        windows.summarize_windows(inputs.cells(spark, data_dir))
    )
    return classify_cells(summaries, Models.load(spark, data_dir)).drop(
        "window_start", "texts"
    )


@with_session_defaults
def window_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `labelled_windows` as a stream, appending summaries to a table as windows close."""
    work_dir = scratch_path(spark, "window-feed")
    target = f"{work_dir}/summaries"
    checkpoint = f"{work_dir}/checkpoint"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        streams.window_feed(
            spark, source, target, checkpoint, data_dir, data_dir, step=BULK_SLICE
        ).finish()
    return read_output(spark, target, streams.WINDOW_FEED)


LABELLED_WINDOWS_SQL = f"""
WITH {sql.CELLS}, {sql.WINDOW_SUMMARIES}, {sql.labelled("summaries")}
SELECT * EXCLUDE (text_id, score, margin) FROM labelled WHERE lat <> 0 OR lng <> 0"""


@with_session_defaults
def window_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posts as one row per window and cell, then explode the stored groups."""
    groups = store_window_groups(
        inputs.posts(spark, data_dir), scratch_path(spark, "groups")
    )
    return windows.explode_members(groups).drop("received_at")


WINDOW_COLLECT_SQL = f"""
WITH {sql.CELLS}
SELECT window_end, cell_lat, cell_lng, count(*) OVER in_group AS n,
       row_number() OVER (in_group ORDER BY serial) AS position, post_id, lat, lng, text
FROM {sql.windowed_subquery("cells")} WINDOW in_group AS (PARTITION BY window_end, cell_lat, cell_lng)
UNION ALL BY NAME
SELECT window_end, count(*) AS n FROM {sql.windowed_subquery("posts")} WHERE lat IS NULL GROUP BY ALL"""


@with_session_defaults
def window_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups in each window: one per active cell, plus one for any unlocated posts."""
    return windows.window_key_count(assign_cell(inputs.posts(spark, data_dir)))


_GROUP_COUNTS = f"""
SELECT window_end, count(DISTINCT coalesce({sql.CELL_KEY}, '')) AS n_groups
FROM {sql.windowed_subquery("gridded")} GROUP BY ALL"""

WINDOW_KEY_COUNT_SQL = f"WITH {sql.CELLS} {_GROUP_COUNTS}"


@with_session_defaults
def trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log line for each located post in each window."""
    return feed.trace_lines(inputs.cells(spark, data_dir))


_SIX_DECIMALS = (
    "if(signbit({0}), '-', '') || round(abs({0})::VARCHAR::DECIMAL(38, 30), 6)"
)

_TRACE_LINES = f"""
SELECT window_end, 'geoKey: ' || {sql.CELL_KEY} || ' lat:' || {_SIX_DECIMALS.format("lat")}
                   || ' lng:' || {_SIX_DECIMALS.format("lng")} AS line
FROM {sql.windowed_subquery("cells")}"""

TRACE_LINES_SQL = f"WITH {sql.CELLS} {_TRACE_LINES}"


@with_session_defaults
def window_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring stream and return its log of window headers and post lines."""
    work_dir = scratch_path(spark, "monitor")
    log_path = f"{work_dir}/log"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        streams.window_monitor(
            spark, source, log_path, f"{work_dir}/checkpoint"
        ).finish()
    return read_output(spark, log_path, streams.MONITOR_LOG)


WINDOW_MONITOR_SQL = f"""
WITH {sql.CELLS}
SELECT window_end, 'header' AS kind, n_groups, NULL AS line FROM ({_GROUP_COUNTS})
UNION ALL
SELECT window_end, 'post', NULL, line FROM ({_TRACE_LINES})"""


@with_session_defaults
def event_time_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time window summaries from the out-of-order stream, excluding late posts."""
    work_dir = scratch_path(spark, "event-time-windows")
    target = f"{work_dir}/summaries"
    late_target = f"{work_dir}/late"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        event_time.event_time_windows(
            spark, source, target, late_target, f"{work_dir}/checkpoint"
        ).finish()
    return read_output(spark, target, event_time.WINDOW_SUMMARIES)


EVENT_TIME_WINDOWS_STREAM_SQL = f"""
WITH {sql.CELLS}
SELECT window_end, cell_lat, cell_lng, {sql.summary_aggregates(_EVENT_TIME_ORDER_DESC)}
FROM {sql.windowed_subquery("cells", "created_at")} WHERE NOT late GROUP BY ALL"""


@with_session_defaults
def late_post_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store event-time summaries of on-time posts, then merge in the late posts."""
    posts = inputs.posts(spark, data_dir)
    summaries = EventTimeSummaries(spark, scratch_path(spark, "repaired-windows"))
    summaries.create(posts)
    summaries.repair(posts)
    return summaries.read()


LATE_POST_REPAIR_SQL = f"""
WITH {sql.CELLS}
SELECT window_end, cell_lat, cell_lng, {sql.summary_aggregates(_EVENT_TIME_ORDER_DESC)},
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END
         AS action
FROM {sql.windowed_subquery("cells", "created_at")} GROUP BY ALL"""
