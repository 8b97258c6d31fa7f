"""Queries for per-cell state with TTL-based expiry."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.analytics import activity
from cellpulse.functions.geo import CELL_COLUMNS, is_at_origin
from cellpulse.operators import lifetimes, tracking
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import scratch_path
from cellpulse.sources.tables import read_output
from cellpulse.streaming.event_time import CELL_UPDATES, event_time_tracking

LIFETIMES_IN_SECONDS = (6, 60, 3600)


@with_session_defaults
def replay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell state entries: each geolocated row, emitted at the end of each of its windows."""
    entries_df = tracking.replay_windows(inputs.cells(spark, data_dir))
    return entries_df.select(
        "emit_ts", *CELL_COLUMNS, "post_id", "received_at", "lat", "lng", "text"
    )


REPLAY_WINDOWS_SQL = f"""
WITH {sql.CELLS}
SELECT emit_ts, cell_lat, cell_lng, post_id, received_at, lat, lng, text FROM {sql.REPLAYED}"""


@with_session_defaults
def cell_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell state update for the live feed, flagging those the feed suppresses."""
    updates_df = tracking.cell_updates(
        tracking.replay_windows(inputs.cells(spark, data_dir))
    )
    return updates_df.drop("post_lat", "post_lng", "texts").withColumn(
        "withheld", is_at_origin()
    )


CELL_UPDATES_SQL = f"""
WITH {sql.CELLS}, {sql.updates(sql.REPLAYED)}
SELECT *, n > 0 AND lat = 0 AND lng = 0 AS withheld FROM updates"""


@with_session_defaults
def event_time_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell updates and tombstones in event-time order from an out-of-order stream."""
    work_dir = scratch_path(spark, "event-time-tracking")
    output_path = f"{work_dir}/updates"
    checkpoint = f"{work_dir}/checkpoint"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        event_time_tracking(
            spark, source, output_path, checkpoint, step=tracking.BULK_SLICE
        ).finish()
    return read_output(spark, output_path, CELL_UPDATES)


EVENT_TIME_TRACKING_STREAM_SQL = f"""
WITH {sql.CELLS}, {sql.updates(sql.entries_subquery("created_at", "cells WHERE NOT late"))}
SELECT * FROM updates"""


@with_session_defaults
def track_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's running cell count and centroid for each TTL in `LIFETIMES_IN_SECONDS`."""
    return lifetimes.track_cells(inputs.cells(spark, data_dir), LIFETIMES_IN_SECONDS)


TRACK_CELLS_SQL = f"""
WITH {sql.CELLS}
SELECT ttl_s, e.cell_lat, e.cell_lng, e.received_at, count(*) AS n, e.post_id,
       avg(live.lat) AS lat, avg(live.lng) AS lng
FROM (SELECT *, unnest([6, 60, 3600]) AS ttl_s FROM cells) e JOIN cells live
  ON live.cell_lat = e.cell_lat AND live.cell_lng = e.cell_lng AND live.serial <= e.serial
 AND epoch_us(live.received_at) > epoch_us(e.received_at) - ttl_s::BIGINT * 1000000
GROUP BY ttl_s, e.cell_lat, e.cell_lng, e.received_at, e.post_id, e.serial"""


@with_session_defaults
def live_cell_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each cell's unexpired state at every minute boundary, for map playback."""
    return tracking.cell_snapshots(inputs.cells(spark, data_dir)).drop("texts")


LIVE_CELL_SNAPSHOTS_SQL = f"""
WITH {sql.CELLS}
SELECT make_timestamp((epoch_us(received_at) + 59999999) // 60000000 * 60000000) AS as_of,
       cell_lat, cell_lng, {sql.summary_aggregates()}
FROM cells WHERE epoch_us(as_of) - epoch_us(received_at) < 6000000 GROUP BY ALL"""


@with_session_defaults
def cell_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tombstone for each cell expiry, with a summary of the burst of posts it closes."""
    return lifetimes.cell_tombstones(inputs.cells(spark, data_dir))


CELL_TOMBSTONES_SQL = f"""
WITH {sql.CELLS},
gaps AS (
  SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_cell AS gap
  FROM cells WINDOW in_cell AS (PARTITION BY cell_lat, cell_lng ORDER BY serial)),
bursts AS (
  SELECT *, count(*) FILTER (gap >= 6000000) OVER in_cell AS burst
  FROM gaps WINDOW in_cell AS (PARTITION BY cell_lat, cell_lng ORDER BY serial))
SELECT cell_lat, cell_lng, make_timestamp(max(epoch_us(received_at)) + 6000000) AS tombstone_at,
       min(received_at) AS started_at, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts
FROM bursts GROUP BY cell_lat, cell_lng, burst"""


@with_session_defaults
def live_cell_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peak of concurrently live cells, for feed and client capacity planning."""
    return activity.live_cell_peaks(inputs.cells(spark, data_dir))


LIVE_CELL_PEAKS_SQL = f"""
WITH {sql.CELLS},
counts AS (
  SELECT now, count(DISTINCT (cell_lat, cell_lng)) AS n_live
  FROM (SELECT DISTINCT received_at AS now FROM cells) JOIN cells
    ON epoch_us(received_at) <= epoch_us(now) AND epoch_us(received_at) > epoch_us(now) - 6000000
  GROUP BY ALL)
SELECT {sql.period("now", 3600)} AS hour_start, max(n_live) AS peak_cells,
       first(now ORDER BY n_live DESC, now) AS peak_at
FROM counts GROUP BY ALL"""
