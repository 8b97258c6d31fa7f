"""Queries for the spatial density and clustering of posts."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.analytics import activity, crowds, maps, sketches
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import scratch_path
from cellpulse.sources.tables import read_output, write_by_day
from cellpulse.streaming.digests import heavy_cell_table, build_heavy_cell_job
from cellpulse.streaming.windows import SURGE_ALERTS, surge_alerts


@with_session_defaults
def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map tile's count and centroid at five zoom levels, from one cell to a degree."""
    return maps.heatmap_pyramid(inputs.cells(spark, data_dir))


HEATMAP_PYRAMID_SQL = f"""
WITH {sql.CELLS}
SELECT level, floor(cell_lat / 10 ** level)::BIGINT AS tile_lat,
       floor(cell_lng / 10 ** level)::BIGINT AS tile_lng, count(*) AS n,
       count(DISTINCT (cell_lat, cell_lng)) AS n_cells, avg(lat) AS lat, avg(lng) AS lng
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM cells) GROUP BY ALL"""


@with_session_defaults
def top_cells_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cells per hour, ranked by peak post count in a single window."""
    return activity.top_cells_hourly(inputs.cells(spark, data_dir))


TOP_CELLS_HOURLY_SQL = f"""
WITH {sql.CELLS}, {sql.WINDOW_SUMMARIES},
peaks AS (
  SELECT {sql.period("window_end", 3600)} AS hour_start, cell_lat, cell_lng, max(n) AS peak_n,
         first(window_end ORDER BY n DESC, window_end) AS peak_end, count(*) AS n_windows
  FROM summaries GROUP BY ALL)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start
                          ORDER BY peak_n DESC, n_windows DESC, cell_lat, cell_lng)::INTEGER
         AS rank,
       * EXCLUDE (hour_start)
FROM peaks QUALIFY rank <= 10"""


@with_session_defaults
def area_surges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for areas with more posts in 10 minutes than in the previous hour."""
    work_dir = scratch_path(spark, "surges")
    alerts_path = f"{work_dir}/alerts"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        surge_alerts(spark, source, alerts_path, f"{work_dir}/checkpoint").finish()
    return read_output(spark, alerts_path, SURGE_ALERTS)


AREA_SURGES_STREAM_SQL = f"""
WITH {sql.CELLS},
counts AS (
  SELECT {sql.period("received_at", 600)} AS slot_start, floor(cell_lat / 1000)::BIGINT AS area_lat,
         floor(cell_lng / 1000)::BIGINT AS area_lng, count(*) AS n
  FROM cells GROUP BY ALL)
SELECT *, coalesce(sum(n) OVER hour_before, 0)::BIGINT AS n_before
FROM counts
WINDOW hour_before AS (PARTITION BY area_lat, area_lng ORDER BY slot_start
                       RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING)
QUALIFY n >= 10 AND n > n_before"""


@with_session_defaults
def nearby_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, count other posts in the same and adjacent cells in the last five seconds."""
    return crowds.nearby_post_counts(inputs.cells(spark, data_dir))


NEARBY_POST_COUNTS_SQL = f"""
WITH {sql.CELLS},
recent AS (
  SELECT a.serial, a.post_id, a.received_at, a.post_id <> b.post_id AS is_other,
         greatest(abs(a.cell_lat - b.cell_lat), abs(a.cell_lng - b.cell_lng)) AS distance
  FROM cells a JOIN cells b
    ON epoch_us(b.received_at) <= epoch_us(a.received_at)
   AND epoch_us(b.received_at) > epoch_us(a.received_at) - 5000000)
SELECT post_id, received_at, count(*) FILTER (is_other AND distance = 0) AS n_same,
       count(*) FILTER (is_other AND distance = 1) AS n_around
FROM recent GROUP BY serial, post_id, received_at"""


@with_session_defaults
def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-activity cells so that a venue or street forms a single region."""
    return crowds.hotspot_regions(inputs.cells(spark, data_dir))


@with_session_defaults
def crowd_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts by location and time into events that may move across cells."""
    return crowds.crowd_events(inputs.cells(spark, data_dir))


@with_session_defaults
def activity_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 32 activity cluster centres to use as markers on the world map."""
    return maps.activity_centres(inputs.posts(spark, data_dir))


@with_session_defaults
def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of up to 20 posts per one-degree tile and hour for the point layer."""
    return maps.sample_map_points(inputs.posts(spark, data_dir))


@with_session_defaults
def approx_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate active cell counts per hour, day and week."""
    sketch_path = scratch_path(spark, "cell-sketches")
    write_by_day(
        sketches.hourly_cell_sketches(inputs.cells(spark, data_dir)),
        sketch_path,
        "hour_start",
    )
    return sketches.active_cells(
        read_output(spark, sketch_path, sketches.CELL_SKETCH_SCHEMA)
    )


@with_session_defaults
def approx_heavy_cells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily heavy-hitter cells in the stream, using fewer than 1,000 counters per day."""
    work_dir = scratch_path(spark, "heavy-cells")
    output_path = f"{work_dir}/summaries"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        build_heavy_cell_job(
            spark, source, output_path, f"{work_dir}/checkpoint"
        ).catch_up()
    return sketches.heavy_cells(heavy_cell_table(spark, output_path).read())
