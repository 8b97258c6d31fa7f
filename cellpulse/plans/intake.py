"""Queries for post ingestion, archiving and delivery quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.analytics import health
from cellpulse.jobs.erasure import ErasableStore
from cellpulse.jobs.ingest import PostArchive, ingest_lines
from cellpulse.models import Models
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.scratch import scratch_path
from cellpulse.sources.tables import read_output, read_table
from cellpulse.sources.wire import deletions_in, parse_lines
from cellpulse.streaming.archive import ARCHIVED_POSTS, archive_posts


@with_session_defaults
def checked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered row as a flattened post, with invalid coordinates set to null."""
    return inputs.posts(spark, data_dir)


CHECKED_POSTS_SQL = f"""
WITH {sql.POSTS} SELECT post_id, created_at, received_at, text, lat, lng FROM posts"""


@with_session_defaults
def ingest_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into post and quarantine tables, and return each line's parse result."""
    work_dir = scratch_path(spark, "ingest")
    lines_df = read_table(spark, data_dir, "post_lines")
    return ingest_lines(lines_df, f"{work_dir}/posts", f"{work_dir}/quarantine")


PARSED_LINES = r"""
documents AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM post_lines),
fields AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END
      AS id,
    CASE WHEN regexp_full_match(doc ->> '$.created_at', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
      THEN try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) END AS written,
    try_cast((doc -> '$.geo.latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((doc -> '$.geo.longitude')::VARCHAR AS DOUBLE) AS longitude,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN id IS NULL OR written IS NULL THEN 'no_post' ELSE 'post' END AS status,
    status = 'post' AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS located
  FROM documents),
parsed AS (
  SELECT line_id, received_at, status,
         CASE WHEN status = 'post' THEN id END AS post_id,
         CASE WHEN status = 'post' THEN written END AS created_at,
         CASE WHEN status = 'post' AND json_type(doc, '$.text') = 'VARCHAR'
           THEN doc ->> '$.text' END AS text,
         CASE WHEN located THEN latitude END AS lat, CASE WHEN located THEN longitude END AS lng
  FROM fields)"""

INGEST_POST_LINES_SQL = f"WITH {PARSED_LINES} SELECT * FROM parsed"


@with_session_defaults
def archive_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and archive each post's first delivery with its grid cell."""
    work_dir = scratch_path(spark, "archive")
    archive_path = f"{work_dir}/posts"
    with inputs.stream_in_arrival_order(spark, data_dir) as source:
        archive_posts(spark, source, archive_path, f"{work_dir}/checkpoint").catch_up()
    return read_output(spark, archive_path, ARCHIVED_POSTS)


ARCHIVE_POSTS_STREAM_SQL = f"""
WITH {sql.CELLS}
SELECT post_id, created_at, received_at, text, lat, lng, cell_lat, cell_lng
FROM gridded QUALIFY serial = min(serial) OVER (PARTITION BY post_id)"""


@with_session_defaults
def merge_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the first receiver's posts and upsert the second's, keeping the earliest delivery."""
    archive = PostArchive(spark, scratch_path(spark, "merged-archive"))
    archive.create(inputs.posts(spark, data_dir))
    archive.merge(read_table(spark, data_dir, "post_lines"))
    return archive.read()


MERGE_POST_ARCHIVE_SQL = f"""
WITH {sql.POSTS}, {PARSED_LINES},
deliveries AS (
  SELECT 1 AS receiver, serial, post_id, created_at, received_at, text, lat, lng FROM posts
  UNION ALL
  SELECT 2, line_id, post_id, created_at, received_at, text, lat, lng
  FROM parsed WHERE status = 'post')
SELECT post_id,
       CASE WHEN receiver = 1 THEN 'kept'
            WHEN min(receiver) OVER (PARTITION BY post_id) = 1 THEN 'replaced'
            ELSE 'inserted' END AS action,
       created_at, received_at, text, lat, lng
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, receiver, serial) = 1"""


@with_session_defaults
def erase_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts and their labelled summaries, then apply `post_lines` deletion notices."""
    store = ErasableStore(
        spark, scratch_path(spark, "erasable"), Models.load(spark, data_dir)
    )
    store.create(inputs.posts(spark, data_dir))
    store.erase(deletions_in(parse_lines(read_table(spark, data_dir, "post_lines"))))
    return store.report()


ERASE_DELETED_POSTS_SQL = f"""
WITH {PARSED_LINES}, {sql.CELLS},
notices AS (
  SELECT try_cast(doc ->> '$.delete.id' AS BIGINT) AS post_id FROM fields
  WHERE status = 'no_post' AND json_type(doc, '$.delete.id') LIKE '%BIGINT'),
firsts AS (
  SELECT window_end, cell_lat, cell_lng, count(*) AS first_n FROM {sql.windowed_subquery("cells")}
  GROUP BY ALL),
remaining AS (
  SELECT window_end, cell_lat, cell_lng, {sql.summary_aggregates()}
  FROM {sql.windowed_subquery("cells ANTI JOIN notices USING (post_id)")} GROUP BY ALL),
{sql.labelled("remaining")}
SELECT window_end, cell_lat, cell_lng,
       CASE WHEN n IS NULL THEN 'deleted' WHEN n = first_n THEN 'kept' ELSE 'updated' END AS action,
       coalesce(n, 0) AS n, lat, lng, text, topic, sentiment
FROM firsts LEFT JOIN labelled USING (window_end, cell_lat, cell_lng)"""


@with_session_defaults
def post_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, early, empty and badly geolocated deliveries per day."""
    return health.post_quality_daily(read_table(spark, data_dir, "raw_posts"))


POST_QUALITY_DAILY_SQL = f"""
WITH {sql.POSTS}
SELECT {sql.period("received_at", 86400)}::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (delivery > 1) AS n_repeats,
       count(*) FILTER (geo IS NULL) AS n_no_geo,
       count(*) FILTER (geo IS NOT NULL AND NOT located) AS n_bad_geo,
       count(*) FILTER (geo.latitude = 0 AND geo.longitude = 0) AS n_origin,
       count(*) FILTER (coalesce(text, '') = '') AS n_no_text,
       count(*) FILTER (epoch_us(received_at) - epoch_us(created_at) > 10000000) AS n_late,
       count(*) FILTER (received_at < created_at) AS n_early
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS delivery FROM checked)
GROUP BY ALL"""


@with_session_defaults
def receiver_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 seconds between arrivals, which suggest receiver outages."""
    return health.receiver_gaps(inputs.posts(spark, data_dir))


RECEIVER_GAPS_SQL = """
WITH steps AS (
  SELECT epoch_us(received_at) AS a, lead(epoch_us(received_at)) OVER (ORDER BY received_at) AS b
  FROM raw_posts)
SELECT make_timestamp(a) AS gap_start, make_timestamp(b) AS gap_end, (b - a) / 1e6 AS seconds,
       len([e FOR e IN range(a - a % 2000000, b + 1, 2000000) IF e - 5000000 > a]) AS empty_windows
FROM steps WHERE b - a >= 30000000"""


@with_session_defaults
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly delivery delay percentiles, for tuning streaming watermarks."""
    return health.delay_quantiles(inputs.posts(spark, data_dir))
