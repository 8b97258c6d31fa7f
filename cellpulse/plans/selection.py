"""Queries that filter posts by keyword and location and assign them to grid cells."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.functions.geo import CELL_COLUMNS, BoundingBox
from cellpulse.functions.messages import cell_key
from cellpulse.operators import posts
from cellpulse.operators.routing import SubscriptionIndex
from cellpulse.plans import inputs, sql
from cellpulse.session import with_session_defaults
from cellpulse.sources.tables import read_table

KEYWORDS = ("Rain", "storm", "GAME", "goal", "café")
NORTH_ATLANTIC = BoundingBox(sw_lng=-60.0, sw_lat=20.0, ne_lng=10.0, ne_lat=50.0)


@with_session_defaults
def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that contain any of `KEYWORDS` as a whole word, ignoring case."""
    matched_df = posts.filter_keywords(inputs.posts(spark, data_dir), KEYWORDS)
    return matched_df.select("post_id", "received_at", "text")


HAS_KEYWORD = f"list_has_any({sql.tokens()}, ['rain', 'storm', 'game', 'goal', 'café'])"

FILTER_KEYWORDS_SQL = (
    f"SELECT id AS post_id, received_at, text FROM raw_posts WHERE {HAS_KEYWORD}"
)


@with_session_defaults
def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inside `NORTH_ATLANTIC`, filtering on raw fields for predicate pushdown."""
    raw_df = read_table(spark, data_dir, "raw_posts")
    matched_df = posts.filter_bbox(
        raw_df, NORTH_ATLANTIC, "geo.latitude", "geo.longitude"
    )
    return posts.project_geo(matched_df).select(
        "post_id", "received_at", "lat", "lng", "text"
    )


FILTER_BBOX_SQL = """
SELECT id AS post_id, received_at, geo.latitude AS lat, geo.longitude AS lng, text
FROM raw_posts WHERE lat BETWEEN 20 AND 50 AND lng BETWEEN -60 AND 10"""


@with_session_defaults
def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validated coordinates, grid cell, and the cell key used in messages."""
    return posts.assign_cell(inputs.posts(spark, data_dir)).select(
        "post_id",
        "received_at",
        "lat",
        "lng",
        *CELL_COLUMNS,
        cell_key().alias("cell_key"),
    )


ASSIGN_CELLS_SQL = f"""
WITH {sql.CELLS}
SELECT post_id, received_at, lat, lng, cell_lat, cell_lng, coalesce({sql.CELL_KEY}, '') AS cell_key
FROM gridded"""


@with_session_defaults
def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have valid coordinates, with their grid cells."""
    return posts.drop_unlocated(posts.assign_cell(inputs.posts(spark, data_dir)))


LOCATED_POSTS_SQL = f"WITH {sql.CELLS} SELECT * EXCLUDE (serial, late) FROM cells"


@with_session_defaults
def route_by_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows against each subscriber's keyword and bounding box filters."""
    subscriptions = SubscriptionIndex(read_table(spark, data_dir, "feed_filters"))
    return subscriptions.route(
        inputs.posts(spark, data_dir), ["post_id", "received_at"]
    )


FILTER_PREDICATE = """
(coalesce(len(keywords), 0) = 0 OR list_has_any(tokens, wanted))
AND ([sw_lng, sw_lat, ne_lng, ne_lat] = [-180, -90, 180, 90]
     OR (lng BETWEEN sw_lng AND ne_lng AND lat BETWEEN sw_lat AND ne_lat))"""

FILTERS = "(SELECT *, [lower(k) FOR k IN keywords] AS wanted FROM feed_filters)"

ROUTE_BY_FILTERS_SQL = f"""
WITH {sql.POSTS}
SELECT filter_id, post_id, received_at
FROM (SELECT *, {sql.tokens()} AS tokens FROM posts) JOIN {FILTERS} ON {FILTER_PREDICATE}"""
