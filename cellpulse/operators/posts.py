"""Convert raw receiver rows to posts, validate coordinates, filter and assign grid cells.

Posts have the columns `post_id`, `created_at`, `received_at`, `text`, `lat` and `lng`.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    floor,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    when,
)

from cellpulse.defaults import ALLOWED_DELAY, CELLS_PER_DEGREE
from cellpulse.functions.geo import WORLD_BOUNDS, BoundingBox
from cellpulse.functions.text import tokens
from cellpulse.functions.times import to_micros
from cellpulse.sources import schemas
from cellpulse.sources.tables import Source


def read_posts(
    spark: SparkSession, source: Source, streaming: bool = False
) -> DataFrame:
    """Read posts from a raw source as a batch or streaming DataFrame."""
    read = source.stream if streaming else source.read
    return project_geo(read(spark, schemas.RAW_POSTS))


def project_geo(
    raw_posts: DataFrame,
    id_col: str = "id",
    lat_col: str = "geo.latitude",
    lng_col: str = "geo.longitude",
) -> DataFrame:
    """Project raw rows to posts, nulling both coordinates if either is null, NaN or out of range."""
    has_valid_coords = WORLD_BOUNDS.holds(col(lat_col), col(lng_col))
    return raw_posts.select(
        col(id_col).alias("post_id"),
        "created_at",
        "received_at",
        "text",
        when(has_valid_coords, col(lat_col)).alias("lat"),
        when(has_valid_coords, col(lng_col)).alias("lng"),
    )


def filter_keywords(posts: DataFrame, keywords: Iterable[str] = ()) -> DataFrame:
    """Keep posts with any keyword as a whole token, ignoring case. Keep all if none are given."""
    if isinstance(keywords, str):
        raise TypeError("keywords must be a collection of words, not one string")
    normalized_keywords = [lower(lit(keyword)) for keyword in dict.fromkeys(keywords)]
    if not normalized_keywords:
        return posts
    return posts.filter(arrays_overlap(tokens("text"), array(*normalized_keywords)))


def filter_bbox(
    posts: DataFrame,
    bbox: BoundingBox = WORLD_BOUNDS,
    lat_col: str = "lat",
    lng_col: str = "lng",
) -> DataFrame:
    """Keep rows inside `bbox`, inclusive. `WORLD_BOUNDS` also keeps rows without coordinates."""
    if bbox == WORLD_BOUNDS:
        return posts
    return posts.filter(bbox.holds(col(lat_col), col(lng_col)))


def assign_cell(
    posts: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Add the grid cell columns `cell_lat` and `cell_lng`, null for posts without coordinates."""
    scale = lit(float(cells_per_degree))
    return posts.withColumns(
        {"cell_lat": floor(col("lat") * scale), "cell_lng": floor(col("lng") * scale)}
    )


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Drop posts or groups that have no grid cell."""
    return df.filter(col("cell_lat").isNotNull())


def assign_located_cells(
    posts: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Drop posts without coordinates and assign a grid cell to the rest."""
    return assign_cell(posts.filter(col("lat").isNotNull()), cells_per_degree)


def delay_micros() -> Column:
    """Return the arrival delay in microseconds, negative if the producer's clock was ahead."""
    return unix_micros("received_at") - unix_micros("created_at")


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether a post's arrival delay exceeds `allowed_delay`."""
    return delay_micros() > to_micros(allowed_delay)


def deduplicate_posts(
    posts: DataFrame, order_cols: Sequence[str] = ("received_at",)
) -> DataFrame:
    """Keep the first row for each `post_id`, ordered by `order_cols`.

    In batch mode, duplicates are pre-aggregated before the shuffle. In streaming mode, every ID
    stays in the state store, so arbitrarily late duplicates are detected at a per-batch cost that
    does not grow.
    """
    if posts.isStreaming:
        partitioned = posts.repartition("post_id")
        deduplicated = partitioned.mapInArrow(
            lambda batches: _deduplicate_batches(batches, order_cols), posts.schema
        )
        return deduplicated.dropDuplicates(["post_id"])
    payload = struct(*(name for name in posts.columns if name != "post_id"))
    first_rows = posts.groupBy("post_id").agg(
        min_by(payload, struct(*order_cols)).alias("delivery")
    )
    return first_rows.select("post_id", "delivery.*").select(*posts.columns)


def _deduplicate_batches(
    batches: Iterable[pa.RecordBatch], order_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each `post_id` in a partition, ordered by `order_cols`.

    `dropDuplicates` would keep an arbitrary row within a micro-batch, and streams cannot be sorted.
    """
    if batches := list(batches):
        table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in order_cols]
        )
        yield from table.take(
            np.unique(table["post_id"], return_index=True)[1]
        ).to_batches()
