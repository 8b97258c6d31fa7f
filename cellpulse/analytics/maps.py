"""Map layers: heatmap tiles, sampled points and activity centres."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from cellpulse.functions.geo import AREA_COLUMNS, CELL_COLUMNS
from cellpulse.functions.numbers import floor_div
from cellpulse.functions.times import HOUR, period_start
from cellpulse.operators.ordered import top_per_group
from cellpulse.operators.posts import deduplicate_posts
from cellpulse.operators.windows import cell_centroid, cell_count


def heatmap_pyramid(cells: DataFrame, levels: int = 5) -> DataFrame:
    """Compute each tile's post count, cell count and centroid. Tiles are 10 ** level cells wide."""
    totals = cells.groupBy(*CELL_COLUMNS).agg(
        cell_count(), F.sum("lat").alias("lat_sum"), F.sum("lng").alias("lng_sum")
    )
    tiles = (
        struct(
            lit(level).alias("level"),
            floor_div(col("cell_lat"), 10**level).alias("tile_lat"),
            floor_div(col("cell_lng"), 10**level).alias("tile_lng"),
        )
        for level in range(levels)
    )
    return (
        totals.select("*", inline(array(*tiles)))
        .groupBy("level", "tile_lat", "tile_lng")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_cells"),
            (F.sum("lat_sum") / F.sum("n")).alias("lat"),
            (F.sum("lng_sum") / F.sum("n")).alias("lng"),
        )
    )


def sample_map_points(
    posts: DataFrame, max_per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `max_per_group` geotagged posts per hour and one-degree area.

    Posts are deduplicated to their first delivery and selected by a hash of their id, so the sample
    is uniform and deterministic for a given input and `seed`. Weights sum to the group totals.
    """
    points = deduplicate_posts(posts.select("post_id", "received_at", "lat", "lng"))
    points = points.filter(col("lat").isNotNull()).select(
        "post_id",
        period_start("received_at", HOUR).alias("hour_start"),
        floor("lat").alias("area_lat"),
        floor("lng").alias("area_lng"),
        "lat",
        "lng",
    )
    group_keys = ["hour_start", *AREA_COLUMNS]
    sampled = top_per_group(
        points, group_keys, [xxhash64("post_id", lit(seed)), "post_id"], max_per_group
    )
    weight = col("n") / least("n", lit(max_per_group))
    group_sizes = points.groupBy(*group_keys).agg(cell_count())
    return sampled.join(group_sizes, group_keys).select(
        *points.columns, weight.alias("weight")
    )


def activity_centres(
    posts: DataFrame, k: int = 32, max_iterations: int = 10
) -> DataFrame:
    """Cluster geotagged posts by k-means on raw degrees, returning `k` centres and their sizes `n`.

    Centres are initialized from the densest one-degree areas, so no seed is needed. Each iteration
    is a single pass with map-side aggregation; only the `k` centres are collected to the driver.
    """
    points = posts.filter(col("lat").isNotNull()).select("lat", "lng").persist()
    try:
        areas = points.groupBy(
            floor("lat").alias("area_lat"), floor("lng").alias("area_lng")
        )
        top_areas = (
            areas.agg(*cell_centroid(), cell_count())
            .orderBy(desc("n"), *AREA_COLUMNS)
            .take(k)
        )
        centres = np.array([(area.lat, area.lng) for area in top_areas]).reshape(-1, 2)
        sizes = np.array([area.n for area in top_areas], np.int64)
        for _ in range(max_iterations if top_areas else 0):
            previous_centres, sizes = centres.copy(), np.zeros_like(sizes)
            for centre_index, n, lat_sum, lng_sum in _aggregate_by_nearest_centre(
                points, previous_centres
            ).collect():
                centres[centre_index], sizes[centre_index] = (
                    lat_sum / n,
                    lng_sum / n,
                ), n
            if np.array_equal(centres, previous_centres):
                break
    finally:
        points.unpersist()
    centre_ids = np.arange(1, len(centres) + 1, dtype=np.int32)
    result = pa.table([centre_ids, *centres.T, sizes], ["centre", "lat", "lng", "n"])
    return posts.sparkSession.createDataFrame(result)


def _aggregate_by_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Count points and sum their coordinates by nearest centre, breaking ties by lowest index.

    Uses `mapInArrow` because an expression with literal centres would be recompiled each iteration.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat, lng = (column.to_numpy() for column in batch.columns)
            squared_distances = (lat[:, None] - centres[:, 0]) ** 2 + (
                lng[:, None] - centres[:, 1]
            ) ** 2
            centre_indices, assignments = np.unique(
                squared_distances.argmin(axis=1), return_inverse=True
            )
            totals = [np.bincount(assignments, weights) for weights in (None, lat, lng)]
            yield pa.record_batch(
                [centre_indices, *totals], ["centre", "n", "lat", "lng"]
            )

    partial_totals = points.mapInArrow(
        aggregate_batches, "centre bigint, n bigint, lat double, lng double"
    )
    return partial_totals.groupBy("centre").sum("n", "lat", "lng")
