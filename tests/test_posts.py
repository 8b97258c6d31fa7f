import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cellpulse.functions.geo import CELL_COLUMNS, BoundingBox
from cellpulse.functions.times import SlidingWindow, utc_day, week_start
from cellpulse.operators import posts as ops
from cellpulse.operators import windows
from cellpulse.sources.tables import Source
from tests.comparison import assert_same_rows
from tests.samples import (
    SHORT_TRACE,
    make_edge_case_posts,
    make_cells_df,
    make_post,
    make_posts_df,
    make_raw_table,
    collect_sorted_rows,
)


def test_keywords_match_whole_tokens_case_insensitively(spark):
    texts = ["#RAIN!", "rain_day", "rainy", "cafe", "CAFÉ rain", None]
    posts = make_posts_df(
        spark, (make_post(i, 0, text=text) for i, text in enumerate(texts))
    )
    assert collect_sorted_rows(
        ops.filter_keywords(posts, ["Rain", "café"]), "post_id"
    ) == [(0,), (1,), (4,)]
    assert ops.filter_keywords(posts, ["", "#rain", "café rain", "r.in"]).count() == 0
    assert ops.filter_keywords(posts).count() == len(texts)
    with pytest.raises(TypeError):
        ops.filter_keywords(posts, "rain")


def test_bbox_filter_is_inclusive_and_default_keeps_null_locations(spark):
    locations = [(20.0, -60.0), (50.0, 10.0), (10.0, 50.0), (50.00001, 0.0), None]
    posts = make_posts_df(
        spark, (make_post(i, 0, location) for i, location in enumerate(locations))
    )
    assert collect_sorted_rows(
        ops.filter_bbox(posts, BoundingBox(-60, 20, 10, 50)), "post_id"
    ) == [(0,), (1,)]
    assert ops.filter_bbox(posts).count() == len(locations)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    windowed = windows.explode_windows(
        make_posts_df(spark, [make_post(1, 1.0), make_post(2, 2.0)])
    )
    assert collect_sorted_rows(windowed, "post_id", "window_end") == [
        (1, 2),
        (1, 4),
        (1, 6),
        (2, 4),
        (2, 6),
    ]


@pytest.mark.parametrize("seconds", [(4, 4, 0), (45, 2, 1), (0.7, 0.3, 0.1)])
def test_custom_window_summaries_match_spark_builtin_windows(spark, seconds):
    window = SlidingWindow(*(timedelta(seconds=s) for s in seconds))
    cells = make_cells_df(spark, make_edge_case_posts(150))
    expected = windows.summarize_cells(
        windows.explode_windows(cells, window).groupBy("window_end", *CELL_COLUMNS)
    )
    summaries = windows.summarize_windows(cells, window)
    assert_same_rows(summaries.drop("window_start", "texts"), expected.drop("texts"))


def test_null_locations_count_as_one_group(spark):
    counts = windows.window_key_count(
        ops.assign_cell(make_posts_df(spark, SHORT_TRACE))
    )
    assert collect_sorted_rows(counts) == [(2, 2), (4, 3), (6, 3), (22, 1), (24, 1)]


def test_suppresses_only_centroids_exactly_at_origin(spark):
    cells = make_cells_df(
        spark, [make_post(1, 0, (0.0, -0.0)), make_post(2, 0, (0.0, 10.0))]
    )
    filtered = windows.suppress_origin(windows.summarize_windows(cells))
    assert set(collect_sorted_rows(filtered, "lat", "lng")) == {(0.0, 10.0)}


def test_days_and_weeks_are_utc(spark):
    day = 86_400
    posts = make_posts_df(spark, [make_post(1, -day - 0.000001), make_post(2, -day)])
    periods = posts.select(
        utc_day("received_at").cast("string").alias("day"),
        week_start("received_at").alias("week"),
    )
    assert collect_sorted_rows(periods) == [
        ("2024-02-25", -8 * day),
        ("2024-02-26", -day),
    ]


@pytest.mark.parametrize("format", ["json", "orc"])
def test_read_posts_is_consistent_across_formats(spark, tmp_path, format):
    pq.write_table(make_raw_table(SHORT_TRACE), tmp_path / "raw.parquet")
    raw = spark.read.parquet(str(tmp_path / "raw.parquet")).withColumn(
        "unknown", lit(1)
    )
    raw.write.format(format).save(str(tmp_path / format))
    actual = ops.read_posts(spark, Source(str(tmp_path / format), format))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        make_posts_df(spark, SHORT_TRACE)
    )
