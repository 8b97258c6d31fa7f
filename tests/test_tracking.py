from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.operators import lifetimes
from cellpulse.operators.feed import build_feed_messages
from cellpulse.operators.tracking import (
    cell_snapshots,
    cell_updates,
    to_single_entries,
    split_into_blocks,
    replay_windows,
)
from cellpulse.operators.windows import suppress_origin
from tests.comparison import assert_same_rows
from tests.samples import (
    SHORT_TRACE,
    make_edge_case_posts,
    make_cells_df,
    make_post,
    collect_sorted_rows,
)


def test_short_trace_emits_expected_messages(spark, models):
    messages = build_feed_messages(
        cell_updates(replay_windows(make_cells_df(spark, SHORT_TRACE))), models
    )
    summaries = collect_sorted_rows(
        messages.filter("channel = 'tweets'"), "emit_ts", "post_id", "message"
    )
    cell = "250330.0:1215654.0"
    good = " good game"
    bad = " bad rain"
    both = bad + good
    assert summaries == [
        (2, 1, f"{cell}:25.03301:121.56541:1\t{good}\tsport\tpositive"),
        (2, 2, f"{cell}:25.03302:121.56542:2\t{both}\tsport\tnegative"),
        (
            4,
            1,
            f"{cell}:25.03301666666667:121.56541666666668:3\t{good}{both}\tsport\tpositive",
        ),
        (4, 2, f"{cell}:25.03302:121.56542:4\t{both}{both}\tsport\tnegative"),
        (
            6,
            2,
            f"{cell}:25.033022:121.56542200000001:5\t{bad}{both}{both}\tweather\tnegative",
        ),
        (12, None, "0.0:0.0:0.0:0.0:0\t\tsport\tunknown"),
        (12, None, f"{cell}:0.0:0.0:0\t\tsport\tunknown"),
        (22, 5, "-1.0:-1.0:-5.0E-5:-5.0E-5:1\t south west\tsport\tunknown"),
        (24, 5, "-1.0:-1.0:-5.0E-5:-5.0E-5:2\t south west south west\tsport\tunknown"),
        (30, None, "-1.0:-1.0:0.0:0.0:0\t\tsport\tunknown"),
    ]
    points = collect_sorted_rows(
        messages.filter("channel = 'ori_tweets'"), "emit_ts", "post_id", "message"
    )
    assert len(points) == 9
    assert {(2, 1, "25.03301:121.56541"), (4, 4, "0.0:0.0")} < set(points)


@pytest.mark.parametrize(
    ("seconds", "counts"),
    [
        ([0, 5.999999], [(0, 1), (5.999999, 2), (11.999999, 0)]),
        ([0, 6], [(0, 1), (6, 0), (6, 1), (12, 0)]),
        ([0, 4, 7], [(0, 1), (4, 2), (7, 2), (13, 0)]),
        ([24.001, 30.001], [(24.001, 1), (30.001, 0), (30.001, 1), (36.001, 0)]),
    ],
)
def test_entry_expires_at_exactly_six_seconds(spark, seconds, counts):
    cells = make_cells_df(
        spark, (make_post(i, second) for i, second in enumerate(seconds))
    )
    assert (
        collect_sorted_rows(cell_updates(to_single_entries(cells)), "emit_ts", "n")
        == counts
    )
    expected_tombstones = [(second,) for second, n in counts if n == 0]
    assert (
        collect_sorted_rows(lifetimes.cell_tombstones(cells), "tombstone_at")
        == expected_tombstones
    )


def test_entries_with_same_timestamp_apply_in_id_order(spark):
    cells = make_cells_df(
        spark,
        [
            make_post(9, 0, text="b"),
            make_post(2, 0, text="a"),
            make_post(9, 0, text="b"),
        ],
    )
    updates = cell_updates(to_single_entries(cells)).filter("n > 0")
    expected = [(1, 2, " a"), (2, 9, " b a"), (3, 9, " b b a")]
    assert collect_sorted_rows(updates, "n", "post_id", "text") == expected


@pytest.mark.parametrize("seconds", [1, 7, 3600])
def test_updates_are_independent_of_slice_length(spark, seconds):
    entries = to_single_entries(make_cells_df(spark, make_edge_case_posts(300)))
    sliced_updates = cell_updates(entries, step=timedelta(seconds=seconds))
    assert_same_rows(sliced_updates.drop("texts"), cell_updates(entries).drop("texts"))


def test_skewed_slice_is_spread_across_all_partitions(spark):
    hot_cell_posts = [make_post(i, i / 1000, text=str(i)) for i in range(200)]
    entries = to_single_entries(
        make_cells_df(spark, [*make_edge_case_posts(200), *hot_cell_posts])
    )
    block_updates = cell_updates(entries, block_size=7)
    assert_same_rows(block_updates.drop("texts"), cell_updates(entries).drop("texts"))
    partition_ids = block_updates.filter("n > 50").selectExpr(
        "spark_partition_id() AS task"
    )
    assert len(set(collect_sorted_rows(partition_ids))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_conflation_keeps_all_points_and_last_summary_per_timestamp(spark, block_size):
    entries = replay_windows(make_cells_df(spark, make_edge_case_posts(200)))
    columns = ("emit_ts", *CELL_COLUMNS, "n", "text")
    all_updates = cell_updates(entries)
    conflated = cell_updates(entries, conflate=True, block_size=block_size)
    last_by_key = {
        row[:3]: row
        for row in collect_sorted_rows(suppress_origin(all_updates), *columns)
    }
    assert collect_sorted_rows(suppress_origin(conflated), *columns) == sorted(
        last_by_key.values()
    )
    points = (
        collect_sorted_rows(df.dropna(subset="post_id"), "emit_ts", "post_id")
        for df in (conflated, all_updates)
    )
    assert next(points) == next(points)


def test_blocks_exclude_expired_entries(spark):
    entries_expr = "transform(sequence(9, 0, -1), second -> struct(second * 1000000L AS at)) AS entries"
    slices = spark.range(1).selectExpr(
        "0 AS cell_lat",
        "0 AS cell_lng",
        entries_expr,
        "7 AS own",
        "array(1L) AS expiries",
    )
    blocks = split_into_blocks(slices, timedelta(seconds=3), 3)
    seconds_expr = "transform(entries.at, at -> at DIV 1000000) AS seconds"
    assert collect_sorted_rows(blocks.selectExpr(seconds_expr, "own", "expiries")) == [
        ([3, 2, 1], 1, []),
        ([6, 5, 4, 3, 2], 3, []),
        ([9, 8, 7, 6, 5], 3, [1]),
    ]

    same_timestamp_df = slices.withColumn(
        "entries", expr("array_repeat(entries[0], 10)")
    )
    blocks = split_into_blocks(
        same_timestamp_df, timedelta(seconds=3), 3, conflate=True
    )
    assert collect_sorted_rows(blocks.selectExpr("skipped", "size(entries) AS n")) == [
        (0, 10),
        (3, 3),
        (6, 1),
    ]


def test_snapshots_include_current_posts_and_exclude_expired_posts(spark):
    seconds_by_text = {"gone": 54, "old": 54.000001, "new": 60, "future": 60.000001}
    cells = make_cells_df(
        spark,
        (make_post(1, second, text=text) for text, second in seconds_by_text.items()),
    )
    assert collect_sorted_rows(cell_snapshots(cells), "as_of", "text") == [
        (60, " new old")
    ]


def test_frequent_snapshots_include_post_until_expiry(spark):
    snapshots = cell_snapshots(
        make_cells_df(spark, [make_post(1, 2)]), every=timedelta(seconds=2)
    )
    assert collect_sorted_rows(snapshots, "as_of") == [(2,), (4,), (6,)]


def test_running_centroid_returns_to_exactly_zero(spark):
    locations = [(0.00004, 0.00007), (0.000011, 0.00003), (0.0, 0.0)]
    cells = make_cells_df(
        spark,
        (make_post(1, 4 * i * i, location) for i, location in enumerate(locations)),
    )
    tracked = collect_sorted_rows(
        lifetimes.track_cells(cells, [6]), "received_at", "n", "lat", "lng"
    )
    assert tracked[-1] == (16, 1, 0.0, 0.0)


def test_thousands_of_duplicate_posts_are_counted_individually(spark):
    tracked = lifetimes.track_cells(make_cells_df(spark, [make_post(1, 0)] * 3000), [6])
    assert collect_sorted_rows(tracked, "n") == [(n,) for n in range(1, 3001)]
