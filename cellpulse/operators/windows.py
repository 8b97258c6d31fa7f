"""Sliding-window aggregations per grid cell.

Hot cells are distributed across tasks by window. Posts are collected into arrays only when the
output must include every post for a cell and window.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from cellpulse.defaults import WINDOW
from cellpulse.functions.geo import CELL_COLUMNS, is_at_origin
from cellpulse.functions.numbers import floor_div
from cellpulse.functions.text import concat_texts
from cellpulse.functions.times import SlidingWindow, to_micros

# Sort orders for posts. The first column of each is the timestamp used for windows and cell state.
ARRIVAL_ORDER = ("received_at", "post_id")
EVENT_TIME_ORDER = ("created_at", "post_id", "received_at")

_WINDOWS_PER_STRETCH = 8

# Summaries of the non-empty windows that end within the last `step` of a slice.
_SLICE_SUMMARIES_EXPR = """transform(
  transform(
    array_distinct(flatten(transform(posts._age, age -> sequence(
      greatest(age + {slide} - {length} - 1, 0) DIV {slide},
      (least(age, {step}) - 1) DIV {slide})))),
    back -> struct(back, filter(posts, post ->
      post._age > back * {slide} AND post._age <= back * {slide} + {length}) AS held)),
  w -> struct(
    timestamp_micros(slice_end - w.back * {slide} - {length}) AS window_start,
    timestamp_micros(slice_end - w.back * {slide}) AS window_end,
    bigint(size(w.held)) AS n,
    aggregate(reverse(w.held.lat), 0D, (total, x) -> total + x) / size(w.held) AS lat,
    aggregate(reverse(w.held.lng), 0D, (total, x) -> total + x) / size(w.held) AS lng,
    w.held.text AS texts))"""


def cell_count() -> Column:
    """Return the aggregate `n`: a group's post count, including duplicates."""
    return count("*").alias("n")


def cell_centroid() -> list[Column]:
    """Return the aggregates `lat` and `lng`: a group's mean coordinates."""
    return [avg("lat").alias("lat"), avg("lng").alias("lng")]


def cell_texts(order_cols: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Return the aggregate `texts`: an array of a group's texts, newest first."""
    return sort_array(collect_list(struct(*order_cols, "text")), asc=False)[
        "text"
    ].alias("texts")


def summarize_cells(
    groups: GroupedData, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Aggregate each group of posts into `n`, `lat`, `lng`, `texts` and the concatenated `text`."""
    summaries = groups.agg(cell_count(), *cell_centroid(), cell_texts(order_cols))
    return summaries.withColumn("text", concat_texts("texts"))


def _group_by_window_and_cell(
    cells: DataFrame, window: SlidingWindow, time_col: str
) -> GroupedData:
    """Group by window and cell for collect-style aggregates, which do not shrink before a shuffle.

    In batch mode, a post is shuffled once per bucket of consecutive windows (`stretch`) and only
    then exploded into individual windows. Streaming state must be partitioned by the window itself.
    """
    if cells.isStreaming:
        return cells.groupBy(window.over(time_col), *CELL_COLUMNS)
    first_window, last_window = window.numbers_holding(time_col)
    buckets = sequence(
        *(
            floor_div(number, _WINDOWS_PER_STRETCH)
            for number in (first_window, last_window)
        )
    )
    partitioned = cells.withColumn("stretch", explode(buckets)).repartition(
        *CELL_COLUMNS, "stretch"
    )

    bucket_start = col("stretch") * _WINDOWS_PER_STRETCH
    bucket_end = bucket_start + (_WINDOWS_PER_STRETCH - 1)
    window_numbers = sequence(
        greatest(first_window, bucket_start), least(last_window, bucket_end)
    )
    exploded = partitioned.withColumn("number", explode(window_numbers))
    return exploded.groupBy(
        window.bounds(col("number")).alias("window"), *CELL_COLUMNS, "stretch"
    )


def summarize_windows(
    cells: DataFrame,
    window: SlidingWindow = WINDOW,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
    step: timedelta = timedelta(0),
) -> DataFrame:
    """Summarize each cell in each window, from `window_start` to `window_end`.

    If `step` spans several slides, a streaming query emits that many windows at once and stores
    each post once for all of them, which is cheaper for a backlog. The summaries are the same.
    """
    if cells.isStreaming and (n_slides := step // window.slide) > 1:
        return _summarize_slices(cells, window, order_cols, n_slides * window.slide)
    summaries = summarize_cells(
        _group_by_window_and_cell(cells, window, order_cols[0]), order_cols
    )
    bounds = "window.start AS window_start", "window.end AS window_end"
    return summaries.selectExpr(*bounds, "*").drop("window", "stretch")


def _summarize_slices(
    cells: DataFrame, window: SlidingWindow, order_cols: Sequence[str], step: timedelta
) -> DataFrame:
    slice_window = SlidingWindow(
        step + window.length - window.slide, step, window.phase
    )
    posts = sort_array(
        collect_list(struct(*order_cols, "text", "lat", "lng")), asc=False
    )
    slices = cells.groupBy(slice_window.over(order_cols[0]), *CELL_COLUMNS).agg(
        posts.alias("posts")
    )
    slice_end = unix_micros("window.end")
    posts_with_age = transform(
        "posts",
        lambda p: p.withField("_age", slice_end - unix_micros(p[order_cols[0]])),
    )
    durations = {
        "slide": to_micros(window.slide),
        "length": to_micros(window.length),
        "step": to_micros(step),
    }
    return (
        slices.select(
            *CELL_COLUMNS, slice_end.alias("slice_end"), posts_with_age.alias("posts")
        )
        .selectExpr(
            *CELL_COLUMNS, f"inline_outer({_SLICE_SUMMARIES_EXPR.format(**durations)})"
        )
        .select("window_start", "window_end", *CELL_COLUMNS, "n", "lat", "lng", "texts")
        .withColumn("text", concat_texts("texts"))
    )


def suppress_origin(summaries: DataFrame) -> DataFrame:
    """Drop summaries whose centroid is exactly (0, 0), except tombstones."""
    return summaries.filter(~is_at_origin())


def explode_windows(
    posts: DataFrame, window: SlidingWindow = WINDOW, time_col: str = "received_at"
) -> DataFrame:
    """Explode each post into one row per window containing `time_col`, adding `window_end`."""
    windowed = with_window(posts, window, time_col)
    return windowed.select(*posts.columns, col("window.end").alias("window_end"))


def with_window(df: DataFrame, window: SlidingWindow, time_col: str) -> DataFrame:
    """Explode each row into one row per window containing `time_col`, adding a `window` column.

    Only streaming needs Spark's built-in window expression. In batch mode, it would prevent shuffle
    reuse between two consumers of the result.
    """
    if df.isStreaming:
        return df.select("*", window.over(time_col))
    exploded = df.withColumn(
        "window", explode(sequence(*window.numbers_holding(time_col)))
    )
    return exploded.withColumn("window", window.bounds(col("window")))


def window_collect(cells: DataFrame, window: SlidingWindow = WINDOW) -> DataFrame:
    """Return one row per window and cell with its count `n` and its `members`, oldest first.

    Posts without coordinates form one extra group per window, with a count but no members.
    """
    member = when(
        col("cell_lat").isNotNull(), struct(*ARRIVAL_ORDER, "lat", "lng", "text")
    )
    groups = _group_by_window_and_cell(cells, window, "received_at").agg(
        cell_count(), sort_array(collect_list(member)).alias("members")
    )
    return groups.select(
        col("window.end").alias("window_end"), *CELL_COLUMNS, "n", "members"
    )


def explode_members(groups: DataFrame) -> DataFrame:
    """Explode `members` into rows with a 1-based `position`. Groups without members keep one row."""
    group_cols = [name for name in groups.columns if name != "members"]
    members = groups.select(
        *group_cols, posexplode_outer("members").alias("index", "member")
    )
    position = (col("index") + 1).cast("long").alias("position")
    return members.select(*group_cols, position, "member.*")


def window_key_count(cells: DataFrame, window: SlidingWindow = WINDOW) -> DataFrame:
    """Count active cells per `window_end` as `n_groups`, plus one if any posts lack coordinates."""
    groups = cells.groupBy(window.over("received_at"), *CELL_COLUMNS).count()
    group_counts = groups.groupBy("window").agg(count("*").alias("n_groups"))
    return group_counts.select(col("window.end").alias("window_end"), "n_groups")
