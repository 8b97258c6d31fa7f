"""Track per-cell state with TTL expiry and emit an update for every change.

An entry is a located post with the `emit_ts` at which it is added to its cell. It expires after
`ttl`, so a cell's updates within a time slice depend only on the entries in that slice and the
preceding `ttl`. Tracking is therefore the same sliding-window aggregation in batch and streaming
mode. Hot cells are distributed across tasks by slice, and in streaming mode the watermark emits
slices in order and evicts their state.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
    unix_micros,
)

from cellpulse.defaults import TTL, WINDOW
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.text import concat_texts
from cellpulse.functions.times import (
    MICROSECOND,
    MINUTE,
    SlidingWindow,
    to_micros,
    shift_timestamp,
)
from cellpulse.operators.windows import explode_windows, summarize_cells, with_window

# Tiebreakers for entries with the same `emit_ts`.
ENTRY_ORDER = ("post_id", "received_at")

# Slice length for stored posts. Longer slices duplicate fewer entries and shorter ones reduce
# latency; the result is the same.
BULK_SLICE = timedelta(seconds=30)

# Slices end one watermark tick after a step boundary, so entries on it are emitted immediately.
_SLICE_OFFSET = timedelta(milliseconds=1)

# Maximum number of summaries from one slice that a task computes as a single block.
BLOCK_SIZE = 64

# Binary search of `entries` (newest first) for the oldest entry live as of the one at `index`.
_OLDEST_LIVE_INDEX_EXPR = """aggregate(
  sequence(int(log2(size(entries))), 0, -1),
  {index},
  (found, bit) -> if(
    get(entries, found + shiftleft(1, bit)).at > get(entries, {index}).at - {ttl},
    found + shiftleft(1, bit),
    found))"""

# Timestamps before `end` at which the cell becomes empty: an entry expires with no newer one live.
_EXPIRIES_EXPR = """transform(
  filter(entries, (entry, i) ->
    entry.at + {ttl} < {end} AND entry.at + {ttl} <= coalesce(get(entries, i - 1).at, {end})),
  entry -> entry.at + {ttl})"""

# State changes caused by the first `own` elements of `entries` and by `expiries`. After a change,
# the `n` entries starting at index `newest` are live. Means are printed at full precision, so the
# summation order must be deterministic.
_CHANGES_EXPR = """concat(
  transform(
    transform(slice(entries, 1, own), (entry, i) -> if(
      {conflate} AND entry.at = if(i = 0, newer_at, entries[i - 1].at),
      NULL,
      {oldest_live} - i + 1)),
    (n, i) -> struct(
      entries[i].at AS at, i AS newest, n,
      aggregate(slice(entries, i + 1, n).lat, 0D, (total, x) -> total + x) / n AS lat,
      aggregate(slice(entries, i + 1, n).lng, 0D, (total, x) -> total + x) / n AS lng)),
  transform(expiries, at -> struct(at, NULL AS newest, 0 AS n, 0D AS lat, 0D AS lng)))"""


def replay_windows(cells: DataFrame, window: SlidingWindow = WINDOW) -> DataFrame:
    """Create one entry per post and containing window, with the window end as `emit_ts`."""
    return explode_windows(cells, window).withColumnRenamed("window_end", "emit_ts")


def to_single_entries(cells: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Create one entry per post, with `time_col` as `emit_ts`."""
    return cells.withColumn("emit_ts", col(time_col))


def cell_updates(
    entries: DataFrame,
    ttl: timedelta = TTL,
    order_cols: Sequence[str] = ENTRY_ORDER,
    step: timedelta = BULK_SLICE,
    conflate: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Emit an updated cell summary for every entry, and a tombstone whenever a cell becomes empty.

    Rows have `emit_ts`, the cell columns, the entry's `post_id`, `post_lat` and `post_lng`, and a
    summary of the live entries up to that one: `n`, `lat`, `lng`, `texts` (newest first) and the
    concatenated `text`. A tombstone is emitted `ttl` after a cell's last entry, with no post,
    `n` = 0, position (0, 0) and empty text. `step` is the slice length.

    Every summary repeats its cell's live texts, so the output is quadratic in a cell's post rate.
    Slices with more than `block_size` entries are therefore distributed across tasks in blocks.
    `conflate` keeps the output linear by summarizing only the last visible change per cell and
    `emit_ts`. Earlier entries then have a null summary, and earlier tombstones are dropped.
    """
    entry = struct(
        unix_micros("emit_ts").alias("at"), *order_cols, "lat", "lng", "text"
    )
    slice_window = SlidingWindow(step + ttl, step, _SLICE_OFFSET)
    slices = (
        with_window(entries, slice_window, "emit_ts")
        .groupBy("window", *CELL_COLUMNS)
        .agg(sort_array(collect_list(entry), asc=False).alias("entries"))
    )
    slice_end = "unix_micros(window.end)"
    expiries = _EXPIRIES_EXPR.format(end=slice_end, ttl=to_micros(ttl))
    if conflate:
        expiries = f"array_except({expiries}, filter(entries, e -> e.lat <> 0 OR e.lng <> 0).at)"
    slices = slices.selectExpr(
        *CELL_COLUMNS,
        "entries",
        f"size(filter(entries.at, at -> at >= {slice_end} - {to_micros(step)})) AS own",
        "bigint(NULL) AS newer_at",
        f"{expiries} AS expiries",
    )
    oldest_live_index = _OLDEST_LIVE_INDEX_EXPR.format(index="i", ttl=to_micros(ttl))
    changes = _CHANGES_EXPR.format(conflate=conflate, oldest_live=oldest_live_index)
    # Slice the texts after the explode so that no row holds the texts of more than one summary.
    return (
        _split_skewed_slices(slices, ttl, block_size, conflate)
        .withColumn("changes", expr(changes))
        .selectExpr(*CELL_COLUMNS, "entries", "inline_outer(changes)")
        .filter("at IS NOT NULL")
        .selectExpr(
            "timestamp_micros(at) AS emit_ts",
            *CELL_COLUMNS,
            "bigint(n) AS n",
            "get(entries, newest).post_id AS post_id",
            "get(entries, newest).lat AS post_lat",
            "get(entries, newest).lng AS post_lng",
            "lat",
            "lng",
            "slice(entries, coalesce(newest, 0) + 1, n).text AS texts",
        )
        .withColumn("text", concat_texts("texts"))
    )


def _split_skewed_slices(
    slices: DataFrame, ttl: timedelta, block_size: int, conflate: bool
) -> DataFrame:
    """Split oversized slices into blocks and repartition the blocks across tasks."""
    partition_keys = (*CELL_COLUMNS, expr("get(entries, 0).at"), "skipped")
    if slices.isStreaming:
        # A separate branch for small slices would duplicate all of the streaming state.
        return split_into_blocks(slices, ttl, block_size, conflate).repartition(
            *partition_keys
        )
    # Blocks are small but compute-heavy, so set the partition count to stop AQE coalescing them.
    n_partitions = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = size("entries") > block_size
    blocks = split_into_blocks(
        slices.filter(is_skewed), ttl, block_size, conflate
    ).repartition(n_partitions, *partition_keys)
    return slices.filter(~is_skewed).unionByName(blocks.drop("skipped"))


def split_into_blocks(
    slices: DataFrame, ttl: timedelta, block_size: int, conflate: bool = False
) -> DataFrame:
    """Split each slice into blocks of up to `block_size` `own` entries plus older ones still live.

    With `conflate`, a block whose entries all share the previous block's last timestamp produces
    no summaries, so it omits the older entries.
    """
    last_index = f"least(own, skipped + {block_size}) - 1"
    oldest_live_index = _OLDEST_LIVE_INDEX_EXPR.format(
        index=last_index, ttl=to_micros(ttl)
    )
    if conflate:
        same_timestamp = f"get(entries, skipped - 1).at = get(entries, {last_index}).at"
        oldest_live_index = f"if({same_timestamp}, {last_index}, {oldest_live_index})"
    block_offsets = f"sequence(0, greatest(own - 1, 0), {block_size})"
    entry_count = f"{oldest_live_index} - skipped + 1"
    ranges = f"transform({block_offsets}, skipped -> struct(skipped, {entry_count} AS count))"
    return (
        slices.withColumn("ranges", expr(ranges))
        .selectExpr("*", "inline_outer(ranges)")
        .selectExpr(
            *CELL_COLUMNS,
            "skipped",
            "slice(entries, skipped + 1, count) AS entries",
            f"least(own - skipped, {block_size}) AS own",
            "get(entries, skipped - 1).at AS newer_at",
            "if(skipped = 0, expiries, array()) AS expiries",
        )
    )


def expire_entries(
    entries: DataFrame, as_of: Column, ttl: timedelta = TTL
) -> DataFrame:
    """Keep the entries that are live at `as_of`: already emitted and less than `ttl` old."""
    emit_ts = col("emit_ts")
    return entries.filter((emit_ts <= as_of) & (emit_ts > shift_timestamp(as_of, -ttl)))


def cell_snapshots(
    cells: DataFrame, every: timedelta = MINUTE, ttl: timedelta = TTL
) -> DataFrame:
    """Summarize each cell's live entries at each snapshot time `as_of`, a multiple of `every`."""
    # Each window ends one microsecond after its `as_of` to include posts at exactly that time.
    windowed = explode_windows(
        to_single_entries(cells), SlidingWindow(max(ttl, every), every, MICROSECOND)
    )
    with_as_of = windowed.withColumn(
        "as_of", shift_timestamp("window_end", -MICROSECOND)
    )
    return summarize_cells(
        expire_entries(with_as_of, col("as_of"), ttl).groupBy("as_of", *CELL_COLUMNS)
    )
