"""Peak activity and surge detection by cell, area and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from cellpulse.defaults import TTL, WINDOW
from cellpulse.functions.geo import AREA_COLUMNS, CELL_COLUMNS, area_of_cell
from cellpulse.functions.times import (
    HOUR,
    MINUTE,
    SlidingWindow,
    to_interval_string,
    to_micros,
    period_number,
    period_start,
    shift_timestamp,
)
from cellpulse.operators.lifetimes import cell_bursts, explode_periods
from cellpulse.operators.ordered import top_per_group
from cellpulse.operators.windows import cell_count


def top_cells_hourly(
    cells: DataFrame, top_n: int = 10, window: SlidingWindow = WINDOW
) -> DataFrame:
    """Return each hour's `top_n` cells by peak window count, bucketing windows by end time."""
    counts = cells.groupBy(window.over("received_at"), *CELL_COLUMNS).agg(cell_count())
    peak_window = F.min(struct((-col("n")).alias("minus_n"), "window.end"))
    peaks = counts.groupBy(
        period_start("window.end", HOUR).alias("hour_start"), *CELL_COLUMNS
    ).agg(
        (-peak_window["minus_n"]).alias("peak_n"),
        peak_window["end"].alias("peak_end"),
        count("*").alias("n_windows"),
    )
    top_cells = top_per_group(
        peaks, ["hour_start"], [desc("peak_n"), desc("n_windows"), *CELL_COLUMNS], top_n
    )
    return top_cells.select(
        "hour_start", "rank", *CELL_COLUMNS, "peak_n", "peak_end", "n_windows"
    )


def live_cell_peaks(cells: DataFrame, ttl: timedelta = TTL) -> DataFrame:
    """Return each hour's peak live cell count at any arrival, and when it was first reached.

    The count only rises when a burst starts, so the candidates are burst starts and each hour's
    first arrival. Bursts are split at minute boundaries so each minute is counted independently.
    """
    start_micros = unix_micros("started_at")
    expiry_micros = unix_micros("expires_at")
    minute_start = col("period") * to_micros(MINUTE)
    boundary_events = array(
        struct(
            greatest(start_micros, minute_start), lit(1), start_micros >= minute_start
        ),
        struct(expiry_micros, lit(-1), lit(False)),
    ).cast("array<struct<at: bigint, change: int, candidate: boolean>>")
    deltas = explode_periods(cell_bursts(cells, ttl), MINUTE).select(
        "period", inline(boundary_events)
    )

    min_received_at = F.min("received_at")
    first_arrivals = cells.groupBy(period_number("received_at", HOUR)).agg(
        period_number(min_received_at, MINUTE).alias("period"),
        unix_micros(min_received_at).alias("at"),
        lit(0).alias("change"),
        lit(True).alias("candidate"),
    )

    live_count = F.sum("change").over(Window.partitionBy("period").orderBy("at"))
    running_counts = deltas.unionByName(
        first_arrivals.select(*deltas.columns)
    ).withColumn("live", live_count)
    event_time = timestamp_micros("at")
    peak = F.min(struct((-col("live")).alias("minus_live"), event_time.alias("at")))
    return (
        running_counts.filter("candidate")
        .groupBy(period_start(event_time, HOUR).alias("hour_start"))
        .agg((-peak["minus_live"]).alias("peak_cells"), peak["at"].alias("peak_at"))
    )


def area_surges(
    cells: DataFrame,
    slot: timedelta = timedelta(minutes=10),
    lookback_slots: int = 6,
    min_posts: int = 10,
    cells_per_side: int = 1_000,
) -> DataFrame:
    """Find slots where an area has at least `min_posts` and exceeds its `lookback_slots` total.

    Uses two chained window aggregations, so it supports both batch and streaming input.
    """
    slots = cells.groupBy(
        F.window("received_at", to_interval_string(slot)), *area_of_cell(cells_per_side)
    )
    counts = slots.agg(cell_count()).select(
        col("window").alias("slot"),
        unix_micros("window.end").alias("slot_end"),
        *AREA_COLUMNS,
        "n",
    )
    trailing_window = SlidingWindow(slot * (lookback_slots + 1), slot)
    history = counts.groupBy(trailing_window.over("slot"), *AREA_COLUMNS).agg(
        F.max("slot_end").alias("latest_end"),
        max_by("n", "slot_end").alias("n"),
        F.sum("n").alias("total"),
    )
    surges = history.filter(col("latest_end") == unix_micros("window.end")).select(
        shift_timestamp("window.end", -slot).alias("slot_start"),
        *AREA_COLUMNS,
        "n",
        (col("total") - col("n")).alias("n_before"),
    )
    return surges.filter((col("n") >= min_posts) & (col("n") > col("n_before")))
