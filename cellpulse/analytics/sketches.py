"""Fixed-size, mergeable sketches of cell activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.times import DAY, HOUR, period_start, utc_day, week_start
from cellpulse.operators.ordered import top_per_group

# 2 ** 14 registers: about 8 KB per sketch, for a standard error of 0.8%.
_HLL_BITS = 14

CELL_SKETCH_SCHEMA = "hour_start timestamp, n_rows bigint, sketch binary"
HEAVY_CELL_SUMMARY_SCHEMA = (
    "day date, day_rows bigint, "
    "counters array<struct<n: bigint, cell_lat: bigint, cell_lng: bigint>>"
)


def hourly_cell_sketches(cells: DataFrame) -> DataFrame:
    """Return each hour's row count and HyperLogLog sketch of cells as `CELL_SKETCH_SCHEMA` rows."""
    return cells.groupBy(period_start("received_at", HOUR).alias("hour_start")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(*CELL_COLUMNS), _HLL_BITS).alias("sketch"),
    )


def active_cells(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches to exact `n_rows` and estimated `n_cells` per hour, day and week."""
    period_starts = map_from_arrays(
        lit(["hour", "day", "week"]),
        array("hour_start", period_start("hour_start", DAY), week_start("hour_start")),
    )
    return (
        sketches.select("*", explode(period_starts).alias("period", "period_start"))
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_cells"),
        )
    )


def update_heavy_cells(
    summaries: DataFrame, cells: DataFrame, k: int = 1_000
) -> DataFrame:
    """Merge `cells` into `summaries`, returning `HEAVY_CELL_SUMMARY_SCHEMA` rows for affected days.

    These are Misra-Gries summaries, merged as in Agarwal et al., "Mergeable Summaries" (2012). Each
    day keeps fewer than `k` counters, and each counter undercounts by at most `day_rows / k`.
    """
    new_counts = cells.groupBy(utc_day("received_at").alias("day"), *CELL_COLUMNS).agg(
        count("*").alias("n")
    )
    affected_days = (
        new_counts.groupBy("day")
        .agg(F.sum("n").alias("added"))
        .join(summaries, "day", "left")
    )
    merged_counts = (
        new_counts.unionByName(affected_days.select("day", inline("counters")))
        .groupBy("day", *CELL_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )
    top_counters = (
        top_per_group(merged_counts, ["day"], [desc("n"), *CELL_COLUMNS], k)
        .groupBy("day")
        .agg(
            collect_list(struct("n", *CELL_COLUMNS)).alias("leaders"),
            F.max(when(col("rank") == k, col("n")).otherwise(0)).alias("cut"),
        )
    )
    decremented = transform(
        "leaders", lambda counter: counter.withField("n", counter["n"] - col("cut"))
    )
    return top_counters.join(affected_days, "day").select(
        "day",
        (zeroifnull("day_rows") + col("added")).alias("day_rows"),
        F.filter(decremented, lambda counter: counter["n"] > 0).alias("counters"),
    )


def heavy_cells(summaries: DataFrame, k: int = 1_000) -> DataFrame:
    """Return heavy-hitter cells guaranteed to have 1/k of a day's rows, including all with 2/k."""
    counters = summaries.select("day", "day_rows", inline("counters"))
    heavy_hitters = counters.filter(col("n") * k >= col("day_rows"))
    return heavy_hitters.select("day", *CELL_COLUMNS, "n", "day_rows")
