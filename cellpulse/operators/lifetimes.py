"""Batch operators for cell lifetimes and live entry counts. Text columns are not retained."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from cellpulse.defaults import CELLS_PER_DEGREE, TTL
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.times import MICROSECOND, period_number, shift_timestamp
from cellpulse.operators.ordered import running_totals
from cellpulse.sources.scratch import materialize

# Fixed-point scale for running sums of coordinates. Offsets from the cell's corner are rounded to
# whole steps, so subtracting an expired entry leaves no floating-point error.
_STEPS_PER_DEGREE = 10**15


def _aggregate_slots(cells: DataFrame, ttl: timedelta) -> DataFrame:
    """Aggregate posts by cell and `ttl`-length time bucket (`slot`), with the burst's `started_at`.

    A slot never contains two bursts. Even a hot cell is reduced to at most one row per `ttl`
    interval, so sorting a cell's rows is safe under skew.
    """
    slots = cells.groupBy(
        *CELL_COLUMNS, period_number("received_at", ttl).alias("slot")
    ).agg(
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.min(struct("received_at", "post_id"))["post_id"].alias("first_post_id"),
        count("*").alias("n"),
        F.sum("lat").alias("lat_sum"),
        F.sum("lng").alias("lng_sum"),
    )
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("slot")
    continues_burst = col("first") < shift_timestamp(lag("last").over(cell_window), ttl)
    with_burst_starts = slots.withColumn(
        "opening", when(continues_burst, None).otherwise(col("first"))
    )
    return with_burst_starts.withColumn(
        "started_at", F.max("opening").over(cell_window)
    )


def cell_bursts(cells: DataFrame, ttl: timedelta = TTL) -> DataFrame:
    """Sessionize each cell's posts into bursts: maximal runs with gaps shorter than `ttl`.

    Returns one row per burst with `started_at`, `ended_at`, `expires_at`, `first_post_id`, `n`,
    `lat_sum` and `lng_sum`.
    """
    bursts = (
        _aggregate_slots(cells, ttl)
        .groupBy(*CELL_COLUMNS, "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            min_by("first_post_id", "slot").alias("first_post_id"),
            *(F.sum(name).alias(name) for name in ("n", "lat_sum", "lng_sum")),
        )
    )
    return bursts.withColumn("expires_at", shift_timestamp("ended_at", ttl))


def explode_periods(bursts: DataFrame, period: timedelta) -> DataFrame:
    """Explode each burst into one row per `period` number in which it keeps its cell live."""
    first_period = period_number("started_at", period)
    last_period = period_number(shift_timestamp("expires_at", -MICROSECOND), period)
    return bursts.withColumn("period", explode(sequence(first_period, last_period)))


def cell_tombstones(cells: DataFrame, ttl: timedelta = TTL) -> DataFrame:
    """Return each burst's expiry (`tombstone_at`), start, row count and distinct post count."""
    continuation_slots = _aggregate_slots(cells, ttl).filter(col("opening").isNull())
    slot_to_burst = continuation_slots.select(
        *CELL_COLUMNS, "slot", period_number("started_at", ttl).alias("burst")
    )
    return (
        cells.withColumn("slot", period_number("received_at", ttl))
        .join(slot_to_burst, [*CELL_COLUMNS, "slot"], "left")
        .groupBy(*CELL_COLUMNS, coalesce("burst", "slot").alias("burst"))
        .agg(
            shift_timestamp(F.max("received_at"), ttl).alias("tombstone_at"),
            F.min("received_at").alias("started_at"),
            count("*").alias("n_rows"),
            count_distinct("post_id").alias("n_posts"),
        )
        .drop("burst")
    )


def track_cells(
    cells: DataFrame,
    ttl_seconds: Sequence[int],
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Return the cell's live count `n` and centroid (`lat`, `lng`) as of each post, per `ttl_s`.

    Each post is added to running totals on arrival and subtracted on expiry, so the cost does not
    depend on the number of live entries, and hot cells are summed in parallel.
    """
    ttls = sorted(set(ttl_seconds))
    if not ttls or ttls[0] <= 0:
        raise ValueError("ttl_seconds must hold positive lifetimes")
    entries = cells.selectExpr(
        *CELL_COLUMNS,
        "received_at",
        "post_id",
        f"rint((lat - cell_lat / {cells_per_degree}) * {_STEPS_PER_DEGREE}) AS north",
        f"rint((lng - cell_lng / {cells_per_degree}) * {_STEPS_PER_DEGREE}) AS east",
        "monotonically_increasing_id() AS serial",
    )

    # Each post yields an arrival event (age 0) and one expiry event per TTL. Expiries sort first.
    deltas = {
        f"{name}_{ttl}": F.expr(
            f"CASE age WHEN 0 THEN {expr} WHEN {ttl} THEN -{expr} ELSE 0 END"
        )
        for ttl in ttls
        for name, expr in {"n": "1", "north": "north", "east": "east"}.items()
    }
    events = (
        materialize(entries, "entries")
        .withColumn("age", explode(lit([0, *ttls])))
        .selectExpr(
            "*", "unix_micros(received_at) + age * 1000000L AS at", "age = 0 AS arrives"
        )
        .withColumns(deltas)
    )
    totals = running_totals(
        events, CELL_COLUMNS, ["at", "arrives", "post_id", "serial"], list(deltas)
    )

    state_structs = ", ".join(
        f"struct({ttl} AS ttl_s, n_{ttl} AS n, north_{ttl} AS north, east_{ttl} AS east)"
        for ttl in ttls
    )
    arrivals = totals.filter("arrives").drop("north", "east")
    return arrivals.selectExpr("*", f"inline(array({state_structs}))").selectExpr(
        "ttl_s",
        *CELL_COLUMNS,
        "received_at",
        "n",
        "post_id",
        f"cell_lat / {cells_per_degree} + north / n / {_STEPS_PER_DEGREE} AS lat",
        f"cell_lng / {cells_per_degree} + east / n / {_STEPS_PER_DEGREE} AS lng",
    )
