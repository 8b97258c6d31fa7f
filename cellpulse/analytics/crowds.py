"""Crowd detection across cell boundaries, without pairwise joins of posts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cellpulse.defaults import TTL, WINDOW
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.numbers import floor_div
from cellpulse.functions.times import HOUR, to_micros, period_number
from cellpulse.operators.components import connected_components
from cellpulse.operators.lifetimes import cell_bursts, explode_periods
from cellpulse.operators.windows import cell_count
from cellpulse.sources.scratch import materialize

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_CELLS_PER_TILE_SIDE = 16
_SPANS_PER_PERIOD = 10
_REGION_SALTS = 64


def _explode_forward_neighbours(df: DataFrame) -> DataFrame:
    """Explode each row into four, replacing its cell with each forward neighbour."""
    neighbours = ", ".join(
        f"struct(cell_lat + {lat_offset} AS cell_lat, cell_lng + {lng_offset} AS cell_lng)"
        for lat_offset, lng_offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    return df.selectExpr(
        "* EXCEPT (cell_lat, cell_lng)", f"inline(array({neighbours}))"
    )


def nearby_post_counts(cells: DataFrame, span: timedelta = WINDOW.length) -> DataFrame:
    """For each post, count other posts' rows from the last `span` in the same and adjacent cells.

    The counts, `n_same` and `n_around`, exclude every delivery of the post itself.
    """
    posts = cells.select("post_id", "received_at", *CELL_COLUMNS)
    all_counts = _count_nearby_rows(posts, [], span, "all")
    own_counts = _count_nearby_rows(posts, ["post_id"], span, "own")
    joined = posts.join(all_counts, [*CELL_COLUMNS, "received_at"], "left").join(
        own_counts, posts.columns, "left"
    )
    default_count = lit(1)
    return joined.select(
        "post_id",
        "received_at",
        (
            coalesce("all_same", default_count) - coalesce("own_same", default_count)
        ).alias("n_same"),
        (zeroifnull("all_around") - zeroifnull("own_around")).alias("n_around"),
    )


def _count_nearby_rows(
    df: DataFrame, keys: Sequence[str], span: timedelta, prefix: str
) -> DataFrame:
    """Count recent rows with equal `keys` in the same and adjacent cells, per cell and timestamp.

    Isolated rows are omitted. Rows are pre-aggregated by cell and timestamp, then shuffled once
    into small spatiotemporal blocks with overlapping borders. Only after that shuffle is each row
    replicated to the nine cells it contributes to.
    """
    arrival_micros = col("at")
    span_micros = to_micros(span)
    period_micros = span_micros * _SPANS_PER_PERIOD

    def explode_block_ids(low: Column, high: Column, size: int) -> Column:
        return explode(sequence(floor_div(low, size), floor_div(high, size)))

    counts = df.groupBy(
        *keys, *CELL_COLUMNS, unix_micros("received_at").alias("at")
    ).agg(cell_count())
    counts = counts.withColumn(
        "period",
        explode_block_ids(
            arrival_micros, arrival_micros + span_micros - 1, period_micros
        ),
    )
    is_primary_block = col("period") == floor_div(arrival_micros, period_micros)
    for axis in ("lat", "lng"):
        cell = col(f"cell_{axis}")
        counts = counts.withColumn(
            f"tile_{axis}", explode_block_ids(cell - 1, cell + 1, _CELLS_PER_TILE_SIDE)
        )
        is_primary_block &= col(f"tile_{axis}") == floor_div(cell, _CELLS_PER_TILE_SIDE)

    block_keys = [*keys, "period", "tile_lat", "tile_lng"]
    candidates = counts.withColumn(
        "crowded", F.sum("n").over(Window.partitionBy(*block_keys)) > 1
    )
    candidates = candidates.filter("crowded")
    for axis in ("lat", "lng"):
        cell = col(f"cell_{axis}")
        candidates = candidates.withColumn(
            f"from_{axis}", explode(array(cell - 1, cell, cell + 1))
        )

    cumulative_window = Window.partitionBy(*block_keys, "from_lat", "from_lng").orderBy(
        arrival_micros
    )
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -span_micros
    )
    is_same_cell = (col("from_lat") == col("cell_lat")) & (
        col("from_lng") == col("cell_lng")
    )

    def count_recent(condition: Column) -> Column:
        n = when(condition, col("n")).otherwise(0)
        return F.sum(n).over(cumulative_window) - zeroifnull(
            F.sum(n).over(expired_window)
        )

    same_col = f"{prefix}_same"
    around_col = f"{prefix}_around"
    rolling_counts = candidates.withColumns(
        {same_col: count_recent(is_same_cell), around_col: count_recent(~is_same_cell)}
    )
    return rolling_counts.filter(
        is_same_cell & is_primary_block & (col(same_col) + col(around_col) > 1)
    ).select(
        *keys,
        *CELL_COLUMNS,
        timestamp_micros(arrival_micros).alias("received_at"),
        same_col,
        around_col,
    )


def hotspot_regions(cells: DataFrame, min_posts: int = 3) -> DataFrame:
    """Assign each cell with at least `min_posts` posts to a connected region of such cells.

    A region is identified by its minimum cell (`region_lat`, `region_lng`) and contains
    `region_cells` cells and `region_rows` posts.
    """
    hot_cells = (
        cells.groupBy(*CELL_COLUMNS).agg(cell_count()).filter(col("n") >= min_posts)
    )
    hot_cells = materialize(hot_cells, "busy-cells").withColumn(
        "node", struct(*CELL_COLUMNS)
    )
    edges = _explode_forward_neighbours(
        hot_cells.select(*CELL_COLUMNS, col("node").alias("a"))
    ).join(hot_cells.select(*CELL_COLUMNS, col("node").alias("b")), list(CELL_COLUMNS))
    members = hot_cells.join(connected_components(edges), "node", "left").select(
        *CELL_COLUMNS,
        "n",
        coalesce("component.cell_lat", "cell_lat").alias("region_lat"),
        coalesce("component.cell_lng", "cell_lng").alias("region_lng"),
        pmod(F.hash(*CELL_COLUMNS), lit(_REGION_SALTS)).alias("salt"),
    )

    # One region can cover a whole city, so salt the aggregation and the join to avoid skew.
    region_keys = ["region_lat", "region_lng"]
    partial_totals = members.groupBy(*region_keys, "salt").agg(
        count("*").alias("cells"), F.sum("n").alias("n")
    )
    totals = partial_totals.select(
        *region_keys,
        "salt",
        F.sum("cells").over(Window.partitionBy(*region_keys)).alias("region_cells"),
        F.sum("n").over(Window.partitionBy(*region_keys)).alias("region_rows"),
    )
    joined = members.join(totals, [*region_keys, "salt"])
    return joined.select(*CELL_COLUMNS, *region_keys, "region_cells", "region_rows")


def crowd_events(cells: DataFrame, ttl: timedelta = TTL) -> DataFrame:
    """Return one row per event, linking posts under `ttl` apart in the same or adjacent cells.

    A cell's burst always belongs to one event, and two bursts in adjacent cells are linked if and
    only if their lifetimes overlap. The graph therefore has one node per burst rather than per
    post, and the join that builds its edges matches only a few bursts per cell and period.
    """
    node = struct(
        period_number("started_at", HOUR).alias("hour"),
        *CELL_COLUMNS,
        unix_micros("started_at").alias("start"),
    )
    bursts = materialize(cell_bursts(cells, ttl), "bursts").withColumn("node", node)

    period = ttl * _SPANS_PER_PERIOD
    burst_periods = explode_periods(bursts, period)
    lifetime = struct("node", "started_at", "expires_at")
    candidate_pairs = _explode_forward_neighbours(
        burst_periods.select(*CELL_COLUMNS, "period", lifetime.alias("a"))
    ).join(
        burst_periods.select(*CELL_COLUMNS, "period", lifetime.alias("b")),
        [*CELL_COLUMNS, "period"],
    )
    overlap_start = greatest("a.started_at", "b.started_at")
    edges = candidate_pairs.filter(
        (overlap_start < least("a.expires_at", "b.expires_at"))
        & (period_number(overlap_start, period) == col("period"))
    ).select(col("a.node").alias("a"), col("b.node").alias("b"))

    first_burst = F.min(struct("started_at", "first_post_id"))
    return (
        bursts.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("event"))
        .agg(
            first_burst["started_at"].alias("started_at"),
            first_burst["first_post_id"].alias("first_post_id"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n").alias("n"),
            count_distinct(*CELL_COLUMNS).alias("n_cells"),
            (F.sum("lat_sum") / F.sum("n")).alias("lat"),
            (F.sum("lng_sum") / F.sum("n")).alias("lng"),
        )
        .drop("event")
    )
