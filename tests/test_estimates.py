"""Check that sketches and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from cellpulse.analytics import health, sketches
from cellpulse.analytics.maps import sample_map_points
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.plans import inputs, places
from cellpulse.sources.scratch import materialize
from cellpulse.sources.tables import create_empty_df
from tests.samples import (
    make_cells_df,
    in_cell,
    make_post,
    make_posts_df,
    collect_sorted_rows,
)

HOUR, DAY = 3_600, 86_400


def test_active_cell_estimates_are_within_five_percent(spark, tables):
    data_dir = str(tables / "sf0.1")
    cells_by_period = defaultdict(list)
    for seconds, *cell in collect_sorted_rows(
        inputs.cells(spark, data_dir), "received_at", *CELL_COLUMNS
    ):
        week_start = (seconds + DAY) // (7 * DAY) * 7 * DAY - DAY
        starts = {
            "hour": seconds // HOUR * HOUR,
            "day": seconds // DAY * DAY,
            "week": week_start,
        }
        for period in starts.items():
            cells_by_period[period].append(tuple(cell))
    estimates = collect_sorted_rows(places.approx_active_cells(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(v)) for key, v in cells_by_period.items()
    )
    for period, start, _, n_cells in estimates:
        exact = len(set(cells_by_period[period, start]))
        assert abs(n_cells - exact) <= max(2, 0.05 * exact)


def test_delay_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(6)
    delays = [int(rng.lognormvariate(12, 2)) - 50_000 for _ in range(60_000)]
    posts = make_posts_df(
        spark, (make_post(1, 0, delay=micros / 1e6) for micros in delays)
    )
    ((_, n, *estimates, max_delay),) = collect_sorted_rows(
        health.delay_quantiles(posts)
    )
    sorted_ms = sorted(micros / 1000 for micros in delays)
    assert (n, max_delay) == (len(sorted_ms), sorted_ms[-1])
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        ranks = range(
            bisect_left(sorted_ms, estimate) + 1, bisect_right(sorted_ms, estimate) + 1
        )
        assert any(abs(rank - quantile * n) <= 0.001 * n for rank in ranks)


def assert_heavy_hitters_within_bounds(heavy_hitters, cells):
    exact = Counter(
        (ts // DAY, *cell)
        for ts, *cell in collect_sorted_rows(cells, "received_at", *CELL_COLUMNS)
    )
    daily_totals = Counter(key[0] for key in exact.elements())
    estimates = heavy_hitters.selectExpr(
        "datediff(day, '2024-02-27') AS day", *CELL_COLUMNS, "n", "day_rows"
    )
    actual = {row[:3]: row[3:] for row in collect_sorted_rows(estimates)}
    assert {key for key, n in exact.items() if n > 0.002 * daily_totals[key[0]]} <= set(
        actual
    )
    for key, (n, total) in actual.items():
        assert total == daily_totals[key[0]]
        assert 0.001 * total <= exact[key] <= n + 0.001 * total and n <= exact[key]


def test_streaming_heavy_hitters_are_within_bounds(spark, tables):
    data_dir = str(tables / "sf0.1")
    heavy_hitters = places.approx_heavy_cells_stream(spark, data_dir)
    assert_heavy_hitters_within_bounds(heavy_hitters, inputs.cells(spark, data_dir))


def test_heavy_hitter_summaries_have_bounded_size_and_error_across_batches(spark):
    rng = random.Random(7)
    uniform_or_skewed = (
        [rng.randrange(9_000), int(rng.paretovariate(0.4))] for _ in range(20_000)
    )
    cell_ids = map(rng.choice, uniform_or_skewed)
    rows = [
        make_post(i, i, in_cell(cell_id % 90_000, 0))
        for i, cell_id in enumerate(cell_ids)
    ]
    summaries = create_empty_df(spark, sketches.HEAVY_CELL_SUMMARY_SCHEMA)
    for start in range(0, len(rows), 5_000):
        batch = make_cells_df(spark, rows[start : start + 5_000])
        summaries = materialize(sketches.update_heavy_cells(summaries, batch), "test")
        assert len(summaries.first().counters) < 1_000
    assert_heavy_hitters_within_bounds(
        sketches.heavy_cells(summaries), make_cells_df(spark, rows)
    )


def test_sample_is_uniform_deterministic_and_weighted_to_totals(spark, tables):
    posts = inputs.posts(spark, str(tables / "sf0.1"))
    rows = collect_sorted_rows(posts, "received_at", "post_id", "lat", "lng")
    strata = defaultdict(list)
    for seconds, post_id, lat, lng in sorted(
        {row[1]: row for row in reversed(rows)}.values()
    ):
        if lat is not None:
            strata[seconds // HOUR * HOUR, math.floor(lat), math.floor(lng)].append(
                post_id
            )

    sample = collect_sorted_rows(sample_map_points(posts))
    assert sample == collect_sorted_rows(sample_map_points(posts.repartition(7)))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:4] for row in sample) == {
        k: min(len(v), 20) for k, v in strata.items()
    }
    assert all(row[-1] == max(1, len(strata[row[1:4]]) / 20) for row in sample)
    downsampled = [(row[0], strata[row[1:4]]) for row in sample if row[-1] > 1]
    relative_ranks = [
        (stratum.index(post_id) + 0.5) / len(stratum)
        for post_id, stratum in downsampled
    ]
    assert abs(fmean(relative_ranks) - 0.5) < 1 / math.sqrt(len(downsampled))
