"""Compare clustering results with brute-force Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from cellpulse.analytics.crowds import crowd_events, hotspot_regions, nearby_post_counts
from cellpulse.analytics.maps import activity_centres
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.operators.components import connected_components
from cellpulse.plans import inputs, places
from tests.samples import (
    make_cells_df,
    make_df,
    in_cell,
    make_post,
    make_posts_df,
    collect_sorted_rows,
)


def find_connected_components(nodes, has_edge):
    """Group `nodes` into connected components, using the `has_edge` predicate to define edges."""
    components = {i: [i] for i in range(len(nodes))}
    for i, j in combinations(range(len(nodes)), 2):
        if has_edge(nodes[i], nodes[j]) and components[i] is not components[j]:
            merged = components[i] + components[j]
            components.update(dict.fromkeys(merged, merged))
    return [
        [nodes[i] for i in members]
        for i, members in components.items()
        if i == members[0]
    ]


def are_adjacent(a, b):
    return abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1


def test_regions_match_brute_force(spark, data_dir):
    counts = Counter(collect_sorted_rows(inputs.cells(spark, data_dir), *CELL_COLUMNS))
    regions = find_connected_components(
        [cell for cell, n in counts.items() if n >= 3], are_adjacent
    )
    expected = [
        (*cell, *min(region), len(region), sum(counts[c] for c in region))
        for region in regions
        for cell in region
    ]
    assert max(map(len, regions)) > 4
    assert collect_sorted_rows(places.hotspot_regions(spark, data_dir)) == sorted(
        expected
    )


def test_events_match_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        inputs.cells(spark, data_dir),
        *CELL_COLUMNS,
        "received_at",
        "post_id",
        "lat",
        "lng",
    )
    expected = sorted(
        (
            *min(row[2:4] for row in event),
            max(row[2] for row in event),
            len(event),
            len({row[:2] for row in event}),
            pytest.approx(fmean(row[4] for row in event), abs=1e-11),
            pytest.approx(fmean(row[5] for row in event), abs=1e-11),
        )
        for event in find_connected_components(
            rows, lambda a, b: abs(a[2] - b[2]) < 5.9999995 and are_adjacent(a, b)
        )
    )
    assert collect_sorted_rows(places.crowd_events(spark, data_dir)) == expected


def test_long_chain_of_adjacent_cells_forms_one_region_and_one_event(spark):
    rows = [make_post(i, 5 * i, in_cell(-i, i // 2)) for i in range(4000)]
    regions = hotspot_regions(make_cells_df(spark, rows), min_posts=1)
    assert set(
        collect_sorted_rows(regions, "region_lat", "region_lng", "region_cells")
    ) == {(-3999, 1999, 4000)}
    assert collect_sorted_rows(
        crowd_events(make_cells_df(spark, rows)), "n", "n_cells"
    ) == [(4000, 4000)]


def test_merges_components_across_blocks(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-900, 900), 1800)
    paths = [nodes[:1500], nodes[1500:1502], nodes[1502:]]
    edges = [({"x": a}, {"x": b}) for path in paths for a, b in zip(path, path[1:])]
    a, b = zip(*edges)
    actual = connected_components(make_df(spark, a=a, b=b), edges_per_block=400)
    expected = sorted((node, min(path)) for path in paths for node in path)
    assert (
        collect_sorted_rows(actual.selectExpr("node.x AS node", "component.x AS least"))
        == expected
    )


def test_nearby_counts_handle_hot_key_without_join_explosion(spark):
    skewed_rows = [make_post(i % 2, 0, in_cell(15, 15)) for i in range(30_000)]
    counts = nearby_post_counts(
        make_cells_df(spark, [*skewed_rows, make_post(1, 4.999, in_cell(16, 16))])
    )
    assert Counter(collect_sorted_rows(counts, "n_same", "n_around")) == {
        (15_000, 0): 30_000,
        (0, 15_000): 1,
    }


def test_centres_match_reference_k_means(spark, data_dir):
    points = collect_sorted_rows(inputs.cells(spark, data_dir), "lat", "lng")

    def compute_centroid(cluster):
        return tuple(map(fmean, zip(*cluster)))

    squares = defaultdict(list)
    for point in points:
        squares[tuple(map(math.floor, point))].append(point)
    top_squares = sorted(squares, key=lambda square: (-len(squares[square]), square))[
        :32
    ]
    centroids = [compute_centroid(squares[square]) for square in top_squares]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[
                min(range(32), key=lambda i: math.dist(point, centroids[i]))
            ].append(point)
        centroids = [
            compute_centroid(cluster) if cluster else prev
            for cluster, prev in zip(clusters, centroids)
        ]

    expected = [(i + 1, *centroids[i], len(clusters[i])) for i in range(32)]
    actual = collect_sorted_rows(places.activity_centres(spark, data_dir))
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def test_centre_count_is_capped_by_non_empty_grid_squares(spark):
    posts = make_posts_df(spark, [make_post(1, 0, (1.5, -2.5)), make_post(2, 0, None)])
    assert collect_sorted_rows(activity_centres(posts)) == [(1, 1.5, -2.5, 1)]
    assert activity_centres(posts.filter("lat IS NULL")).count() == 0
