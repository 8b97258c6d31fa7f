"""Test the built-in queries on small synthetic inputs against hand-computed results.

Models come from the `model_dir` fixture: "game" has weight 2 for sport, "rain" has weight 1.5
for weather, ties resolve to sport, "good game" is positive and "bad rain" is negative.
"""

import math
from datetime import date

import pytest

from cellpulse.analytics.markers import marker_history
from cellpulse.plans import (
    intake,
    models,
    places,
    selection,
    state,
    texts,
    themes,
    windows,
)
from tests.samples import (
    at,
    make_data_dir,
    make_df,
    in_cell,
    make_post,
    collect_sorted_rows,
)

DAY = date(2024, 2, 27)
NEXT_DAY = date(2024, 2, 28)
A, B = in_cell(1, 1), in_cell(2, 1)

FILTERS = {
    "filter_id": [1, 2, 3, 4, 5],
    "keywords": [
        ["RAIN", "game", "rain", None],
        [],
        None,
        ["#rain", "bad rain", ""],
        ["game"],
    ],
    "sw_lng": [-180.0, 10.0, 170.0, -180.0, 10.0],
    "sw_lat": [-90.0, 20.0, -90.0, -90.0, 20.0],
    "ne_lng": [180.0, 15.0, -170.0, 180.0, 10.0],
    "ne_lat": [90.0, 25.0, 90.0, 90.0, 20.0],
}
FILTER_INPUT_POSTS = [
    *[make_post(1, 0, (20.0, 10.0), "Rain? good game game")] * 2,
    make_post(2, 0, None, "bad rain"),
    make_post(3, 1, (25.0, 15.0), None),
    make_post(4, 3600, (0.0, 175.0), "rainy #rain"),
]


@pytest.fixture
def result(spark, tmp_path, model_dir):
    def run_query(query, rows, *columns, **tables):
        return collect_sorted_rows(
            query(spark, make_data_dir(tmp_path, model_dir, rows, **tables)), *columns
        )

    return run_query


def test_routing_matches_row_once_per_filter_and_inverted_bbox_matches_nothing(result):
    columns = ("filter_id", "post_id")
    routed = result(
        selection.route_by_filters, FILTER_INPUT_POSTS, *columns, feed_filters=FILTERS
    )
    assert routed == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 4),
        (2, 1),
        (2, 1),
        (2, 3),
        (5, 1),
        (5, 1),
    ]


def test_window_members_are_numbered_and_unlocated_rows_only_counted(result):
    rows = [
        make_post(9, 0, A),
        make_post(9, 0, A),
        make_post(3, 0, A),
        make_post(5, 1, None),
        make_post(6, 1, (91.0, 0.0)),
    ]
    members = [(2, None, None), (3, 1, 3), (3, 2, 9), (3, 3, 9)]
    expected = [(end, *member) for end in (2, 4) for member in members] + [
        (6, 2, None, None)
    ]
    columns = ("window_end", "n", "position", "post_id")
    assert result(windows.window_collect, rows, *columns) == expected


def test_trace_lines_round_half_away_from_zero_and_preserve_negative_zero(result):
    rows = [
        make_post(1, 0, (-0.0, 20.0000005)),
        make_post(2, 0, (-0.0000004, -1.0000015)),
    ]
    assert set(result(windows.trace_lines, rows, "line")) == {
        ("geoKey: 0.0:200000.0 lat:-0.000000 lng:20.000001",),
        ("geoKey: -1.0:-10001.0 lat:-0.000000 lng:-1.000002",),
    }


def test_quality_report(result):
    rows = [
        make_post(1, 0, None, None, 10),
        make_post(2, 1, (None, 1.0), "", 10.000001),
    ]
    rows += [make_post(3, 2, (-0.0, 0.0), " ", -1)] * 2 + [
        make_post(1, 86_400, (math.nan, 0.0), "x")
    ]
    assert result(intake.post_quality_daily, rows) == [
        (DAY, 4, 1, 1, 1, 2, 2, 1, 2),
        (NEXT_DAY, 1, 1, 0, 1, 0, 0, 0, 0),
    ]


def test_receiver_gap_threshold_is_thirty_seconds(result):
    rows = [
        make_post(i, second, None)
        for i, second in enumerate([0, 0, 30, 59.999999, 61, 91.5])
    ]
    assert result(intake.receiver_gaps, rows) == [
        (0, 30, 30.0, 13),
        (61, 91.5, 30.5, 12),
    ]


def test_peaks_include_cells_from_previous_hour_and_exclude_expiring_cells(result):
    rows = [
        make_post(1, 0, A),
        make_post(2, 6, B),
        make_post(3, 3599, A),
        make_post(4, 3600, B),
        make_post(5, 3601, B),
    ]
    assert result(state.live_cell_peaks, rows) == [(0, 1, 0), (3600, 2, 3600)]


def test_top_cells_break_ties_by_window_count_then_cell(result):
    rows = [make_post(i, 0, in_cell(i, 0)) for i in range(10)]
    rows += [
        make_post(0, second, in_cell(cell, 0))
        for cell, second in [(20, 1), (30, 10), (30, 12)]
    ]
    ranked = result(
        places.top_cells_hourly, rows, "rank", "cell_lat", "peak_n", "peak_end"
    )
    assert ranked == [(1, 30, 2, 14), (2, 20, 1, 2)] + [
        (3 + i, i, 1, 2) for i in range(8)
    ]


def test_negative_tile_coordinates_are_floored(result):
    rows = [
        make_post(1, 0, in_cell(*cell))
        for cell in [(-1, 0), (-1, 0), (-10, 9), (-11, 0)]
    ]
    columns = ("level", "tile_lat", "tile_lng", "n", "n_cells")
    assert result(places.heatmap_pyramid, rows, *columns) == [
        (0, -11, 0, 1, 1),
        (0, -10, 9, 1, 1),
        (0, -1, 0, 2, 1),
        (1, -2, 0, 1, 1),
        (1, -1, 0, 3, 2),
        *((level, -1, 0, 4, 3) for level in (2, 3, 4)),
    ]


def test_surge_requires_ten_posts_and_count_above_previous_hour(result):
    counts = {0: 10, 3600: 10, 4200: 11, 9000: 9}
    rows = [make_post(i, second, A) for second, n in counts.items() for i in range(n)]
    assert result(places.area_surges_stream, rows) == [
        (0, 0, 0, 10, 0),
        (4200, 0, 0, 11, 10),
    ]


def test_area_topics(result):
    rows = [
        make_post(1, 0, A, "good game"),
        make_post(2, 0, B, "rain"),
        make_post(3, 0, None, "game"),
    ]
    rows += [make_post(4, 0, in_cell(-1, 0), "bad rain")] * 2
    assert result(themes.area_topic_map, rows) == [
        (-1, 0, 2, "weather", 2, pytest.approx(4 / 3), -1.0),
        (0, 0, 2, "sport", 1, 2.0, 0.5),
    ]


def test_signature_term_idf_includes_areas_without_terms(result):
    rows = [
        make_post(1, 0, (0.5, 0.5), "the b c x x x"),
        make_post(2, 0, (1.5, 0.5), "x"),
    ]
    rows += [make_post(3, 0, (2.5, 0.5), None)]
    assert result(
        themes.area_signature_terms, rows, "area_lat", "rank", "term", "score"
    ) == [
        (0, 1, "x", pytest.approx(3 * math.log(4 / 3))),
        (0, 2, "b", pytest.approx(math.log(2))),
        (0, 3, "c", pytest.approx(math.log(2))),
        (1, 1, "x", pytest.approx(math.log(4 / 3))),
    ]


def test_trending_terms_lookback_is_exactly_one_day(result):
    text_by_second = {0: "old old", 3600: "near", 25 * 3600: "old near the new"}
    rows = [
        make_post(i, second, None, text)
        for second, text in text_by_second.items()
        for i in range(3)
    ]
    assert result(
        themes.trending_terms, [*rows, *[make_post(9, 0, None, "twice")] * 2]
    ) == [
        (0, 1, "old", 3, 0, 3.0),
        (3600, 1, "near", 3, 0, 3.0),
        (90_000, 1, "new", 3, 0, 3.0),
        (90_000, 2, "old", 3, 0, 3.0),
        (90_000, 3, "near", 3, 3, pytest.approx(72 / 27)),
    ]


def test_timeline(result):
    rows = [make_post(1, 0, None, None), make_post(2, 3599, A, "bad rain")]
    rows += [make_post(3, 3600, A, "good game")] * 2
    assert result(themes.topic_sentiment_timeline, rows) == [
        ("day", 0, "sport", 3, 2, 0, 1, 0.75),
        ("day", 0, "weather", 1, 0, 1, 0, 0.25),
        ("hour", 0, "sport", 1, 0, 0, 1, 0.5),
        ("hour", 0, "weather", 1, 0, 1, 0, 0.5),
        ("hour", 3600, "sport", 2, 2, 0, 0, 1.0),
    ]


def test_label_changes_are_detected_only_between_adjacent_windows(result):
    rows = [
        make_post(1, 0, A, "game"),
        make_post(2, 2, A, "bad rain"),
        make_post(3, 8, A, "game"),
    ]
    assert result(themes.cell_label_changes, rows) == [
        (4, 1, 1, "sport", "sport", "unknown", "negative"),
        (6, 1, 1, "sport", "weather", "negative", "negative"),
    ]


def test_topic_evidence_returns_top_three_terms_with_ties_broken_by_term(result):
    weights = {
        "label": ["sport"] * 6,
        "term": [*"bcdez", "the"],
        "weight": [1.0, 2, 2, 2, -1, 9],
    }
    rows = [
        *[make_post(1, 0, None, "the e d c b B b z")] * 2,
        make_post(2, 0, None, "the unknown"),
    ]
    top_terms = [
        (1, "sport", 1, "b", 3.0),
        (1, "sport", 2, "c", 2.0),
        (1, "sport", 3, "d", 2.0),
    ]
    assert result(texts.topic_evidence, rows, topic_weights=weights) == sorted(
        top_terms * 2
    )


def test_model_coverage(result):
    rows = [
        make_post(1, 0, None, "the good game zoo"),
        make_post(2, 0, A, None),
        make_post(3, 86_400, A, "rain"),
    ]
    assert result(texts.model_coverage_daily, rows) == [
        (DAY, "sentiment", 2, 3, 1, 1, "game zoo"),
        (DAY, "topic", 2, 3, 1, 1, "good"),
        (NEXT_DAY, "sentiment", 1, 0, 0, 1, None),
        (NEXT_DAY, "topic", 1, 1, 1, 0, None),
    ]


def test_document_frequencies_count_empty_and_unlabelled_texts(result):
    examples = {
        "example_id": [1, 2, 3, 4],
        "is_positive": [True, None, False, True],
        "held_out": [False, False, False, True],
        "text": ["A b a B", "a b", None, "held out"],
    }
    assert result(models.fit_idf_model, [], sentiment_examples=examples) == [
        ("a b", 2, pytest.approx(math.log(4 / 3))),
        ("b a", 1, pytest.approx(math.log(2))),
    ]


def test_confusion_matrix_includes_labels_missing_from_model(result):
    examples = {
        "example_id": [1, 2, 3, 4, 5],
        "label": ["weather", "weather", "Sport", "sport", None],
        "held_out": [True, False, False, False, False],
        "text": ["rain", None, "game", "rain rain game", "rain"],
    }
    assert result(models.evaluate_topic_model, [], topic_examples=examples) == [
        ("Sport", "sport", 1, 1.0, 0.5),
        ("sport", "weather", 1, 1.0, 0.5),
        ("weather", "sport", 1, 0.5, 0.5),
        ("weather", "weather", 1, 0.5, 0.5),
    ]


def test_markers_are_rebuilt_from_unescaped_messages(spark):
    format_message = "-1.0:1215654.0:-5.0E-5:121.5:{}\t{}\tsport\tunknown".format
    log = [
        (9, 0, ""),
        (4, 2, " later"),
        (2, 2, " a:\tb\n"),
        (2, 1, ""),
        (1, 0, ""),
        (9, 1, " "),
    ]
    timestamps = [at(second) for second, *_ in log]
    messages = [format_message(*fields) for _, *fields in log]
    markers = marker_history(make_df(spark, emit_ts=timestamps, message=messages))
    assert collect_sorted_rows(markers.drop("topic", "sentiment")) == [
        (-1, 1215654, 2, 9, 3, 2, -0.00005, 121.5, " a:\tb\n"),
        (-1, 1215654, 9, None, 1, 1, -0.00005, 121.5, " "),
    ]
