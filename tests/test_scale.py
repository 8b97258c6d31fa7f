"""Query plan tests for predicate pushdown, shuffle counts and skew handling."""

import random
import re
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, repeat, spark_partition_id
from cellpulse.operators.ordered import (
    running_totals,
    top_within_partitions,
    with_chunks,
)
from cellpulse.plans import places, selection, state, texts, themes, windows
from cellpulse.session import default_settings
from cellpulse.sources import lookup, scratch
from cellpulse.sources.tables import read_table, write_by_day
from tests.samples import make_data_dir, make_df, make_post, collect_sorted_rows


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (selection.assign_cells, 0),
        (selection.filter_keywords, 0),
        (texts.bag_of_words, 0),
        (texts.tfidf_features, 0),
        (texts.post_topics, 0),
        (texts.post_sentiment, 0),
        (texts.topic_evidence, 0),
        (windows.labelled_windows, 1),
        (selection.route_by_filters, 0),
        (themes.classify_cells, 2),
    ],
)
def test_shuffle_and_scoring_pass_counts(spark, data_dir, query, shuffles):
    plan = get_executed_plan(query(spark, data_dir)).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("ArrowEvalPython") <= 1
    assert "SinglePartition" not in plan and "BatchEvalPython" not in plan


def test_bbox_filter_is_pushed_down(spark, data_dir, capsys):
    selection.filter_bbox(spark, data_dir).explain("formatted")
    assert "GreaterThanOrEqual(geo.latitude,20.0)" in capsys.readouterr().out


def test_skewed_cell_is_spread_across_partitions_with_one_scan(
    spark, tmp_path, model_dir
):
    skewed_dir = make_data_dir(
        tmp_path, model_dir, (make_post(i, 1 + i / 100) for i in range(600))
    )
    counts_df = (
        state.cell_updates(spark, skewed_dir).groupBy(spark_partition_id()).count()
    )
    assert (
        get_executed_plan(counts_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_hourly_classification_scans_posts_once(spark, data_dir, monkeypatch):
    for method_name in ("count", "sample"):
        monkeypatch.setattr(type(spark.range(0)), method_name, None)
    plan = get_executed_plan(themes.classify_cells(spark, data_dir)).split(
        "== Initial Plan =="
    )[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*geo", plan)) == 1


def test_area_topic_map_reads_materialized_counts(spark, data_dir):
    assert "ArrowEvalPython" not in get_executed_plan(
        themes.area_topic_map(spark, data_dir)
    )


def test_small_day_partition_is_written_as_one_file(spark, data_dir, tmp_path):
    posts = read_table(spark, data_dir, "raw_posts").repartition(4)
    write_by_day(posts, str(tmp_path), "received_at")
    assert (
        len(list(tmp_path.glob("day=*/*.parquet")))
        == len(list(tmp_path.glob("day=*")))
        > 1
    )


@pytest.mark.parametrize(
    "query", [places.heatmap_pyramid, places.sample_map_points, state.cell_tombstones]
)
def test_unused_text_column_is_pruned(spark, data_dir, capsys, query):
    query(spark, data_dir).explain("formatted")
    schemas = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert schemas and not any("text" in schema for schema in schemas)


@pytest.mark.parametrize("query", [places.top_cells_hourly, themes.trending_terms])
def test_rankings_apply_group_limit_before_shuffle(spark, data_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(query(spark, data_dir))
    )


def test_partition_ranks_continue_across_arrow_batches(spark):
    df = spark.range(30, numPartitions=1).withColumn("key", col("id") % 3)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        top_rows = collect_sorted_rows(
            top_within_partitions(df, "key", [desc("id")], 5), "key", "rank", "id"
        )
    assert top_rows == [
        (key, rank, 30 + key - 3 * rank) for key in range(3) for rank in range(1, 6)
    ]


def test_hot_key_is_split_into_small_chunks(spark):
    df = spark.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    hot_key_df = with_chunks(df, ["key"], ["id"]).filter("key = 20000")
    chunks = [chunk for _, chunk in collect_sorted_rows(hot_key_df, "id", "chunk")]
    assert chunks == sorted(chunks)
    assert max(map(chunks.count, set(chunks))) < df.count() / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_carry_across_chunks(spark, keys):
    rng = random.Random(8)
    key_values = [
        rng.choice([0, 0, 1, rng.randrange(99)]) if keys else 0 for _ in range(3_000)
    ]
    amounts = [rng.randrange(-9, 10) for _ in key_values]
    expected = []
    for value in set(key_values):
        indices = [i for i, k in enumerate(key_values) if k == value]
        expected += zip(indices, accumulate(amounts[i] for i in indices))
    df = make_df(spark, key=key_values, turn=range(len(key_values)), amount=amounts)
    totals = running_totals(df, keys, ["turn"], ["amount"])
    assert collect_sorted_rows(totals, "turn", "amount") == sorted(expected)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "test")
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with scratch.ScratchScope(spark) as scope:
        intermediate_df = scratch.materialize(spark.range(3), "test")
        files = [
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        ]
        retained_df = scope.keep(intermediate_df.filter("id > 0"), "test")
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and retained_df.count() == 2


def test_oversized_lookup_is_measured_but_not_collected(spark, monkeypatch):
    wide_df = spark.range(10).select(repeat(lit("x"), 1000).alias("term"))
    monkeypatch.setattr(lookup, "MAX_BYTES", 9_999)
    monkeypatch.setattr(type(wide_df), "toArrow", None)
    assert (
        lookup.LookupTable(wide_df).local is None
        and lookup.LookupTable(wide_df.limit(9)).is_small
    )
