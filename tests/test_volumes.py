"""Test how much data large jobs collect to the driver, shuffle and write, using synthetic rows."""

import random
import re
from datetime import timedelta
from unittest.mock import Mock

from pyspark.sql.functions import col, expr, timestamp_seconds

from cellpulse.analytics import markers
from cellpulse.functions.times import SlidingWindow
from cellpulse.jobs.erasure import ErasableStore
from cellpulse.jobs.windows import EventTimeSummaries
from cellpulse.models import TopicModel, topics
from cellpulse.operators.classify import with_topic
from cellpulse.operators.posts import assign_located_cells, project_geo
from cellpulse.operators.windows import summarize_windows
from cellpulse.plans import inputs
from cellpulse.session import default_settings
from cellpulse.sources.lookup import MAX_ROWS_SETTING, LookupTable
from cellpulse.sources.scratch import materialize
from cellpulse.sources.tables import write_batch
from cellpulse.streaming import playback
from cellpulse.streaming.job import StreamJob
from cellpulse.training import discovery
from tests.comparison import assert_same_rows
from tests.samples import (
    make_cells_df,
    make_data_dir,
    make_df,
    in_cell,
    make_post,
    make_posts_df,
    collect_sorted_rows,
)

NO_BROADCAST_BY_FILE_SIZE = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_large_lookup_is_not_broadcast_despite_small_files(spark):
    lookup = LookupTable(materialize(spark.range(100), "test"))
    with default_settings(spark, {MAX_ROWS_SETTING: "99"}):
        assert not re.search(
            "Broadcast", get_final_plan(lookup.join_to(spark.range(5_000), ["id"]))
        )


def test_large_topic_weight_table_is_collected_only_as_matrix(
    spark, model_dir, monkeypatch
):
    monkeypatch.setattr(topics, "_MAX_LOOSE_WEIGHTS", 3)
    model = TopicModel.load(spark, model_dir)
    labelled_df = with_topic(make_df(spark, text=["a game", "the rain rain"]), model)
    assert collect_sorted_rows(labelled_df, "topic", "score") == [
        ("sport", 2.0),
        ("weather", 3.0),
    ]
    assert model.shipped is not None and "local" not in vars(model.weights)


def test_replay_scales_batch_size_and_preserves_all_rows_in_order(spark, tmp_path):
    lines = spark.range(100_000).selectExpr("id", "string(id) AS line")
    playback.create_replay_source(
        lines, f"{tmp_path}/inbox", order=["id"], as_text="line"
    )
    batch_files = sorted(
        tmp_path.glob("inbox/part-*"), key=lambda file: file.stat().st_mtime
    )
    replayed_ids = [
        int(line)
        for batch_file in batch_files
        for line in batch_file.read_text().split()
    ]
    assert len(batch_files) == 40 and replayed_ids == list(range(100_000))
    assert [playback.compute_rows_per_batch(n) for n in (0, 200_000, 10**9)] == [
        500,
        5_000,
        10_000,
    ]


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(
    spark, nothing_is_small, monkeypatch
):
    df = spark.range(20_000, numPartitions=4).selectExpr("int(id % 2 * id) AS id")
    original_join, join_inputs = type(df).join, []
    monkeypatch.setattr(
        type(df),
        "join",
        lambda *args: join_inputs.extend(args[:2]) or original_join(*args),
    )
    assert LookupTable(spark.range(20_000)).join_to(df, ["id"]).count() == 20_000
    salted_df, replicated_df = join_inputs
    assert (
        salted_df.filter("id = 0").distinct().count() == 4
        and replicated_df.count() < 25_000
    )


def test_marker_history_does_not_materialize_text_columns(spark, monkeypatch):
    materialize_spy = Mock(side_effect=materialize)
    monkeypatch.setattr(markers, "materialize", materialize_spy)
    messages = [
        (0, 20, "a"),
        (1, 30, "b"),
        (1, 30, "c"),
        (2, 30, "d"),
        (3, 0, ""),
        (3, 1, "e"),
    ]
    log_df = make_df(
        spark,
        second=[second for second, _, _ in messages],
        message=[
            f"1.0:2.0:0.5:0.5:{n}\t{text}\tsport\tunknown" for _, n, text in messages
        ],
    )
    history = markers.marker_history(
        log_df.withColumn("emit_ts", timestamp_seconds("second"))
    )
    assert collect_sorted_rows(history, "n_messages", "n", "text") == [
        (1, 1, "e"),
        (4, 30, "c"),
    ]
    assert not any(
        "string" in call.args[0].schema.simpleString()
        for call in materialize_spy.mock_calls
    )


def capture_executed_plans(spark, action) -> list[str]:
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(60)
        executions = [executions.apply(i) for i in range(executions.size())]
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    action()
    return [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]


def test_micro_batch_is_written_without_sort(spark, tmp_path):
    df = spark.range(6).withColumn("at", timestamp_seconds(col("id") * 43_200))
    (plan,) = capture_executed_plans(
        spark, lambda: write_batch(df, str(tmp_path), 0, day_of="at")
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(list(tmp_path.glob("day=*/batch=0"))) == 3


def test_backlog_shares_state_rows_across_windows(spark, tmp_path, model_dir):
    rows = (
        make_post(i, i / 2 + (i % 3 - 1) / 1e6, text=f"t{i}" if i % 7 else None)
        for i in range(120)
    )
    input_dir = make_data_dir(tmp_path, model_dir, rows)
    window = SlidingWindow(*(timedelta(seconds=seconds) for seconds in (5, 2, 1)))
    job = StreamJob(spark, inputs.post_source(input_dir), f"{tmp_path}/checkpoint")
    cells = job.with_watermark(assign_located_cells(project_geo(job.input)))
    summaries = summarize_windows(cells, window, step=timedelta(seconds=31))
    job.append("summaries", summaries, f"{tmp_path}/summaries").finish()
    expected = summarize_windows(inputs.cells(spark, input_dir), window).drop("texts")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/summaries").drop("texts"), expected
    )
    state_df = spark.read.load(
        f"{tmp_path}/checkpoint/summaries", "statestore", batchId=0
    )
    assert state_df.count() == 4 and expected.count() > 30


def test_erasure_does_not_shuffle_retained_rows(spark, tmp_path, models):
    store = ErasableStore(spark, str(tmp_path), models)
    store.create(make_posts_df(spark, (make_post(i, i) for i in range(20))))
    with default_settings(spark, NO_BROADCAST_BY_FILE_SIZE):
        plans = capture_executed_plans(
            spark, lambda: store.erase(make_df(spark, post_id=[3]))
        )
    (staging_plan,) = (
        plan for plan in plans if re.search(r"Command \S+/new-summaries-", plan)
    )
    final_write_plans = [
        plan for plan in plans if re.search(r"Command \S+/(summaries|posts),", plan)
    ]
    assert "SortMergeJoin" not in staging_plan
    assert len(final_write_plans) == 2 and not any(
        "Exchange" in plan for plan in final_write_plans
    )
    assert store.posts().count() == 19


def test_only_hot_cells_are_exploded_to_one_row_per_term(spark, monkeypatch):
    monkeypatch.setattr(discovery, "_CALM_CELL_BYTES", 30)
    cell_texts = [
        (1, "Sea the sky"),
        (1, "sea"),
        (1, None),
        (2, "the"),
        *[(3, "a song, a sea")] * 9,
    ]
    rows = (
        make_post(i, i, in_cell(cell, 0), text)
        for i, (cell, text) in enumerate(cell_texts)
    )
    documents, hot_cell_terms = discovery._documents(make_cells_df(spark, rows))
    document_terms = documents.selectExpr(
        "cell_lat", "sort_array(terms) AS terms", "size(buckets) AS n"
    )
    assert collect_sorted_rows(document_terms) == [(1, ["sea", "sky"], 2), (3, None, 2)]
    assert collect_sorted_rows(hot_cell_terms, "cell_lat", "term") == [
        (3, "sea"),
        (3, "song"),
    ]


def test_repair_shuffles_only_rows_affected_by_late_posts(spark, tmp_path):
    arrival_time = expr("received_at + make_dt_interval(0, int(post_id = 3))")
    posts = make_posts_df(spark, (make_post(i, i) for i in range(20))).withColumn(
        "received_at", arrival_time
    )
    table = EventTimeSummaries(spark, str(tmp_path))
    table.create(posts)
    with default_settings(spark, NO_BROADCAST_BY_FILE_SIZE):
        plans = [
            *capture_executed_plans(spark, lambda: table.repair(posts)),
            get_final_plan(table.read()),
        ]
    assert not any(re.search("SortMergeJoin.*Left(Semi|Anti)", plan) for plan in plans)
    assert collect_sorted_rows(table.read().select("action").distinct()) == [
        ("kept",),
        ("updated",),
    ]
