"""Test that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import os
from dataclasses import replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellpulse.analytics.sketches import heavy_cells
from cellpulse.models import SentimentModel
from cellpulse.operators.posts import assign_cell, is_late, project_geo
from cellpulse.operators.windows import window_key_count
from cellpulse.plans import inputs, windows
from cellpulse.sources.tables import Source, read_output, read_table
from cellpulse.streaming import digests, event_time, live_map
from cellpulse.streaming.job import StreamJob
from cellpulse.streaming.learning import OnlineSentiment, build_online_learning_job
from tests.comparison import assert_same_rows, run_sql
from tests.samples import SHORT_TRACE, make_post, make_raw_table, collect_sorted_rows
from tests.test_estimates import assert_heavy_hitters_within_bounds


class StreamingJobHarness:
    """Manage the directories and input files for a streaming job under test."""

    def __init__(self, spark, base_dir: Path, data_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.data_dir = data_dir
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.source = Source(str(self.inbox), files_per_batch=1)
        self.target, self.side, self.checkpoint = (
            str(base_dir / name) for name in ("out", "side", "ckpt")
        )

    def deliver(self, table):
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(table, self.inbox / f"{file_index}.parquet")
        os.utime(
            self.inbox / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )

    def play_with_a_crash(
        self, job_factory, table_name="raw_posts", order_col="received_at"
    ):
        """Run the job over four micro-batches, replaying the second after a simulated crash.

        Batch boundaries split rows with equal `order_col` values when there are enough ties.
        """
        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet").sort_by(order_col)
        sort_keys = rows[order_col].to_pylist()
        tie_indices = [
            i for i in range(1, len(sort_keys)) if sort_keys[i] == sort_keys[i - 1]
        ]
        candidates = tie_indices if len(tie_indices) > 20 else range(len(sort_keys))
        boundaries = [
            0,
            *(candidates[len(candidates) * k // 4] for k in (1, 2, 3)),
            len(sort_keys),
        ]
        for batch_index, (start, end) in enumerate(pairwise(boundaries)):
            self.deliver(rows[start:end])
            if batch_index == 1:
                job_factory().catch_up()
                self.forget_last("commits")
        job_factory().finish()

    def forget_last(self, log_name):
        """Delete the latest `offsets` or `commits` entry to simulate a crash before its write."""
        for log_dir in Path(self.checkpoint).glob(f"*/{log_name}"):
            last_batch_id = max(int(path.name) for path in log_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (log_dir / name).unlink(missing_ok=True)

    def state_rows(self, output_name):
        return (
            self.spark.read.format("statestore")
            .load(f"{self.checkpoint}/{output_name}")
            .count()
        )

    def assert_gives(self, actual, expected_sql):
        """Assert that the output matches the result of `expected_sql`.

        `actual` is either a DataFrame or a schema string used to read the target directory.
        """
        if isinstance(actual, str):
            actual = read_output(self.spark, self.target, actual)
        assert_same_rows(actual, run_sql(expected_sql, self.data_dir))


@pytest.fixture
def rig(spark, tmp_path, data_dir) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path, data_dir)


def test_live_map_rejects_out_of_order_batch(spark, rig, model_dir):
    paths = (rig.target, rig.checkpoint, model_dir, model_dir)
    rig.deliver(make_raw_table([make_post(1, 60)]))
    live_map.build_live_map_job(spark, rig.source, *paths).catch_up()
    rig.deliver(make_raw_table([make_post(2, 0)]))
    with pytest.raises(StreamingQueryException, match="older than"):
        live_map.build_live_map_job(spark, rig.source, *paths).catch_up()
    assert collect_sorted_rows(
        live_map.LiveMap(spark, rig.target).read(), "last_seen"
    ) == [(60,)]


def test_rerunning_finish_closes_windows_left_open_by_crash(spark, rig):
    rig.deliver(make_raw_table(SHORT_TRACE))
    job = StreamJob(spark, Source(str(rig.inbox)), rig.checkpoint)
    closed_windows = []
    counts = window_key_count(job.with_watermark(assign_cell(project_geo(job.input))))
    job.for_each_batch(
        "counts",
        counts,
        lambda batch_df, _: closed_windows.extend(collect_sorted_rows(batch_df)),
    )
    job.finish()
    for log_name in ("commits", "offsets"):
        rig.forget_last(log_name)
    closed_windows.clear()
    job.finish()
    assert closed_windows == [(2, 2), (4, 3), (6, 3), (22, 1), (24, 1)]


def test_event_time_windows(spark, rig, data_dir):
    paths = (rig.target, rig.side, rig.checkpoint)
    rig.play_with_a_crash(
        partial(event_time.event_time_windows, spark, rig.source, *paths)
    )
    rig.assert_gives(event_time.WINDOW_SUMMARIES, windows.EVENT_TIME_WINDOWS_STREAM_SQL)
    late_df = read_table(spark, data_dir, "raw_posts").filter(is_late())
    columns = ("id", "received_at")
    assert collect_sorted_rows(
        spark.read.parquet(rig.side), *columns
    ) == collect_sorted_rows(late_df, *columns)
    assert rig.state_rows("summaries") == 0


def test_heavy_cells(spark, rig, data_dir):
    paths = (rig.target, rig.checkpoint)
    rig.play_with_a_crash(
        partial(digests.build_heavy_cell_job, spark, rig.source, *paths)
    )
    heavy_hitters = heavy_cells(digests.heavy_cell_table(spark, rig.target).read())
    assert_heavy_hitters_within_bounds(heavy_hitters, inputs.cells(spark, data_dir))


def test_online_learning_evaluates_before_training_and_resumes_from_saved_weights(
    spark, rig, tables
):
    rig.data_dir = str(tables / "sf0.01")
    pretrained = SentimentModel.load(spark, rig.data_dir)
    untrained = SentimentModel.of(pretrained.idf.rows, pretrained.weights.rows.limit(0))
    make_learner = partial(OnlineSentiment, spark, rig.target, untrained)
    rig.play_with_a_crash(
        lambda: build_online_learning_job(
            spark, rig.source, make_learner(), rig.checkpoint
        ),
        "sentiment_examples",
        "example_id",
    )
    results = collect_sorted_rows(
        make_learner().test_results(), "batch", "n_tested", "accuracy"
    )
    batch_ids, tested_counts, accuracy = zip(*results)
    labelled_df = read_table(spark, rig.data_dir, "sentiment_examples").dropna(
        subset="is_positive"
    )
    assert (batch_ids, sum(tested_counts)) == ((0, 1, 2, 3), labelled_df.count())
    assert accuracy[0] == 0 and accuracy[-1] > 0.6
