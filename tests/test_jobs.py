"""Tests for batch job idempotency, incremental runs and failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, pmod

from cellpulse.jobs.backfill import backfill_feed
from cellpulse.jobs.erasure import ErasableStore
from cellpulse.jobs.ingest import PostArchive, ingest_lines
from cellpulse.jobs.labels import PostLabels
from cellpulse.jobs.windows import EventTimeSummaries
from cellpulse.plans import inputs
from cellpulse.sources.keyed_table import DELETED, KeyedTable
from cellpulse.sources.tables import read_table
from tests.samples import make_df, make_post, make_posts_df, collect_sorted_rows


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_backfill_rerun_overwrites_only_requested_partition(
    spark, data_dir, models, tmp_path
):
    source = inputs.post_source(data_dir)
    day = date(2024, 2, 27)
    all_rows = collect_sorted_rows(backfill_feed(spark, source, models, str(tmp_path)))
    files_before = list_parquet_files(tmp_path)
    assert (
        collect_sorted_rows(
            backfill_feed(spark, source, models, str(tmp_path), day, day)
        )
        == all_rows
    )
    assert {
        path.parent.name for path in files_before ^ list_parquet_files(tmp_path)
    } == {"day=2024-02-27"}


def test_incremental_and_repeated_ingestion_writes_each_line_once(
    spark, data_dir, tmp_path
):
    lines = read_table(spark, data_dir, "post_lines")
    target = str(tmp_path / "posts")
    quarantine = str(tmp_path / "quarantine")
    even, odd = (
        lines.filter(pmod("line_id", lit(2)) == remainder) for remainder in (0, 1)
    )
    reports = [ingest_lines(batch, target, quarantine) for batch in (even, odd, odd)]
    report = reports[0].union(reports[2])
    posts = report.filter("status = 'post'").drop("status")
    assert collect_sorted_rows(
        spark.read.parquet(target), *posts.columns
    ) == collect_sorted_rows(posts)
    rejects = lines.join(
        report.filter("status IN ('malformed', 'no_post')"), lines.columns[:2]
    )
    columns = (*lines.columns, "status")
    assert (
        collect_sorted_rows(spark.read.parquet(quarantine), *columns)
        == collect_sorted_rows(rejects, *columns)
        != []
    )


def test_archive_merge_is_idempotent(spark, data_dir, tmp_path):
    archive = PostArchive(spark, str(tmp_path))
    snapshots = []
    for _ in range(2):
        archive.create(inputs.posts(spark, data_dir))
        archive.merge(read_table(spark, data_dir, "post_lines"))
        snapshots.append(collect_sorted_rows(archive.read()))
    assert snapshots[0] == snapshots[1]
    assert {row[1] for row in snapshots[0]} == {"kept", "inserted", "replaced"}


def test_repair_is_idempotent_and_writes_only_affected_summaries(spark, tmp_path):
    rows = [
        make_post(1, 0.2, text="a"),
        make_post(2, 0.6, text="c"),
        make_post(3, 50, text="z"),
    ]
    posts = make_posts_df(
        spark,
        [*rows, make_post(4, 30.4, text="b", delay=30), make_post(5, 40, delay=20)],
    )
    summaries = EventTimeSummaries(spark, str(tmp_path))
    summaries.create(posts)
    for _ in range(2):
        summaries.repair(posts)
        assert collect_sorted_rows(
            summaries.read(), "window_end", "text", "action"
        ) == [
            (2, " c b a", "updated"),
            (4, " c b a", "updated"),
            (22, " ", "inserted"),
            (24, " ", "inserted"),
            (52, " z", "kept"),
            (54, " z", "kept"),
        ]
    assert [spark.read.parquet(f"{tmp_path}/{n}-{n}-*").count() for n in range(3)] == [
        4,
        4,
        0,
    ]


def test_erasure_purges_data_when_retried_after_failure(
    spark, models, tmp_path, monkeypatch
):
    rows = [make_post(1, -0.5, text="game"), make_post(2, 0.5, text="private rain")]
    rows += [
        make_post(2, 86_410, text="private rain"),
        make_post(3, 9, None, "private"),
    ]
    posts = make_posts_df(spark, rows)
    erasure_requests = make_df(spark, post_id=[2, 2, 3, 99])
    store = ErasableStore(spark, str(tmp_path), models)
    store.create(posts)

    def fail_on_posts_rewrite(table, *args):
        if table == "posts":
            raise ConnectionError("made-up outage")
        ErasableStore._rewrite(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "_rewrite", fail_on_posts_rewrite)
        store.erase(erasure_requests)
    for _ in range(2):
        store.create(posts)
        store.erase(erasure_requests)
        assert collect_sorted_rows(
            store.report(), "window_end", "action", "n", "text"
        ) == [
            (0, "kept", 1, " game"),
            (2, "updated", 1, " game"),
            (4, "updated", 1, " game"),
            (86_412, "deleted", 0, None),
            (86_414, "deleted", 0, None),
        ]
    assert collect_sorted_rows(store.posts(), "post_id") == [(1,)]
    assert not any(
        "private" in str(pq.read_table(f).to_pylist())
        for f in list_parquet_files(tmp_path)
    )


def test_rollout_increments_revision_of_changed_posts_once(spark, models, tmp_path):
    rows = [
        make_post(1, 0, text="rain"),
        make_post(2, 0, text="game"),
        make_post(2, 9, text="rain"),
    ]
    posts = make_posts_df(spark, rows)
    labels = PostLabels(spark, str(tmp_path))
    for model in (models.topics, models.topics.pruned(2), models.topics.pruned(2)):
        labels.roll_out(posts, model)
    assert collect_sorted_rows(labels.read()) == [
        (1, "weather", "sport", 2),
        (2, "sport", "sport", 1),
    ]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], fold_every=2
    )


def test_keyed_table_matches_dict_across_compactions_version_gaps_and_deletes(
    spark, table, tmp_path
):
    assert (table.version, table.read().count(), table.last_changes().count()) == (
        -1,
        0,
        0,
    )
    expected = {}
    for version in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10):
        keys, deleted = [version % 4, 4 + version % 3], [False, version % 2 == 0]
        table.upsert(
            make_df(spark, key=keys, value=[version] * 2, **{DELETED: deleted}), version
        )
        expected |= {
            key: None if is_deleted else version
            for key, is_deleted in zip(keys, deleted)
        }
        assert collect_sorted_rows(table.read()) == sorted(
            kv for kv in expected.items() if kv[1] is not None
        )
        assert collect_sorted_rows(table.last_changes(), "key", DELETED) == list(
            zip(keys, deleted)
        )
    assert len(table.superseded()) == len(list(tmp_path.glob("*-*"))) - 3


def test_upsert_skips_duplicate_versions_and_is_atomic(spark, table):
    table.upsert(make_df(spark, key=[1], value=[1]))
    table.upsert(make_df(spark, key=[1], value=[2]), version=0)
    failing_expr = expr("if(id < 3, id, raise_error('made-up failure'))")
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(4).select(col("id").alias("key"), failing_expr.alias("value"))
        )
    assert (table.version, collect_sorted_rows(table.read())) == (0, [(1, 1)])
    table.upsert(make_df(spark, key=[2], value=[2]))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]


def test_upsert_rejects_stale_writer(spark, table):
    table.upsert(make_df(spark, key=[1], value=[1]))
    other_writer = KeyedTable(spark, table.path, "key bigint, value bigint", ["key"])
    other_writer.upsert(make_df(spark, key=[2], value=[2]))
    with pytest.raises(RuntimeError, match="another writer"):
        table.upsert(make_df(spark, key=[3], value=[3]))
