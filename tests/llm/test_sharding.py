import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cellpulse.llm import queries
from cellpulse.llm.sharding import (
    RecordColumns,
    SlotMap,
    assign_shards,
    find_reassigned_rows,
    number_rows,
    write_shards,
)
from tests.llm.corpora import with_conflicting_columns, table

SCHEMA = "doc_id long, size long, text string"
RECORDS = RecordColumns("doc_id", "size", group="text")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one text and the rest form pairs."""
    rng = random.Random(13)
    data = [
        (n, rng.randrange(1, 500), str(n // 3) if n % 3 else "hot")
        for n in range(15_000)
    ]
    return table(spark, data, SCHEMA)


def collect_shard_sizes(df, slot_map):
    return dict(
        assign_shards(df, RECORDS, slot_map).groupBy("shard").sum("size").collect()
    )


def test_query_balances_bytes_and_numbers_rows(spark, corpus_dir):
    result = queries.sharded_documents(spark, corpus_dir).collect()
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    encoded = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes") for n, text in encoded.items()
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)

    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_groups_are_colocated_unless_larger_than_a_shard(rows):
    slot_map = SlotMap.plan(rows, RECORDS, 8)
    sizes = collect_shard_sizes(rows, slot_map).values()
    assert max(sizes) < 1.001 * min(sizes)
    assignments = (
        assign_shards(rows, RECORDS, slot_map)
        .select("text", "shard")
        .distinct()
        .collect()
    )
    split_groups = {
        text: n for text, n in Counter(row.text for row in assignments).items() if n > 1
    }
    assert split_groups["hot"] == 8 and len(split_groups) < 8


@pytest.mark.parametrize("n_shards", [7, 8, 9])
def test_rebalancing_keeps_data_movement_near_minimum(rows, n_shards):
    old_map = SlotMap.plan(rows, RECORDS, 8)
    new_map = old_map.rebalanced(rows, RECORDS, n_shards)
    sizes = collect_shard_sizes(rows, new_map)
    assert len(sizes) == n_shards and max(sizes.values()) < 1.02 * min(sizes.values())
    moved_fraction = sum(
        new_map.sizes[slot] for slot in new_map.moves_from(old_map)
    ) / sum(new_map.sizes)
    assert moved_fraction <= 1.05 * abs(n_shards - 8) / max(n_shards, 8)


def test_rebalancing_splits_groups_that_exceed_new_shard_size(rows):
    old_map = SlotMap.plan(rows, RECORDS, 2)
    new_map = old_map.rebalanced(rows, RECORDS, 8)
    sizes = collect_shard_sizes(rows, new_map).values()
    assert not old_map.scattered and max(sizes) < 1.02 * min(sizes)

    old, new = (
        dict(assign_shards(rows, RECORDS, slot_map).select("doc_id", "shard").collect())
        for slot_map in (old_map, new_map)
    )
    reassigned_df = find_reassigned_rows(rows, RECORDS, old_map, new_map).select(
        "doc_id", "former_shard", "shard"
    )
    assert set(reassigned_df.collect()) == {
        (n, old[n], new[n]) for n in old if old[n] != new[n]
    }


def test_slot_map_versions_are_persisted_separately(spark, rows, tmp_path):
    old_map = SlotMap.plan(rows, RECORDS, 3)
    map_dir = str(tmp_path / "map")
    new_map = old_map.rebalanced(rows.filter("doc_id < 900"), RECORDS, 4)
    for slot_map in (old_map, new_map):
        slot_map.save(spark, map_dir)
    (tmp_path / "map" / "version=3").mkdir()
    assert (
        SlotMap.load(spark, map_dir) == new_map
        and SlotMap.load(spark, map_dir, 1) == old_map
    )
    with pytest.raises(AnalysisException):
        old_map.save(spark, map_dir)

    write_shards(rows, RECORDS, old_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert dict(
        written_df.groupBy("shard").sum("size").collect()
    ) == collect_shard_sizes(rows, old_map)


@pytest.mark.parametrize(
    "listed",
    [
        [],
        [(None, None, None), (1, 0, ""), (2, 9, "a"), (2, 9, "a"), (3, 10**12, "long")],
    ],
)
def test_sharding_handles_edge_cases(spark, listed):
    df = with_conflicting_columns(
        table(spark, listed, SCHEMA), "shard", "position", "within"
    )
    result = number_rows(
        assign_shards(df, RECORDS, SlotMap.plan(df, RECORDS, 4)), RECORDS
    )
    assert result.columns == [*df.columns, "virtual_slot"]
    result = result.collect()
    assert Counter(row[:3] for row in result) == Counter(listed)
    assert len({(row.shard, row.position) for row in result}) == len(listed)
    assert all(row.part == row.row == row.within == "extra" for row in result)
