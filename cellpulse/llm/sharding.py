"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to a stable slot, one of a few thousand, and a small map assigns slots to shards.
Balancing needs only the byte size of each slot. Rebalancing updates the map, so only records in
reassigned slots have to move.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from cellpulse.sources import files

DEFAULT_SLOTS = 4096
MAX_SLOTS = 1 << 16
# Number of hash buckets per slot. Rows are numbered independently within each bucket.
_LANES = 16


@dataclass(frozen=True)
class RecordColumns:
    """Column names for a record's key, its size, and an optional group key for co-location."""

    key: str
    size: str
    group: str | None = None

    def slot(self, n_slots: int, scattered: Sequence[int] = ()) -> Column:
        """Hash a record to a slot by its group, or by its key if that slot is in `scattered`."""
        group_slot = pmod(xxhash64(self.group or self.key), lit(n_slots))
        key_slot = pmod(xxhash64(self.key), lit(n_slots))
        return (
            when(group_slot.isin(list(scattered)), key_slot)
            .otherwise(group_slot)
            .cast("int")
        )

    def slot_bytes(
        self, df: DataFrame, n_slots: int, scattered: Sequence[int]
    ) -> list[int]:
        """Return the total size of the records in each slot."""
        totals = dict(
            df.groupBy(self.slot(n_slots, scattered)).agg(F.sum(self.size)).collect()
        )
        return [totals.get(slot) or 0 for slot in range(n_slots)]


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment and the slot sizes it was computed from.

    Records in a group share a slot unless that slot would exceed the mean shard size, e.g. when a
    text is heavily duplicated. Such skewed slots are listed in `scattered` and rehashed by key.
    """

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    sizes: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        columns: RecordColumns,
        n_shards: int,
        n_slots: int = DEFAULT_SLOTS,
    ) -> Self:
        """Build the first version by assigning slots, largest first, to the least-loaded shard."""
        if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
            raise ValueError(f"need 1 <= n_shards <= n_slots <= {MAX_SLOTS}")
        sizes, scattered = _measure_slot_sizes(df, columns, n_shards, n_slots, ())
        shard_of = _place_unassigned_slots([n_shards] * n_slots, sizes, n_shards)
        return cls(1, n_shards, tuple(shard_of), tuple(sizes), scattered)

    def rebalanced(
        self,
        df: DataFrame,
        columns: RecordColumns,
        n_shards: int,
        tolerance: float = 0.01,
    ) -> Self:
        """Return the next version, balancing `df` across `n_shards` shards with few slot moves.

        Slots move from the most-loaded to the least-loaded shard until the gap is at most
        `tolerance` times the mean load, or no single move reduces it. Slots that now exceed the
        mean shard size are first added to `scattered`, and existing entries are never removed.
        """
        if not 1 <= n_shards <= len(self.shard_of):
            raise ValueError(f"n_shards must be from 1 to {len(self.shard_of)}")
        sizes, scattered = _measure_slot_sizes(
            df, columns, n_shards, len(self.shard_of), self.scattered
        )
        shard_of = _rebalance_shards(
            _place_unassigned_slots(self.shard_of, sizes, n_shards),
            sizes,
            n_shards,
            tolerance,
        )
        return type(self)(
            self.version + 1, n_shards, tuple(shard_of), tuple(sizes), scattered
        )

    def moves_from(self, old_map: Self) -> dict[int, tuple[int, int]]:
        """Return {slot: (old shard, new shard)} for the slots reassigned since `old_map`."""
        shard_pairs = enumerate(zip(old_map.shard_of, self.shard_of, strict=True))
        return {slot: (old, new) for slot, (old, new) in shard_pairs if old != new}

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the table at `path`. A stored version is never overwritten."""
        slots = spark.range(0, len(self.shard_of), numPartitions=1)
        slots.select(
            slots.id.cast("int").alias("slot"),
            _lookup_by_slot(self.shard_of, slots.id).cast("int").alias("shard"),
            _lookup_by_slot(self.sizes, slots.id).alias("bytes"),
            slots.id.isin(list(self.scattered)).alias("scattered"),
            lit(self.n_shards).alias("n_shards"),
        ).write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> Self:
        """Load a stored version, defaulting to the latest one with a `_SUCCESS` marker."""
        if version is None:
            names = files.list_names(spark, path)
            committed = [
                name for name in names if files.exists(spark, f"{path}/{name}/_SUCCESS")
            ]
            if not committed:
                raise FileNotFoundError(f"{path} holds no slot map")
            version = max(int(name.removeprefix("version=")) for name in committed)
        rows = sorted(spark.read.parquet(f"{path}/version={version}").take(MAX_SLOTS))
        return cls(
            version,
            rows[0].n_shards,
            tuple(row.shard for row in rows),
            tuple(row.bytes for row in rows),
            tuple(row.slot for row in rows if row.scattered),
        )


def assign_shards(
    df: DataFrame, columns: RecordColumns, slot_map: SlotMap
) -> DataFrame:
    """Add `virtual_slot` and `shard` columns to `df` without a shuffle.

    Null keys and groups are hashed like any other value, and a null size counts as zero. Duplicate
    rows share a slot, and a record is never split, regardless of size. Existing columns with those
    two names are overwritten and all others are preserved. Empty input produces empty output.
    """
    slot = columns.slot(len(slot_map.shard_of), slot_map.scattered)
    shard = _lookup_by_slot(slot_map.shard_of, col("virtual_slot")).cast("int")
    return df.withColumn("virtual_slot", slot).withColumn("shard", shard)


def find_reassigned_rows(
    df: DataFrame, columns: RecordColumns, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return rows whose `shard` in `new_map` differs from their `former_shard` in `old_map`."""
    old_assignments = assign_shards(df, columns, old_map).withColumn(
        "former_shard", col("shard")
    )
    return assign_shards(old_assignments, columns, new_map).filter(
        col("shard") != col("former_shard")
    )


def number_rows(sharded_df: DataFrame, columns: RecordColumns) -> DataFrame:
    """Add a contiguous, zero-based `position` within each shard to the output of `assign_shards`.

    Rows are numbered within hash buckets of each slot. Offsets come from the bucket row counts (at
    most `MAX_SLOTS` * 16 buckets), so no task has to sort a whole shard.
    """
    slot_bucket = pmod(F.hash(columns.key), lit(_LANES))
    bucket_id = (col("virtual_slot") * _LANES + slot_bucket).alias("part")
    bucketed = sharded_df.select(struct("*").alias("row"), "shard", bucket_id)
    bucket_counts = bucketed.groupBy("shard", "part").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - col("count")
    offsets = broadcast(bucket_counts.select("part", bucket_offset.alias("offset")))
    index_in_bucket = (
        row_number().over(Window.partitionBy("part").orderBy(bucketed.row[columns.key]))
        - 1
    )
    position = col("offset") + col("within")
    numbered = bucketed.withColumn("within", index_in_bucket).join(offsets, "part")
    return numbered.select(
        bucketed.row.withField("position", position).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame, columns: RecordColumns, slot_map: SlotMap, path: str
) -> None:
    """Write `df` as Parquet partitioned by shard; large shards are written by multiple tasks."""
    sharded_df = assign_shards(df, columns, slot_map)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _measure_slot_sizes(
    df: DataFrame,
    columns: RecordColumns,
    n_shards: int,
    n_slots: int,
    scattered: tuple[int, ...],
) -> tuple[list[int], tuple[int, ...]]:
    """Return slot sizes and updated `scattered` after rehashing slots above the mean shard size."""
    sizes = columns.slot_bytes(df, n_slots, scattered)
    mean_load = sum(sizes) / n_shards
    if skewed_slots := {
        slot for slot, size in enumerate(sizes) if size > mean_load
    }.difference(scattered):
        scattered = tuple(sorted(skewed_slots.union(scattered)))
        sizes = columns.slot_bytes(df, n_slots, scattered)
    return sizes, scattered


def _lookup_by_slot(values: Sequence[int], slot: Column) -> Column:
    """Look up `values[slot]` in a single packed literal to keep the query plan small."""
    width = max(len(str(value)) for value in values)
    packed = lit("".join(f"{value:0{width}}" for value in values).encode())
    return (
        substring(packed, slot.cast("int") * width + 1, width)
        .cast("string")
        .cast("long")
    )


def _place_unassigned_slots(
    shard_of: Sequence[int], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Assign each slot without a valid shard to the least-loaded shard, largest slot first."""
    shard_of, loads = list(shard_of), [0] * n_shards
    for shard, size in zip(shard_of, sizes):
        if shard < n_shards:
            loads[shard] += size
    load_heap = sorted(zip(loads, range(n_shards)))
    unassigned = [slot for slot, shard in enumerate(shard_of) if shard >= n_shards]
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        if sizes[slot]:
            load, shard_of[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + sizes[slot], shard_of[slot]))
        else:
            # Distribute empty slots evenly, since they will receive data later.
            shard_of[slot] = slot % n_shards
    return shard_of


def _rebalance_shards(
    shard_of: list[int], sizes: Sequence[int], n_shards: int, tolerance: float
) -> list[int]:
    slots_by_shard = [[] for _ in range(n_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(sizes) if size > 0
    ):
        slots_by_shard[shard_of[slot]].append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    mean_load = sum(loads) / n_shards
    while (gap := max(loads) - min(loads)) > tolerance * mean_load:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        ideal_move_size = min(loads[source] - mean_load, mean_load - loads[target])
        size, slot = slots_by_shard[source].pop(
            max(0, bisect_left(slots_by_shard[source], (ideal_move_size + 1,)) - 1)
        )
        if size >= gap:
            break
        insort(slots_by_shard[target], (size, slot))
        shard_of[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )
    return shard_of
