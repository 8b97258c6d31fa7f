"""The live map's backing table, which holds the latest classified summary for each cell."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
    struct,
    unix_micros,
    when,
)

from cellpulse.defaults import TTL
from cellpulse.functions.geo import CELL_COLUMNS, is_at_origin
from cellpulse.functions.text import concat_texts
from cellpulse.functions.times import to_micros, period_number
from cellpulse.models import Models
from cellpulse.operators.classify import classify_cells
from cellpulse.operators.posts import assign_located_cells, project_geo
from cellpulse.operators.tracking import to_single_entries, expire_entries
from cellpulse.operators.windows import cell_centroid, cell_count
from cellpulse.sources.keyed_table import DELETED, KeyedTable
from cellpulse.sources.tables import Source
from cellpulse.streaming.job import LateInputError, StreamJob

_ENTRY_COLUMNS = ("emit_ts", "post_id", "lat", "lng", "text")
_TABLE_SCHEMA = (
    "cell_lat bigint, cell_lng bigint, last_seen timestamp, n bigint, lat double, lng double, "
    "text string, topic string, sentiment string, live boolean, entries array<struct<"
    "emit_ts: timestamp, post_id: bigint, lat: double, lng: double, text: string>>"
)


class LiveMap:
    """Table with one row per cell: its summary as of `last_seen` and a `live` flag.

    Live cells also store their entries, and every batch rewrites every live cell, even if only to
    mark it expired. A batch therefore needs only the previous batch's rows, regardless of map size.
    """

    def __init__(self, spark: SparkSession, path: str, ttl: timedelta = TTL):
        self._table = KeyedTable(spark, path, _TABLE_SCHEMA, CELL_COLUMNS)
        self._ttl = ttl
        self._clock: int | None = None

    def read(self) -> DataFrame:
        """Read the stored map. Cells whose latest centroid is (0, 0) have no row."""
        return self._table.read().drop("entries")

    def apply(self, posts: DataFrame, batch_id: int, models: Models) -> None:
        """Upsert a batch of posts idempotently. Raise `LateInputError` if it is out of order."""
        received_micros = unix_micros("received_at")
        batch_start, batch_end = posts.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if batch_end is None or batch_id <= self._table.version:
            return
        if self._clock is None:
            (self._clock,) = (
                self._table.read().agg(F.max(unix_micros("last_seen"))).first()
            )
        if self._clock is not None and batch_start < self._clock:
            raise LateInputError(
                f"batch {batch_id} holds posts older than the map's latest"
            )
        previous = (
            self._table.last_changes()
            .filter("live")
            .select(*CELL_COLUMNS, inline("entries"))
        )
        entries = (
            to_single_entries(assign_located_cells(posts))
            .select(*CELL_COLUMNS, *_ENTRY_COLUMNS)
            .unionByName(previous)
        )
        is_live = unix_micros("last_seen") > batch_end - to_micros(self._ttl)
        updates = classify_cells(self._latest_summaries(entries), models).withColumns(
            {
                "text": concat_texts("texts"),
                "live": is_live,
                "entries": when(is_live, col("entries")),
                DELETED: is_at_origin(),
            }
        )
        self._table.upsert(updates, batch_id)
        self._clock = batch_end

    def _latest_summaries(self, entries: DataFrame) -> DataFrame:
        # Include the time slot in the join key to spread a hot cell's entries across tasks.
        last_slot = period_number("last_seen", self._ttl)
        latest = entries.groupBy(*CELL_COLUMNS).agg(F.max("emit_ts").alias("last_seen"))
        latest = latest.withColumn("slot", explode(array(last_slot - 1, last_slot)))
        slotted = entries.withColumn("slot", period_number("emit_ts", self._ttl))
        recent = expire_entries(
            slotted.join(latest, [*CELL_COLUMNS, "slot"]), col("last_seen"), self._ttl
        )
        newest_first = sort_array(collect_list(struct(*_ENTRY_COLUMNS)), asc=False)
        summaries = recent.groupBy(*CELL_COLUMNS, "last_seen").agg(
            cell_count(), *cell_centroid(), newest_first.alias("entries")
        )
        return summaries.withColumn("texts", col("entries.text"))


def build_live_map_job(
    spark: SparkSession,
    source: Source,
    target: str,
    checkpoint: str,
    topic_model: str,
    sentiment_model: str,
) -> StreamJob:
    """Build a streaming job that keeps the `LiveMap` at `target` up to date."""
    models = Models.load(spark, topic_model, sentiment_model)
    upsert_batch = partial(LiveMap(spark, target).apply, models=models)
    job = StreamJob(spark, source, checkpoint)
    return job.for_each_batch("map", project_geo(job.input), upsert_batch)
