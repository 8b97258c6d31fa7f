"""Write and maintain sliding-window tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cellpulse.defaults import ALLOWED_DELAY, WINDOW
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.times import SlidingWindow
from cellpulse.operators.posts import assign_cell, is_late, assign_located_cells
from cellpulse.operators.windows import (
    EVENT_TIME_ORDER,
    explode_windows,
    summarize_cells,
    summarize_windows,
    window_collect,
)
from cellpulse.sources.keyed_table import KeyedTable
from cellpulse.sources.lookup import broadcast_if_small
from cellpulse.sources.scratch import ScratchScope, materialize
from cellpulse.sources.tables import read_output, write_by_day

WINDOW_GROUP_SCHEMA = (
    "window_end timestamp, cell_lat bigint, cell_lng bigint, n bigint, members array<struct<"
    "received_at: timestamp, post_id: bigint, lat: double, lng: double, text: string>>"
)
_SUMMARY_SCHEMA = (
    "window_end timestamp, cell_lat bigint, cell_lng bigint, n bigint, lat double, lng double, "
    "text string, action string"
)


def store_window_groups(
    posts: DataFrame, target_path: str, window: SlidingWindow = WINDOW
) -> DataFrame:
    """Write posts grouped by window and cell, and return the table.

    The table follows `WINDOW_GROUP_SCHEMA` and is partitioned by the UTC day of `window_end`.
    """
    write_by_day(window_collect(assign_cell(posts), window), target_path, "window_end")
    return read_output(posts.sparkSession, target_path, WINDOW_GROUP_SCHEMA)


class EventTimeSummaries:
    """Event-time window summaries on `created_at` that can be updated with late-arriving posts.

    `action` records whether a summary was `kept` from the initial load, `updated` by late posts,
    or `inserted` because all its posts were late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_delay: timedelta = ALLOWED_DELAY,
        window: SlidingWindow = WINDOW,
    ):
        self._table = KeyedTable(
            spark, path, _SUMMARY_SCHEMA, ["window_end", *CELL_COLUMNS]
        )
        self._late = is_late(allowed_delay)
        self._window = window

    def read(self) -> DataFrame:
        """Read the stored summaries."""
        return self._table.read()

    def create(self, posts: DataFrame) -> None:
        """Write summaries of the on-time posts, unless the table already exists."""
        on_time_posts = assign_located_cells(posts).filter(~self._late)
        summaries = summarize_windows(on_time_posts, self._window, EVENT_TIME_ORDER)
        self._table.upsert(summaries.withColumn("action", lit("kept")), version=0)

    def repair(self, posts: DataFrame) -> None:
        """Recompute and upsert the summaries affected by late posts.

        `posts` must include both on-time and late posts. A late post's text may belong in the
        middle of the concatenated text, so affected summaries are recomputed in full. Summaries
        whose post count is unchanged are not rewritten.
        """
        key_columns = self._table.keys
        windowed_posts = explode_windows(
            assign_located_cells(posts), self._window, "created_at"
        )
        with ScratchScope(posts.sparkSession):
            affected_keys = materialize(
                windowed_posts.filter(self._late).select(*key_columns).distinct(),
                "touched",
            )
            self._remake(windowed_posts, broadcast_if_small(affected_keys))

    def _remake(self, windowed_posts: DataFrame, affected_keys: DataFrame) -> None:
        key_columns = self._table.keys
        recomputed = summarize_cells(
            windowed_posts.join(affected_keys, key_columns, "semi").groupBy(
                *key_columns
            ),
            EVENT_TIME_ORDER,
        )
        existing = self.read().join(affected_keys, key_columns, "semi")
        existing = existing.select(*key_columns, col("n").alias("stored_n"), "action")
        changes = recomputed.join(existing, key_columns, "left").filter(
            ~col("n").eqNullSafe(col("stored_n"))
        )
        action = when(col("action").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        self._table.upsert(changes.withColumn("action", action))
