"""Erase deleted posts from the posts table and from every stored summary that includes them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cellpulse.defaults import COMPRESSION, WINDOW
from cellpulse.functions.geo import CELL_COLUMNS
from cellpulse.functions.times import shift_timestamp
from cellpulse.models import Models
from cellpulse.operators.classify import classify_cells
from cellpulse.operators.posts import assign_located_cells
from cellpulse.operators.windows import (
    explode_windows,
    summarize_cells,
    summarize_windows,
)
from cellpulse.sources import files
from cellpulse.sources.lookup import LookupTable, broadcast_if_small
from cellpulse.sources.scratch import ScratchScope, materialize
from cellpulse.sources.tables import (
    append_by_day,
    repartition_by_day,
    collect_distinct_days,
    read_output,
    replace_partitions,
    write_by_day,
)

_KEYS = ["window_end", *CELL_COLUMNS]
_KEY_SCHEMA = "window_end timestamp, cell_lat bigint, cell_lng bigint"
_POST_SCHEMA = (
    "post_id bigint, created_at timestamp, received_at timestamp, text string, lat double, "
    "lng double"
)
_SUMMARY_SCHEMA = (
    f"{_KEY_SCHEMA}, action string, n bigint, lat double, lng double, text string, topic string, "
    "sentiment string"
)


class ErasableStore:
    """Day-partitioned tables of posts and labelled window summaries that support hard deletes.

    An upsert would leave the erased text in older files, so affected partitions are rewritten
    instead. A summary's `action` is `kept` if unchanged since the initial load, or `updated` if
    recomputed. For a `deleted` summary, only the window and cell keys are retained.
    """

    def __init__(self, spark: SparkSession, base_path: str, models: Models):
        self._spark = spark
        self._folder = base_path
        self._models = models

    def posts(self) -> DataFrame:
        """Read the stored posts, including the `day` partition column."""
        return self._read("posts", _POST_SCHEMA, "post_id")

    def summaries(self) -> DataFrame:
        """Read the stored summaries, including the `day` partition column."""
        return self._read("summaries", _SUMMARY_SCHEMA, "window_end")

    def report(self) -> DataFrame:
        """Return the stored summaries plus a tombstone row for each deleted summary."""
        tombstones = read_output(self._spark, f"{self._folder}/deleted", _KEY_SCHEMA)
        tombstones = tombstones.withColumns({"action": lit("deleted"), "n": lit(0)})
        return (
            self.summaries()
            .drop("day")
            .unionByName(tombstones, allowMissingColumns=True)
        )

    def create(self, posts: DataFrame) -> None:
        """Write `posts` and their summaries, unless the store is already initialised."""
        if files.exists(self._spark, f"{self._folder}/_created"):
            return
        summaries = self._labelled(
            summarize_windows(assign_located_cells(posts)), "kept"
        )
        write_by_day(posts, f"{self._folder}/posts", "received_at")
        write_by_day(summaries, f"{self._folder}/summaries", "window_end")
        files.write_marker(self._spark, self._folder, "_created")

    def erase(self, deletion_notices: DataFrame) -> None:
        """Erase every delivery of each `post_id` in `deletion_notices`.

        The posts table is rewritten last, so a retry repeats all earlier steps as long as the
        posts are still present.
        """
        with ScratchScope(self._spark):
            deleted_ids = LookupTable(
                materialize(deletion_notices.select("post_id").distinct(), "notices")
            )
            erased_posts = deleted_ids.join_to(
                self.posts().drop("text"), ["post_id"], "semi"
            )
            erased_posts = materialize(erased_posts, "erased")
            affected_keys = materialize(
                explode_windows(assign_located_cells(erased_posts))
                .select(_KEYS)
                .distinct(),
                "touched",
            )
            remaining_posts = deleted_ids.join_to(self.posts(), ["post_id"], "anti")

            window_starts = affected_keys.select(
                shift_timestamp("window_end", -WINDOW.length).alias("start")
            )
            affected_days = collect_distinct_days(affected_keys, "window_end")
            candidate_posts = remaining_posts.filter(
                col("day").isin(
                    affected_days + collect_distinct_days(window_starts, "start")
                )
            )
            windowed_posts = LookupTable(affected_keys).join_to(
                explode_windows(assign_located_cells(candidate_posts)), _KEYS, "semi"
            )
            recomputed = self._labelled(
                summarize_cells(windowed_posts.groupBy(_KEYS)), "updated"
            )
            recomputed = materialize(recomputed, "remade-summaries")

            deleted_keys = affected_keys.join(recomputed, _KEYS, "anti")
            append_by_day(deleted_keys, f"{self._folder}/deleted", "window_end", _KEYS)
            existing = self.summaries().filter(col("day").isin(affected_days))
            unaffected = existing.join(broadcast_if_small(affected_keys), _KEYS, "anti")
            merged_summaries = unaffected.unionByName(
                repartition_by_day(recomputed, "window_end")
            )
            self._rewrite("summaries", merged_summaries, "window_end", affected_days)

            affected_days = collect_distinct_days(erased_posts, "received_at")
            retained_posts = remaining_posts.filter(col("day").isin(affected_days))
            self._rewrite("posts", retained_posts, "received_at", affected_days)

    def _labelled(self, summaries: DataFrame, action: str) -> DataFrame:
        labelled = classify_cells(summaries, self._models).withColumn(
            "action", lit(action)
        )
        return labelled.drop("window_start", "texts")

    def _rewrite(
        self, table: str, df: DataFrame, time_column: str, days: list[date]
    ) -> None:
        """Overwrite the partitions for `days` with `df`, already repartitioned by `day`.

        Dynamic partition overwrite only replaces partitions that receive rows, so each empty
        partition gets a null placeholder row.
        """
        df = materialize(df, f"new-{table}", COMPRESSION)
        empty_days = lit(
            sorted(set(days) - set(collect_distinct_days(df, time_column)))
        ).cast("array<date>")
        placeholders = self._spark.range(1).select(explode(empty_days).alias("day"))
        output_df = df.unionByName(placeholders, allowMissingColumns=True)
        replace_partitions(output_df, f"{self._folder}/{table}", ["day"])

    def _read(self, table: str, schema: str, key_column: str) -> DataFrame:
        df = read_output(self._spark, f"{self._folder}/{table}", f"{schema}, day date")
        return df.filter(col(key_column).isNotNull())
