"""Ingest a receiver's wire-format lines into post tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cellpulse.operators.posts import deduplicate_posts
from cellpulse.sources.keyed_table import KeyedTable
from cellpulse.sources.scratch import ScratchScope, materialize
from cellpulse.sources.tables import append_by_day
from cellpulse.sources.wire import parse_lines, posts_in, rejects_in

_ARCHIVE_SCHEMA = (
    "post_id bigint, action string, created_at timestamp, received_at timestamp, text string, "
    "lat double, lng double"
)


def ingest_lines(lines: DataFrame, target_path: str, quarantine_path: str) -> DataFrame:
    """Parse `lines`, appending posts to `target_path` and rejected lines to `quarantine_path`.

    Both tables are partitioned by arrival day. A day can be loaded over several runs; lines whose
    `line_id` is already stored are skipped. Returns every line's status and parsed columns.
    """
    with ScratchScope(lines.sparkSession) as scope:
        parsed = materialize(parse_lines(lines), "parsed-lines")
        append_by_day(posts_in(parsed), target_path, "received_at", ["line_id"])
        append_by_day(rejects_in(parsed), quarantine_path, "received_at", ["line_id"])
        return scope.keep(parsed.drop("payload"), "ingest-report")


class PostArchive:
    """Deduplicated table of each post's earliest delivery across all receivers.

    `action` records a row's origin: `kept` from the first receiver, `inserted` from a later
    capture, or `replaced` by an earlier delivery found in a later capture.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _ARCHIVE_SCHEMA, ["post_id"])

    def read(self) -> DataFrame:
        """Read the archived posts."""
        return self._table.read()

    def create(self, posts: DataFrame) -> None:
        """Load the first receiver's posts, unless the archive already exists."""
        self._table.upsert(
            deduplicate_posts(posts).withColumn("action", lit("kept")), version=0
        )

    def merge(self, lines: DataFrame) -> None:
        """Atomically upsert posts that are new or arrived strictly before the archived copy."""
        incoming = deduplicate_posts(
            posts_in(parse_lines(lines)), ("received_at", "line_id")
        )
        existing = self.read().select("post_id", col("received_at").alias("stored_at"))
        is_new = col("stored_at").isNull()
        changes = incoming.join(existing, "post_id", "left").filter(
            is_new | (col("received_at") < col("stored_at"))
        )
        action = when(is_new, "inserted").otherwise("replaced")
        self._table.upsert(changes.withColumn("action", action))
