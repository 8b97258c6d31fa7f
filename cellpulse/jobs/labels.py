"""Store each post's topic label and update it when a new model is rolled out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull

from cellpulse.models import TopicModel
from cellpulse.operators.classify import with_topic
from cellpulse.operators.posts import deduplicate_posts
from cellpulse.sources.keyed_table import KeyedTable

_LABEL_SCHEMA = "post_id bigint, old_topic string, topic string, revision int"


class PostLabels:
    """Table of each post's original topic (`old_topic`), current `topic` and 1-based `revision`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _LABEL_SCHEMA, ["post_id"])

    def read(self) -> DataFrame:
        """Read the stored labels."""
        return self._table.read()

    def roll_out(self, posts: DataFrame, topic_model: TopicModel) -> None:
        """Classify each post's earliest delivery, and upsert new posts and changed topics."""
        # Classify before deduplicating to avoid shuffling the text column.
        scored = with_topic(posts, topic_model).select(
            "post_id", "received_at", "topic"
        )
        existing = self.read().withColumnRenamed("topic", "stored_topic")
        changes = (
            deduplicate_posts(scored)
            .join(existing, "post_id", "left")
            .filter(~col("topic").eqNullSafe(col("stored_topic")))
            .withColumn("old_topic", coalesce("old_topic", "topic"))
            .withColumn("revision", zeroifnull("revision") + 1)
        )
        self._table.upsert(changes)
