"""Running aggregates stored in keyed tables: subscriber digests and heavy-hitter cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from cellpulse.analytics.sketches import HEAVY_CELL_SUMMARY_SCHEMA, update_heavy_cells
from cellpulse.functions.times import HOUR, period_start
from cellpulse.models import SentimentModel
from cellpulse.operators.classify import with_sentiment
from cellpulse.operators.posts import assign_located_cells, project_geo
from cellpulse.operators.routing import SubscriptionIndex
from cellpulse.sources.keyed_table import KeyedTable
from cellpulse.sources.tables import Source
from cellpulse.streaming.job import StreamJob

_DIGEST_SCHEMA = (
    "filter_id bigint, hour_start timestamp, n bigint, n_positive bigint, n_negative bigint, "
    "last_post_id bigint, last_received_at timestamp"
)


def digest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of match counts, sentiment counts and latest post per filter and hour."""
    return KeyedTable(spark, path, _DIGEST_SCHEMA, ["filter_id", "hour_start"])


def build_filter_digest_job(
    spark: SparkSession,
    source: Source,
    target: str,
    checkpoint: str,
    filters: DataFrame,
    sentiment_model_dir: str,
) -> StreamJob:
    """Build a job that updates the `digest_table` at `target` for the subscribers' `filters`."""
    model = SentimentModel.load(spark, sentiment_model_dir)
    subscriptions = SubscriptionIndex(filters)
    digests = digest_table(spark, target)

    def upsert_batch(posts: DataFrame, batch_id: int) -> None:
        (earliest_micros,) = posts.agg(F.min(unix_micros("received_at"))).first()
        if earliest_micros is None:
            return
        first_hour = period_start(timestamp_micros(lit(earliest_micros)), HOUR)
        recent_digests = digests.read().filter(col("hour_start") >= first_hour)
        scored = with_sentiment(posts, model).persist()
        try:
            matches = subscriptions.route(
                scored, ["post_id", "received_at", "sentiment"]
            )
            digests.upsert(_merge_matches(recent_digests, matches), batch_id)
        finally:
            scored.unpersist()

    job = StreamJob(spark, source, checkpoint)
    return job.for_each_batch("digests", project_geo(job.input), upsert_batch)


def _merge_matches(digests: DataFrame, matches: DataFrame) -> DataFrame:
    increments = matches.select(
        "filter_id",
        period_start("received_at", HOUR).alias("hour_start"),
        lit(1).alias("n"),
        (col("sentiment") == "positive").cast("int").alias("n_positive"),
        (col("sentiment") == "negative").cast("int").alias("n_negative"),
        col("post_id").alias("last_post_id"),
        col("received_at").alias("last_received_at"),
    )
    last_post_cols = ("last_received_at", "last_post_id")
    return (
        increments.unionByName(digests)
        .groupBy("filter_id", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "n_positive", "n_negative")),
            *(
                F.max(struct(*last_post_cols))[name].alias(name)
                for name in last_post_cols
            ),
        )
    )


def heavy_cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of bounded daily sketches for `cellpulse.analytics.sketches.heavy_cells`."""
    return KeyedTable(spark, path, HEAVY_CELL_SUMMARY_SCHEMA, ["day"])


def build_heavy_cell_job(
    spark: SparkSession, source: Source, target: str, checkpoint: str
) -> StreamJob:
    """Build a job that updates the `heavy_cell_table` at `target`."""
    summaries = heavy_cell_table(spark, target)

    def upsert_batch(cells: DataFrame, batch_id: int) -> None:
        summaries.upsert(update_heavy_cells(summaries.read(), cells), batch_id)

    job = StreamJob(spark, source, checkpoint)
    cells = assign_located_cells(project_geo(job.input)).select(
        "received_at", "cell_lat", "cell_lng"
    )
    return job.for_each_batch("heavy-cells", cells, upsert_batch)
