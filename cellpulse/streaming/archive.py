"""A deduplicated archive of the post stream."""

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators.posts import assign_cell, deduplicate_posts, project_geo
from cellpulse.sources.tables import Source, write_batch
from cellpulse.streaming.job import StreamJob

ARCHIVED_POSTS = (
    "post_id bigint, created_at timestamp, received_at timestamp, text string, lat double, "
    "lng double, cell_lat bigint, cell_lng bigint"
)


def archive_posts(
    spark: SparkSession, source: Source, target: str, checkpoint: str
) -> StreamJob:
    """Append each post's first delivery as `ARCHIVED_POSTS`, partitioned by UTC arrival day.

    Duplicates may arrive arbitrarily late. They are detected by post id in the streaming state, so
    the archive itself is never read or listed.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, target, batch_id, day_of="received_at")

    job = StreamJob(spark, source, checkpoint)
    deduplicated = assign_cell(deduplicate_posts(project_geo(job.input)))
    return job.for_each_batch("archive", deduplicated, append_batch)
