"""Default Spark settings for streaming queries, used unless the session overrides them."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cellpulse.session import default_settings
from cellpulse.sources import files

_STREAMING = "org.apache.spark.sql.execution.streaming"


def _preferred_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    # RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only deltas.
    provider = f"{_STREAMING}.state.RocksDBStateStoreProvider"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": provider,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if files.get_scheme(spark, checkpoint) == "file":
        # On a mounted file system the default manager spawns several processes for every rename.
        manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
    if spark.sparkContext.master.startswith("local"):
        # Each batch commits every state partition, so the default 200 is too slow on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def stream_defaults(
    spark: SparkSession, checkpoint: str
) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset keys. Queries started in this context inherit them."""
    return default_settings(spark, _preferred_settings(spark, checkpoint))
