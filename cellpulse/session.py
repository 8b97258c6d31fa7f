"""Spark session setup and the recommended configuration for the jobs."""

import functools
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries are replanned for every micro-batch, so planning must be cheap.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Query = Callable[[SparkSession, str], DataFrame]


def build_session(
    app_name: str = "cellpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from `SETTINGS`, overridden by `settings`. These affect performance only."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, preferred: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `preferred` settings that are not already set on the session."""
    unset_keys = [key for key in preferred if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, preferred[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the checkpoint directory shared by all executors, or None if it is not set."""
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory in local mode if none is configured."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local" and not get_checkpoint_dir(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellpulse-"))


def with_session_defaults(query: Query) -> Query:
    """Decorate a (spark, data_dir) query so it can run on an unconfigured local session."""

    @functools.wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        ensure_local_checkpoint_dir(spark)
        return query(spark, *args, **kwargs)

    return wrapper
