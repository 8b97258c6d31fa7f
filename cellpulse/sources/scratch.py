"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import uuid
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cellpulse.session import CHECKPOINT_SETTING, get_checkpoint_dir, default_settings
from cellpulse.sources import files

_WRITE_SETTINGS = {
    # Shuffle files are not needed once the table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{checkpoint_dir.rstrip('/')}/cellpulse/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read them back, truncating their lineage.

    The table is deleted when the enclosing `ScratchScope` exits, or never if there is no scope.
    """
    return _write(rows, purpose, _scope.get(), compression)


class ScratchScope:
    """A context manager that deletes the scratch tables created within it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _scope.get()
        _scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _scope.set(self._outer)
        for path in self._made:
            fs, hadoop_path = files.resolve_path(self._spark, path)
            fs.delete(hadoop_path, True)

    def path(self, purpose: str) -> str:
        """Return a new scratch path that is deleted when this scope exits."""
        self._made.append(scratch_path(self._spark, purpose))
        return self._made[-1]

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize `rows` as a scratch table that outlives this scope."""
        return _write(rows, purpose, self._outer)


def _write(
    rows: DataFrame,
    purpose: str,
    scope: ScratchScope | None,
    compression: str | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    path = scope.path(purpose) if scope else scratch_path(spark, purpose)
    with default_settings(spark, _WRITE_SETTINGS):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
