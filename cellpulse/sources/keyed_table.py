"""Upserts into plain Parquet directories."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from cellpulse.defaults import COMPRESSION
from cellpulse.sources import files
from cellpulse.sources.lookup import broadcast_if_small
from cellpulse.sources.tables import create_empty_df

DELETED = "_deleted"
_VERSION = "_version"


class _Commit(NamedTuple):
    """A committed directory with the latest row per key written in versions `first` to `last`."""

    last: int
    first: int
    folder: str


def _apply_commit(current: list[_Commit], commit: _Commit) -> list[_Commit]:
    """Return the active commits after applying `commit`, oldest first."""
    return [*(existing for existing in current if existing.last < commit.first), commit]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed rows to a new directory and commits by adding a marker to
    `_commits`. Its cost scales with the changes, readers never see a partial write, and an
    interrupted run leaves the table unchanged. Every `fold_every`-th upsert also compacts the
    preceding upserts, every `fold_every` squared-th compacts those results, and so on, which keeps
    the number of directories to read logarithmic. Files are never deleted; `superseded` lists the
    directories that a retention job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 16,
    ):
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = create_empty_df(spark, schema).columns
        self._stored_schema = f"{schema}, {DELETED} boolean, {_VERSION} bigint"
        self._fold_every = fold_every
        self._as_written: list[_Commit] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((commit.last for commit in self._current()), default=-1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Key column filters are pushed down to the Parquet scans."""
        return (
            self._newest_rows(self._current())
            .filter(~col(DELETED))
            .select(*self.columns)
        )

    def last_changes(self) -> DataFrame:
        """Return only the rows of the latest upsert, including their `DELETED` flag."""
        latest = self._current()[-1:]
        version = latest[0].last if latest else -1
        return self._scan(latest).filter(col(_VERSION) == version).drop(_VERSION)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert `changes`, one row per key. A row with `DELETED` set to true deletes its key.

        Streams pass the batch id as `version` for idempotency: committed versions are skipped.
        """
        current = self._current()
        next_version = current[-1].last + 1 if current else 0
        if (
            version != next_version
            and self._as_written
            and current != self._on_storage()
        ):
            raise RuntimeError(f"another writer has changed {self.path}")
        version = next_version if version is None else version
        if version < next_version:
            return
        is_deleted = col(DELETED) if DELETED in changes.columns else lit(False)
        df = changes.select(
            *self.columns,
            is_deleted.alias(DELETED),
            lit(version).cast("long").alias(_VERSION),
        )
        to_compact = [
            commit for commit in current if commit.first > version - self._span(version)
        ]
        if to_compact:
            df = self._newest_per_key(self._scan(to_compact).unionByName(df))
        first_version = to_compact[0].first if to_compact else next_version
        commit = _Commit(
            version, first_version, f"{first_version}-{version}-{uuid.uuid4().hex}"
        )
        df.write.parquet(f"{self.path}/{commit.folder}", compression=COMPRESSION)
        self._as_written = []
        files.write_marker(self.spark, f"{self.path}/_commits", commit.folder)
        self._as_written = _apply_commit(current, commit)

    def superseded(self) -> list[str]:
        """List the directories of compacted or aborted upserts, which new readers do not use."""
        current = self._current()
        version = current[-1].last if current else -1
        unused = (
            c for c in self._listed(self.path) if c.last <= version and c not in current
        )
        return [f"{self.path}/{commit.folder}" for commit in unused]

    def _span(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self._fold_every) == 0:
            span *= self._fold_every
        return span

    def _listed(self, path: str) -> list[_Commit]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)-\w+", n)
            for n in files.list_names(self.spark, path)
        )
        return sorted(_Commit(int(m[2]), int(m[1]), m[0]) for m in matches if m)

    def _current(self) -> list[_Commit]:
        # The single writer caches its commits, so a long-running stream lists them only once.
        return self._as_written or self._on_storage()

    def _on_storage(self) -> list[_Commit]:
        return reduce(_apply_commit, self._listed(f"{self.path}/_commits"), [])

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self._stored_schema)
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(max_by(values, _VERSION).alias("_row"))
        return latest.select(*self.keys, "_row.*")

    def _newest_rows(self, commits: Sequence[_Commit]) -> DataFrame:
        # The base commit is by far the largest, so only anti-join it against the changed keys.
        base = self._scan(commits[:1])
        deltas = self._scan(commits[1:])
        if len(commits) < 2:
            return base
        unchanged = base.join(
            broadcast_if_small(deltas.select(*self.keys)), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            deltas if len(commits) == 2 else self._newest_per_key(deltas)
        )
