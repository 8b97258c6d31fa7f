"""Runs a job's streaming queries with a watermark driven by the input's arrival times."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellpulse.defaults import BATCH_INTERVAL
from cellpulse.functions.times import to_interval_string
from cellpulse.sources import files, schemas
from cellpulse.sources.scratch import ScratchScope
from cellpulse.sources.tables import Source
from cellpulse.streaming.settings import stream_defaults

_END_OF_TIME = "9999-01-01T00:00:00Z"
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_POLL_SECONDS = 0.2
_ALL_ROWS = 2**31 - 2


class LateInputError(RuntimeError):
    """Raised when rows arrive behind the watermark and are dropped from the job's outputs."""


class StreamJob:
    """A streaming job with one `input` stream, its sinks and a checkpoint directory.

    The input is a file `Source`, or any streaming DataFrame supplied by the caller.
    A job recreated with the same `checkpoint` resumes where the previous run stopped or failed.
    The checkpoint and output directories must stay in sync: reset both or neither.
    With `wall_clock`, rows are stamped with processing time, which advances even without input.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | DataFrame,
        checkpoint: str,
        schema: str = schemas.RAW_POSTS,
        wall_clock: bool = False,
    ):
        self.spark = spark
        self._files = source if isinstance(source, Source) else None
        self._disorder = source.disorder if self._files else timedelta(0)
        self.input = source.stream(spark, schema) if self._files else source
        if wall_clock:
            self.input = self.input.withColumn("received_at", current_timestamp())
        self._checkpoint = checkpoint
        self._end_marks = f"{checkpoint}/end-of-input"
        self._wall_clock = wall_clock
        self._writers: dict[str, DataStreamWriter] = {}
        self._checked: dict[str, int] = {}

    def with_watermark(
        self,
        df: DataFrame,
        time_col: str = "received_at",
        delay: timedelta = timedelta(0),
    ) -> DataFrame:
        """Watermark `df` so `time_col` windows close once arrival time is `delay` past their end.

        The watermark tracks `received_at` of the whole input, not `time_col` of `df`. Filtered-out
        rows therefore still advance it, and a future-dated post cannot close windows early.
        """
        # Heartbeat rows (ticks) carry only `_clock`, which is null on data rows. They are dropped
        # after watermarking, and the watermark metadata is copied to `time_col` so that stateful
        # operators recognize it.
        ticks = self.input.select(col("received_at").alias("_clock")).union(
            self._other_ticks()
        )
        combined = df.unionByName(ticks, allowMissingColumns=True)
        combined = combined.withWatermark(
            "_clock", to_interval_string(delay + self._disorder)
        )
        is_data_row = col("_clock").isNull()
        # `observe` also blocks pushdown of later filters, which would drop the ticks too early.
        observed = combined.observe(
            "awaited", count(when(is_data_row, 1)).alias("rows")
        )
        watermark_metadata = combined.schema["_clock"].metadata
        return (
            observed.filter(is_data_row)
            .drop("_clock")
            .withMetadata(time_col, watermark_metadata)
        )

    def append(self, name: str, df: DataFrame, path: str) -> Self:
        """Add a sink that appends `df` to a Parquet table with exactly-once semantics."""
        self._writers[name] = df.writeStream.format("parquet").option("path", path)
        return self

    def show(self, name: str, df: DataFrame) -> Self:
        """Add a console sink that prints every row of each micro-batch."""
        writer = df.writeStream.format("console")
        self._writers[name] = writer.options(truncate=False, numRows=_ALL_ROWS)
        return self

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> Self:
        """Add a sink that calls `handler` with each micro-batch and its id, including retries."""

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchScope(self.spark):
                handler(batch_df, batch_id)

        self._writers[name] = df.writeStream.foreachBatch(handle_with_cleanup)
        return self

    def run(
        self,
        trigger_interval: timedelta = BATCH_INTERVAL,
        until: Callable[[StreamingQuery], bool] = lambda query: False,
    ) -> None:
        """Run until any query stops or all satisfy `until`. Raises if a query fails."""
        self._require_open()
        with self._started(
            processingTime=to_interval_string(trigger_interval)
        ) as queries:
            while True:
                should_stop = all(map(until, queries))
                if any(map(self._has_ended, queries)) or should_stop:
                    break

    def catch_up(self) -> None:
        """Process available input and stop, retaining state for open windows and active cells."""
        self._require_open()
        self._drain()

    def finish(self) -> None:
        """Process available input and finalize the job: close all windows and expire all cells.

        Can be called again to resume after a failure, but raises if files have been added since.
        """
        input_files = (
            self._files.read(self.spark, "_ string").inputFiles() if self._files else []
        )
        input_hash = hashlib.sha256("\n".join(sorted(input_files)).encode()).hexdigest()
        self._require_open(unless_ended_at=input_hash)
        if not self._files or self._files.files_per_batch:
            # Drain the backlog first, so the end-of-input marker is not read before pending input.
            self._drain()
        # One batch reads the marker and the next closes the windows. Spark runs the second as a
        # no-data batch, unless those are disabled or the query stops in between, so every attempt
        # writes a new marker.
        no_data_batches_enabled = (
            self.spark.conf.get(_NO_DATA_BATCHES).lower() == "true"
        )
        for _ in range(1 if no_data_batches_enabled else 2):
            marker = f"{input_hash}-{uuid.uuid4().hex}"
            files.write_marker(self.spark, self._end_marks, marker, "end of input\n")
            self._drain()

    def _other_ticks(self) -> DataFrame:
        files.make_dirs(self.spark, self._end_marks)
        max_timestamp = lit(_END_OF_TIME).cast("timestamp")
        ticks = self.spark.readStream.text(self._end_marks).select(max_timestamp)
        if self._wall_clock:
            rate_df = self.spark.readStream.load(
                format="rate", rowsPerSecond=1, numPartitions=1
            )
            ticks = ticks.union(rate_df.select(current_timestamp()))
        return ticks

    def _require_open(self, unless_ended_at: str | None = None) -> None:
        hashes = {
            marker.split("-")[0]
            for marker in files.list_names(self.spark, self._end_marks)
        }
        if hashes - {unless_ended_at}:
            raise RuntimeError(
                f"the job at {self._checkpoint} is finished and takes no more input"
            )

    def _drain(self) -> None:
        with self._started(availableNow=True) as queries:
            while queries := [query for query in queries if not self._has_ended(query)]:
                pass

    def _has_ended(self, query: StreamingQuery) -> bool:
        """Wait briefly for `query` to terminate. Raises if it failed or dropped late rows."""
        terminated = query.awaitTermination(_POLL_SECONDS)
        latest = query.lastProgress
        checked_id = self._checked.get(query.runId, -1)
        if latest and latest.batchId >= checked_id:
            reports = (
                query.recentProgress
                if terminated or latest.batchId > checked_id + 1
                else [latest]
            )
            for report in reports:
                if any(
                    state.numRowsDroppedByWatermark for state in report.stateOperators
                ):
                    raise LateInputError(
                        f"batch {report.batchId} of {self._checkpoint} held arrivals from before "
                        f"{report.eventTime.get('watermark')}, whose windows had closed; "
                        "backfill their days, and allow the source more disorder"
                    )
            # An idle query's progress report has the id of the next batch, which has not run yet.
            self._checked[query.runId] = latest.batchId - (
                "addBatch" not in latest.durationMs
            )
        return terminated

    @contextmanager
    def _started(self, **trigger: str | bool) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with stream_defaults(self.spark, self._checkpoint):
                for name, writer in self._writers.items():
                    location = f"{self._checkpoint}/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=location)
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()


def is_idle(query: StreamingQuery) -> bool:
    """Return whether the query's last batch found no new files and left the state store empty."""
    progress = query.lastProgress
    if progress is None:
        return False
    file_sources = [
        source for source in progress.sources if source.description.startswith("File")
    ]
    has_new_files = any(
        source.startOffset != source.endOffset for source in file_sources
    )
    return not has_new_files and not any(
        state.numRowsTotal for state in progress.stateOperators
    )
