"""Batch and streaming readers for inputs, and writers for partitioned outputs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellpulse.defaults import COMPRESSION
from cellpulse.functions.times import utc_day
from cellpulse.session import default_settings
from cellpulse.sources import files, schemas

# A micro-batch touches few partitions. Keeping a writer open for each avoids sorting its rows.
_BATCH_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "20"}


@dataclass(frozen=True)
class Source:
    """A file, directory or glob in a format that Spark reads, such as Parquet, ORC or JSON.

    A stream reads files in write order. A later file may contain arrival times up to `disorder`
    older than those in earlier files, for example with multiple receivers. Windows stay open that
    much longer, and a job raises an error on anything older. `files_per_batch` limits the
    micro-batch size when there is a backlog; by default, a batch reads all available files.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None
    disorder: timedelta = timedelta(0)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source's current contents as a batch DataFrame."""
        return spark.read.schema(schema).format(self.format).load(self.path)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source's existing and future files as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).format(self.format)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(spark, self.path):
            # File streams accept only directories and globs, so match the single file with a glob.
            return reader.load(re.sub(r"(.)$", r"[\1]", self.path))
        return reader.load(self.path)


def table_source(base_dir: str, name: str, format: str = "parquet") -> Source:
    """Return the source for the table at `<name>.<format>` in a data or model directory."""
    return Source(f"{base_dir.rstrip('/')}/{name}.{format}", format)


def read_table(
    spark: SparkSession, base_dir: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Read the input table `name` from a data or model directory, using its declared schema."""
    return table_source(base_dir, name, format).read(
        spark, schemas.SCHEMAS_BY_TABLE[name]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_struct = lit(None).cast(f"struct<{schema}>")
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of a job's Parquet output; empty if nothing is written yet."""
    empty_df = create_empty_df(spark, schema)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def write_by_day(df: DataFrame, path: str, time_col: str) -> None:
    """Write `df` partitioned by the UTC day of `time_col`, overwriting only the days present."""
    replace_partitions(repartition_by_day(df, time_col), path, ["day"])


def append_by_day(df: DataFrame, path: str, time_col: str, keys: Sequence[str]) -> None:
    """Append rows of the materialized `df` whose `keys` are not yet in their UTC day partition."""
    if files.exists(df.sparkSession, path):
        schema = f"{df.select(*keys).schema.toDDL()}, day date"
        existing_keys = read_output(df.sparkSession, path, schema)
        existing_keys = existing_keys.filter(
            col("day").isin(collect_distinct_days(df, time_col))
        )
        df = df.join(existing_keys, list(keys), "left_anti").select(df.columns)
    repartition_by_day(df, time_col).write.partitionBy("day").parquet(
        path, mode="append"
    )


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    """Collect the distinct UTC days of `time_col`."""
    return [day for (day,) in df.select(utc_day(time_col)).distinct().collect()]


def repartition_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add `day` and rebalance on it, so files per day scale with data size, not task count."""
    return df.withColumn("day", utc_day(time_col)).hint("rebalance", "day")


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    day_of: str | None = None,
) -> None:
    """Write a micro-batch to a table idempotently: a retry overwrites the previous attempt.

    With `day_of`, also partition by that column's UTC day, so readers and retention can prune.
    """
    if day_of:
        df = df.withColumn("day", utc_day(day_of))
        partition_by = [*partition_by, "day"]
    batch_df = df.withColumn("batch", lit(batch_id))
    with default_settings(df.sparkSession, _BATCH_SETTINGS):
        replace_partitions(batch_df, path, [*partition_by, "batch"])
