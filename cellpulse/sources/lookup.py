"""Size checks for broadcasting tables whose size depends on users or data."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

# The config key for the broadcast row limit, and the default limits.
MAX_ROWS_SETTING = "spark.cellpulse.lookup.maxRows"
DEFAULT_MAX_ROWS = 4_000_000
MAX_BYTES = 128 << 20
# A join's hash table is many times larger than its raw keys, so key-only tables get a lower limit.
_MAX_KEY_BYTES = MAX_BYTES // 4

_SALT_BUCKETS = 16
# A key is hot if it accounts for this fraction of the sampled rows. This does not affect results.
_HOT_KEY_FRACTION = 0.001
_SAMPLE_FRACTION = 0.01


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


class LookupTable:
    """A model, subscription or other table that posts are joined to. Its size is computed once."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def measure(self) -> TableSize:
        """Return the table's size. The first call triggers a full scan on the executors."""
        return self._size

    @cached_property
    def _size(self) -> TableSize:
        widths = [
            (
                lit(8)
                if isinstance(field.dataType, NumericType)
                else 8 + zeroifnull(octet_length(self.rows[index].cast("string")))
            )
            for index, field in enumerate(self.rows.schema)
        ]
        count, size = self.rows.agg(
            F.count("*"), F.sum(sum(widths, lit(0).cast("long")))
        ).first()
        return TableSize(count, size or 0)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        max_rows = int(
            self.rows.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))
        )
        count, size = self.measure()
        return count <= max_rows and size <= MAX_BYTES

    @cached_property
    def local(self) -> pa.Table | None:
        """The table collected to the driver, or None if it is too large to broadcast."""
        return self.rows.toArrow() if self.is_small else None

    def part(self, df: DataFrame) -> Self:
        """Create a lookup for `df`, which must be derived from this table and no larger than it."""
        derived = type(self)(df)
        if self.is_small:
            derived.is_small = True
        return derived

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the table (inner, left, semi or anti), broadcasting the table if small."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return self.shuffle_to(df, keys, how)

    def shuffle_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Sort-merge join `df` to the table, without collecting the table to the driver.

        Hot keys, such as common words, are salted to spread their rows over several tasks. Lookup
        rows are replicated only for those keys; detecting them takes an extra pass over `df`.
        """
        num_salts = when(self._is_frequent(df, keys), _SALT_BUCKETS).otherwise(1)
        salted = df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        # Without the hint, Spark would estimate from file sizes and broadcast the replicated table.
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    def _is_frequent(self, df: DataFrame, keys: Sequence[str]) -> Column:
        if df.isStreaming:
            return lit(True)
        key = xxhash64(
            *(col(name).try_cast(self.rows.schema[name].dataType) for name in keys)
        )
        sample = df.sample(_SAMPLE_FRACTION, seed=0).select(key.alias("key"))
        (hot_keys,) = sample.freqItems(["key"], _HOT_KEY_FRACTION).first()
        return key.isin(hot_keys)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized `keys` of changed rows if they are small enough."""
    table = LookupTable(keys)
    return (
        broadcast(keys)
        if table.is_small and table.measure().bytes <= _MAX_KEY_BYTES
        else keys
    )
