"""DataFrame helpers shared by several operators.

For potentially skewed keys, the operators first aggregate by key, which uses a map-side combine,
and materialize the result. Joining with a materialized table puts a plain shuffle on both sides,
so Spark's adaptive query execution (AQE) can split the hot key across as many tasks as needed.
"""

import pickle
import zlib
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    forall,
    lit,
    lpad,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    xxhash64,
)

from cellpulse.operators.components import connected_components
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.scratch import materialize

T = TypeVar("T")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 16-byte hash of the values of `columns`."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), body)[0]


def is_finite(vector: Column) -> Column:
    """Return whether `vector` is non-null and has no null, NaN or infinite elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `df` if it is small; otherwise return it unchanged."""
    return broadcast(df) if LookupTable(df).is_small else df


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a bounded-size model with its class and return a loader for tasks to call."""
    # Workers cache broadcasts between tasks, so keep the model serialised and compressed.
    model_broadcast = spark.sparkContext.broadcast(
        zlib.compress(cloudpickle.dumps(model), 1)
    )
    return lambda: pickle.loads(zlib.decompress(model_broadcast.value))


def components(edges: DataFrame) -> DataFrame:
    """Label each `id` in `edges` (a, b) with `component`, the minimum id connected to it."""
    struct_edges = edges.select(
        *(struct(col(endpoint).alias("id")).alias(endpoint) for endpoint in "ab")
    )
    labels = connected_components(struct_edges).selectExpr(
        "node.id AS id", "component.id AS component"
    )
    return materialize(labels, "components")


def with_kept_flag(clusters: DataFrame) -> DataFrame:
    """Add a `kept` column to materialized `clusters` (id, component_id, ...).

    `kept` is true for the minimum id in each component. Components that share an id, as happens
    when the id appears with different content, are merged first.
    """
    component_ranges = clusters.groupBy("id").agg(
        F.min("component_id").alias("a"), F.max("component_id").alias("greatest")
    )
    multi_component_ids = materialize(
        component_ranges.filter(component_ranges.a < component_ranges.greatest),
        "divided-ids",
    )
    if not multi_component_ids.isEmpty():
        edges = clusters.join(multi_component_ids, "id").select(
            "a", col("component_id").alias("b")
        )
        roots = components(edges.distinct()).toDF("component_id", "root")
        merged = clusters.join(roots, "component_id", "left")
        merged = merged.withColumn("component_id", coalesce("root", "component_id"))
        clusters = merged.select(clusters.columns)
    return clusters.withColumn("kept", col("component_id").eqNullSafe(col("id")))
