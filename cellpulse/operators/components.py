"""Connected components for graphs whose edges link spatially close nodes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    size,
    sort_array,
)

from cellpulse.sources.scratch import materialize

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in `edges` with its `component`, the smallest node reachable from it.

    Columns `a` and `b` of `edges` are structs of integers, such as cells. Each iteration sorts the
    edges so that a block covers a contiguous spatial range, then contracts each block
    independently. Only components that span multiple blocks produce edges for the next iteration,
    so even long paths converge in a few iterations and a task holds only one block at a time.
    """
    labels_by_iteration = []
    while True:
        canonical_edges = edges.select(
            least("a", "b").alias("root"), greatest("a", "b").alias("node")
        )
        blocks = canonical_edges.repartitionByRange(
            "root", "node"
        ).sortWithinPartitions("root", "node")
        star_edges = blocks.mapInArrow(
            lambda batches: _contract(batches, edges_per_block), blocks.schema
        )
        # A node has at most one root per block.
        roots = star_edges.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        roots = materialize(roots, "components")
        labels_by_iteration.append(
            roots.select("node", col("roots")[0].alias("component"))
        )

        multi_root_nodes = roots.filter(size("roots") > 1)
        if multi_root_nodes.isEmpty():
            break
        other_roots = explode(F.slice("roots", 2, size("roots")))
        edges = multi_root_nodes.select(
            col("roots")[0].alias("a"), other_roots.alias("b")
        ).distinct()

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = previous_labels.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _contract(
    batches: Iterable[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Replace each block with star edges from every node to the smallest in its local component."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= edges_per_block:
            yield _build_star_edges(buffer[:edges_per_block])
            buffer = buffer[edges_per_block:]
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([*edges["root"].chunks, *edges["node"].chunks])
    fields = np.stack([field.to_numpy() for field in endpoints.flatten()])
    order = np.lexsort(fields[::-1])
    is_first_occurrence = np.r_[
        True, (fields[:, order[1:]] != fields[:, order[:-1]]).any(axis=0)
    ]
    nodes = endpoints.take(order[is_first_occurrence])
    node_ids = np.empty(len(endpoints), np.intp)
    node_ids[order] = np.cumsum(is_first_occurrence) - 1

    root = np.arange(len(nodes))
    src, dst = np.split(node_ids, 2)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"root": nodes.take(root), "node": nodes})
