"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "a b bucket bytes component count digest id key kind label luck margin_0 offset part rate row "
    "row_id size start terms tokens vector weight y"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with a few partitions from `rows`."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns."""
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in names})


def words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` random lowercase words."""
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `original` with `n_edits` words replaced at random."""
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), n_edits), words(rng, n_edits)
    ):
        edited[index] = word
    return edited


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
