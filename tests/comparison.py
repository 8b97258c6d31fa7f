"""Helpers for order-insensitive comparison of results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
        return conn.sql(query).to_arrow_table()


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_float = {
        name: c for name, c in columns.items() if not pa.types.is_floating(c.type)
    }
    keys = non_float | {
        name: pc.round(c, 7) for name, c in columns.items() if name not in non_float
    }
    return pa.table(columns).take(
        pc.sort_indices(pa.table(keys), [(k, "ascending") for k in keys])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point summation error."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-15, equal_nan=True
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(
                pc.and_(actual_col.is_null(), expected_col.is_null())
            )
        mismatches = np.flatnonzero(~np.asarray(matches, bool))[:3]
        assert not mismatches.size, [
            name,
            *(t.take(mismatches).to_pylist() for t in (actual, expected)),
        ]
