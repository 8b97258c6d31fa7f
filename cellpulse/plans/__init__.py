"""Predefined queries over a data directory, each a function of (spark, data_dir).

A data directory stores the tables defined in `cellpulse.sources.schemas` as `<name>.parquet`.
Queries that run a job write under the shared checkpoint directory and return the written output.
The `*_SQL` constant next to a query is a straightforward reference implementation in DuckDB SQL;
the tests compare the two results.
"""
