"""Column expressions for batch and streaming DataFrames, independent of the session time zone."""
