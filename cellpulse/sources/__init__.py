"""Data sources and sinks: schemas, readers, tables, brokers and scratch storage."""
