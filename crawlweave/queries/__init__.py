"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory is never modified. Queries that update the store write to a sandbox copy on shared
scratch storage and read the result back, showing what the same job would do to the real store.
The ``_sql`` modules contain equivalent DuckDB queries, used to verify the results independently.
"""
