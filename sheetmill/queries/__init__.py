"""Predefined queries with the signature ``query(spark, data_dir)`` over a folder of Parquet tables.

A query that runs a write job points it at a new folder in the shared scratch space and returns the
job's output. Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module, which
the tests use as a reference implementation.
"""
