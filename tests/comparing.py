"""Helpers for comparing results as multisets of rows, within Spark or against DuckDB."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from sheetmill.sources.datasets import SCHEMAS


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def hashable(value):
    if isinstance(value, dict):
        return hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(hashable(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def bag(df, *columns):
    """Count the occurrences of each row, optionally selecting only the given columns."""
    return Counter(map(hashable, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected):
    assert bag(actual, *expected.columns) == bag(expected)


def assert_matches_sql(df, sql, data_dir):
    sql_result = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(sql_result.columns)
    actual = bag(df)
    expected = Counter(hashable(row) for row in sql_result.fetchall())
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"only in Spark: {extra}\nonly in SQL: {missing}"
