"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playmart.plain_sql import with_shared_definitions

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    """Run `query` on a snapshot with the shared SQL definitions available and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_definitions(query)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as `query` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            SPARK_TYPES.get(name, name.lower()) for name in map(str, expected.types)
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [v for v in row if isinstance(v, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
