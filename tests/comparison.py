"""Helpers for comparing job results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(files)).create_view(table_path.stem)
    return conn


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows match the query, ignoring row order. Return the row count."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        expected_rows = expected.fetchall()
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} differs from {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [
        (i, str(value)) for i, value in enumerate(row) if not isinstance(value, float)
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
