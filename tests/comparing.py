"""Helpers for order-independent row comparison and for checking results against reference SQL."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pricetrail.queries.sql import load_statement
from pricetrail.sources.inputs import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL query."""
    expected = connect(data_dir).sql(load_statement(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _normalize_and_sort_rows(actual)
    expected_rows = _normalize_and_sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            _close(*pair, tolerance) for pair in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_sorted_column(df: DataFrame, column: str) -> list:
    """Return the values of a column in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def _normalize_and_sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def normalize(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(value: object) -> tuple:
        return value is None, (
            float(f"{value:.10g}") if isinstance(value, float) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(map(normalize, row)) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
