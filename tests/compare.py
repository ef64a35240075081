"""Helpers for comparing a DataFrame with a DuckDB query over the same extract."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(extract_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only doubles use a tolerance."""
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert actual.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-11) if isinstance(value, float) else value


def _sort_rows(rows) -> list[tuple]:
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(tuple, rows), key=non_float_sort_key)
