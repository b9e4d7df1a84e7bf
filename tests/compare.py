"""Compare a DataFrame with expected rows or with a DuckDB query, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hangarcast.sources.schemas import LAKE_SCHEMAS

_DUCKDB_TO_SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_lake(lake_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the lake's tables registered as views."""
    connection = duckdb.connect()
    for name in LAKE_SCHEMAS:
        connection.read_parquet(str(Path(lake_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def fetch_sql_rows(lake_dir: str, sql: str) -> list[tuple]:
    with open_lake(lake_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, lake_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    with open_lake(lake_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPE[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(actual, expected.fetchall())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates. Doubles get a tolerance for summation order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
