"""Compare Spark results with DuckDB results on the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermart.duckdb_sql import inline_dependencies

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference library SQL statements by name."""
    with connect(data_dir) as connection:
        return connection.sql(inline_dependencies(sql)).fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}, not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(name).lower() for name in expected.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        assert result_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{result_df.dtypes}, not {types}"
        assert_same_rows(
            [tuple(row) for row in result_df.collect()], expected.fetchall()
        )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
