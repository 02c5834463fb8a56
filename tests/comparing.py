"""Helpers for comparing query results against DuckDB or against each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from footfall.crosscheck import build_statement

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet input in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _wrap_in_cte(name: str, query: str | None) -> str:
    return f"WITH {name} AS ({build_statement(name)}) {query or f'FROM {name}'}"


def fetch_sql_rows(data_dir: str, name: str, query: str | None = None) -> list[tuple]:
    """Return the rows of the named SQL statement, or of a query that references it as a CTE."""
    with connect(data_dir) as connection:
        return connection.sql(_wrap_in_cte(name, query)).fetchall()


def fetch_sql_df(data_dir: str, name: str, query: str | None = None) -> pd.DataFrame:
    """Like ``fetch_sql_rows``, but return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(_wrap_in_cte(name, query)).df()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement."""
    with connect(data_dir) as connection:
        expected = connection.sql(build_statement(name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())
