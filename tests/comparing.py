"""Helpers for comparing results against DuckDB or plain Python references."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kennelworks.statements import render_statement
from tests.records import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def sql_rows(folder: str | Path, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def statement_rows(folder: str | Path, name: str, columns: str = "*") -> list[tuple]:
    return sql_rows(folder, f"SELECT {columns} FROM ({render_statement(name)})")


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_statement(result: DataFrame, folder: str | Path, name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement in DuckDB."""
    with connect(folder) as connection:
        expected = connection.sql(render_statement(name))
        assert result.dtypes == [
            (column, SPARK_TYPES[str(dtype)])
            for column, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result, expected.fetchall())
