"""Helpers for comparing Spark results with expected rows and running the reference SQL statements in DuckDB."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from editlife.sources.tables import SCHEMAS, table_path
from editlife.statements import load_sql_statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection.sql(sql)


def fetch_statement_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement and return its rows as dictionaries."""
    return run_sql(data_dir, load_sql_statement(name)).to_arrow_table().to_pylist()


def assert_matches_statement(actual: DataFrame, data_dir: str, name: str) -> int:
    """Assert that the column names, types and rows match the named SQL statement, and return the row count."""
    expected = run_sql(data_dir, load_sql_statement(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
