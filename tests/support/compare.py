"""Helpers for comparing Spark results with DuckDB query results and lists of expected rows."""

from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from balancete.statements import PACKAGE_DIR, load_statements
from tests.support.odd_tables import SCHEMAS

STATEMENTS = load_statements(PACKAGE_DIR)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[dict]:
    return connect(data_dir).sql(statement).to_arrow_table().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    actual = df.toArrow()
    expected = connect(data_dir).sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
