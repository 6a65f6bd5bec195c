"""Helpers for comparing DataFrames with DuckDB results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from liftworks.sources.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert the schema and rows match the query result, in any row order, with float tolerance."""
    assert_same_tables(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_comparable_values(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*map(to_comparable_values, table.columns)), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
