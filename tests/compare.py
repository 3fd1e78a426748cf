"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from datetime import UTC, datetime
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from caremart.schemas import EXPORTED_TABLES


def run_sql(query: str, export_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query over an export's tables and any DataFrames passed by name."""
    with duckdb.connect() as connection:
        for spec in EXPORTED_TABLES:
            connection.read_parquet(f"{export_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving order and converting timestamps to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in ascending order, nulls first."""
    return sorted(
        rows_of(table), key=lambda row: [(value is not None, value) for value in row]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_matches_sql(
    df: DataFrame, query: str, export_dir: str, ordered: bool = False
):
    """Assert that column names, types and rows match, including row order if `ordered`."""
    actual = df.toArrow()
    expected = run_sql(query, export_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    get_rows = rows_of if ordered else sorted_rows
    for row, expected_row in zip(get_rows(actual), get_rows(expected), strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
