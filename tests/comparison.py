"""Helpers for comparing DataFrames with DuckDB results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact_columns = {
        name: column
        for name, column in zip(table.column_names, table.columns)
        if not pa.types.is_floating(column.type) and not pa.types.is_nested(column.type)
    }
    rounded_columns = {
        name: pc.round(column, 6)
        for name, column in zip(table.column_names, table.columns)
        if pa.types.is_floating(column.type)
    }
    keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_nested(actual_col.type):
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert actual_value == expected_value, (
                    name,
                    actual.slice(i, 1).to_pylist(),
                    expected_value,
                )


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        assert_tables_equal(result.toArrow(), connection.sql(sql).to_arrow_table())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]
