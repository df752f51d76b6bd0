"""Compare job output with DuckDB reference results computed from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _is_inexact(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_first = sorted(table.schema, key=lambda field: _is_inexact(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in exact_first
        if not pa.types.is_list(field.type)
    ]
    return pa.table(columns, table.column_names).sort_by(sort_keys)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, in any order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of running ``query`` in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(query).to_arrow_table())
