"""Helpers for order-insensitive table comparison."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _as_arrow(data) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return pa.Table.from_pylist(data) if isinstance(data, list) else data


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected, check_types: bool = False) -> None:
    """Assert equal columns and rows, ignoring row order and float error within ``TOLERANCE``."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if not expected.num_columns:
        return
    assert actual.column_names == expected.column_names
    if check_types:
        assert actual.schema.types == expected.schema.types or all(
            actual_type == expected_type or pa.types.is_nested(actual_type)
            for actual_type, expected_type in zip(
                actual.schema.types, expected.schema.types
            )
        ), f"{actual.schema.types} are not {expected.schema.types}"
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(actual.schema))
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.is_null() == expected_col.is_null()
        ), f"the nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=0, atol=TOLERANCE, err_msg=name
            )
        else:
            assert (
                actual_col == expected_col
            ), f"{name} differs: {actual_col.diff(expected_col)[:500]}"
