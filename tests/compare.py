"""Helpers for comparing results with each other and with reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from formtrace.definitions import with_definitions
from formtrace.schema import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as db:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return db.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Return the result of the named reference SQL definition."""
    return run_sql(data_dir, with_definitions(f"SELECT * FROM {name}"))


def to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-7) -> None:
    """Assert that columns and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if not actual.num_rows:
        return
    sortable = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_nested(actual_col.type):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"lists differ in {name}"
        elif actual_col.type == expected_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
        elif pa.types.is_timestamp(actual_col.type):
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"instants differ in {name}"
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {actual_col.type} against {expected_col.type}"
