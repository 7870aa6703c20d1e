"""Helpers for order-independent table comparison and query plan inspection."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | pd.DataFrame

INPUT_TABLES = (
    "schedules_raw",
    "teams_raw",
    "schedule_updates",
    "forecasts",
    "schedule_files",
    "team_files",
)


def run_duckdb(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the raw inputs in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, dtype in _get_column_types(actual):
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(rows: Rows) -> pa.Table:
    """Sort by non-float columns first, so floating-point error does not reorder rows."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else pa.table(rows)
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
