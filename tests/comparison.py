"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows, sorted by non-double columns first so rounding error cannot reorder them."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_order = sorted(
        range(table.num_columns), key=lambda n: "double" in str(table.field(n).type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[n] is not None, row[n]) for n in column_order]
    )


def is_close(left: object, right: object, tolerance: float = 1e-9) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            is_close(*p, tolerance) for p in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(get_sorted_rows(actual), get_sorted_rows(expected)):
        assert left == right or is_close(left, right, tolerance), f"{left} != {right}"
