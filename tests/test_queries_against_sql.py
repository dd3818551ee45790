"""Tests that every query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from halfspace.queries import (
    audits,
    grids,
    matrices,
    model_files,
    preparation,
    scoring,
    streams,
    text_data,
)
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        text_data,
        preparation,
        model_files,
        scoring,
        audits,
        streams,
        matrices,
        grids,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}

# Together, these cover every fallback plan for data too large to broadcast or fit in one chunk.
LARGE_DATA_PLANS = [
    "read_examples_auto_base",
    "transpose_examples",
    "load_model_files",
    "predict_requests",
    "hessian_vector_products",
    "write_spd_files",
    "grid_measurements",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, tables), run_sql(sql, tables))


@pytest.mark.parametrize("name", LARGE_DATA_PLANS)
def test_size_limits_do_not_change_results(spark, odd_tables, low_limits, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, odd_tables), run_sql(sql, odd_tables))
