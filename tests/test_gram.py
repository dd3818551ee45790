"""Tests that Gram matrix computation minimizes shuffles. All test data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from halfspace.jobs.solve import write_gram_files
from halfspace.operators import linear_algebra
from halfspace.operators.linear_algebra import dense_gram, sparse_gram
from halfspace.plans.workspace import materialize
from halfspace.sources import matrix_text
from halfspace.sources.matrix_text import parse_matrices, write_matrices
from halfspace.sources.tables import SCHEMAS, create_local_table
from halfspace.sources.text_files import LINES_SCHEMA
from tests.comparison import get_sorted_rows

# With a tile size of 3: one matrix fits in a single block, one is too wide and one is too tall.
MATRICES = {
    system_id: np.random.default_rng(system_id).integers(-9, 10, shape).astype(float)
    for system_id, shape in {1: (3, 3), 2: (4, 4), 3: (13, 2)}.items()
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_inputs(monkeypatch, module, func_name) -> list:
    """Patch a function and return a list that records the input DataFrame of each call."""
    captured_inputs = []
    original_func = getattr(module, func_name)

    def spy(df, *args):
        captured_inputs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_inputs


@pytest.fixture
def matrix_rows(spark):
    rows = [
        (k, i, row) for k, m in MATRICES.items() for i, row in enumerate(m.tolist(), 1)
    ]
    return create_local_table(
        spark, rows, "system_id BIGINT, i BIGINT, numbers ARRAY<DOUBLE>"
    )


def test_short_instances_shuffle_once_and_long_instances_stay_chunked(
    spark, monkeypatch
):
    calls = []

    def spy_materialize(df):
        plan = get_physical_plan(df)
        materialized_df = materialize(df)
        if "cells" in df.columns:
            calls.append((plan, [len(row.cells) for row in materialized_df.collect()]))
        return materialized_df

    monkeypatch.setattr(linear_algebra, "materialize", spy_materialize)
    columns = (
        "id AS feature_id",
        "IF(id < 40, id DIV 8, -1) AS row_id",
        "double(id + 1) AS val",
    )
    sparse_gram(spark.range(240).selectExpr(*columns), tile=8)
    plan, short_instance_sizes = calls[0]
    assert "sum(val" in plan and plan.count("Exchange hashpartitioning") == 1
    assert short_instance_sizes == [8] * 5
    _, chunk_sizes = calls[1]
    assert sum(chunk_sizes) == 200 and max(chunk_sizes) <= 24


@pytest.mark.parametrize("tile", [1, 2, 256])
def test_sparse_gram_handles_null_keys_and_duplicate_cells_for_any_tile_size(
    spark, tile
):
    cells = [
        (1, 10, 2.0),
        (1, 10, 2.0),
        (2, 10, 3.0),
        (3, 10, 1.0),
        (3, 10, -1.0),
        (4, 10, None),
    ]
    cells += [
        (1, None, 1.0),
        (2, None, 5.0),
        (2, None, 1.0),
        (None, 11, 2.0),
        (2, 11, 1.0),
    ]
    cells += [(5, 12, 0.0)]
    gram_df = sparse_gram(
        create_local_table(spark, cells, SCHEMAS["feature_cells"]), tile
    )
    assert get_sorted_rows(gram_df) == [
        (None, None, 1, 4),
        (1, 1, 2, 17),
        (1, 2, 2, 18),
        (2, 2, 4, 48),
    ]


def test_long_instances_are_detected_without_broadcast(spark, low_limits):
    cells = [(1, 10, 1.0)] * 30 + [(2, 10, 2.0), (1, 11, 1.0), (2, None, 3.0)]
    gram_df = sparse_gram(
        create_local_table(spark, cells, SCHEMAS["feature_cells"]), tile=4
    )
    assert get_sorted_rows(gram_df) == [(1, 1, 2, 901), (1, 2, 1, 60), (2, 2, 2, 13)]


def test_sparse_gram_handles_empty_input(spark):
    assert (
        sparse_gram(create_local_table(spark, [], SCHEMAS["feature_cells"])).collect()
        == []
    )


def test_only_multi_block_products_are_shuffled_for_aggregation(
    matrix_rows, monkeypatch
):
    sum_inputs = spy_on_inputs(monkeypatch, linear_algebra, "sum_entries")
    actual = get_sorted_rows(dense_gram(matrix_rows, tile=3, as_rows=True))
    products = {system_id: (m.T @ m).tolist() for system_id, m in MATRICES.items()}
    assert actual == [
        (k, i, row) for k, rows in products.items() for i, row in enumerate(rows, 1)
    ]
    assert {row.system_id for row in sum_inputs[0].collect()} == {2, 3}


def test_small_matrices_are_written_as_rows_without_extra_shuffle(
    spark, monkeypatch, tmp_path
):
    sum_inputs = spy_on_inputs(monkeypatch, linear_algebra, "sum_entries")
    write_inputs = spy_on_inputs(monkeypatch, matrix_text, "write_text_files")
    lines_df = create_local_table(
        spark, [("7.txt", 1, "1 2"), ("7.txt", 2, "0 1")], LINES_SCHEMA
    )
    entries_df = write_gram_files(lines_df, str(tmp_path))
    assert get_sorted_rows(entries_df) == [
        (7, 1, 1, 1),
        (7, 1, 2, 2),
        (7, 2, 1, 2),
        (7, 2, 2, 5),
    ]
    assert sum_inputs[0].isEmpty()
    assert "Exchange" not in get_physical_plan(write_inputs[0])


@pytest.mark.parametrize("as_rows", [False, True])
def test_row_and_entry_formats_write_identical_files(matrix_rows, tmp_path, as_rows):
    write_matrices(dense_gram(matrix_rows, tile=3, as_rows=as_rows), str(tmp_path))
    for system_id, m in MATRICES.items():
        expected_lines = ["".join(f"{v + 0.0:f} " for v in row) for row in m.T @ m]
        assert (
            tmp_path / f"{system_id}.txt"
        ).read_text().splitlines() == expected_lines


def test_only_files_with_gaps_are_shuffled_for_row_numbering(spark, monkeypatch):
    numbering_inputs = spy_on_inputs(monkeypatch, matrix_text, "number_within")
    files = {"1.txt": ["", "1 2", "3 4", " "], "2.txt": ["1 2", "", "3 4"]}
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    parsed_df = parse_matrices(
        create_local_table(spark, lines, LINES_SCHEMA), in_place=True
    ).rows
    assert get_sorted_rows(parsed_df) == [
        (1, 1, [1, 2]),
        (1, 2, [3, 4]),
        (2, 1, [1, 2]),
        (2, 2, [3, 4]),
    ]
    assert {row.system_id for row in numbering_inputs[0].collect()} == {2}


def test_duplicate_line_does_not_mask_line_number_gap(spark, low_limits):
    lines = [
        ("1.txt", 1, "1 0 0"),
        ("1.txt", 1, "1 0 0"),
        ("1.txt", 3, "0 0 2"),
        ("2.txt", 9, "5"),
    ]
    parsed_df = parse_matrices(
        create_local_table(spark, lines, LINES_SCHEMA), in_place=True
    ).rows
    assert get_sorted_rows(parsed_df) == [
        (1, 1, [1, 0, 0]),
        (1, 2, [1, 0, 0]),
        (1, 3, [0, 0, 2]),
        (2, 1, [5]),
    ]


def test_handles_null_and_duplicate_matrix_lines(spark, tmp_path):
    lines = [("1.txt", 1, "1 0 0"), ("1.txt", 1, "1 0 0"), ("1.txt", 3, "0 0 2")]
    lines += [("2.txt", None, "1 2"), ("2.txt", 1, "0 1"), ("2.txt", 2, None)]
    lines += [("3.txt", 1, "5"), ("3.txt", 1, "5"), ("4.txt", 1, None), (None, 1, "5")]
    lines_df = create_local_table(spark, lines, LINES_SCHEMA)
    # A line with a null line number counts towards the matrix shape but produces no row.
    assert get_sorted_rows(parse_matrices(lines_df).rows) == [
        (1, 1, [1, 0, 0]),
        (1, 2, [1, 0, 0]),
        (1, 3, [0, 0, 2]),
        (2, 2, [0, 1]),
    ]
    entries = get_sorted_rows(write_gram_files(lines_df, str(tmp_path)))
    assert [entry[3] for entry in entries] == [2, 0, 0, 0, 0, 0, 0, 0, 4, 0, 0, 0, 1]
    quarantine = get_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
    assert quarantine == [
        (None, "bad_name"),
        ("3.txt", "not_square"),
        ("4.txt", "empty"),
    ]


def test_write_gram_files_handles_empty_input(spark, tmp_path):
    assert (
        write_gram_files(
            create_local_table(spark, [], LINES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
