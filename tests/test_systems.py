"""Tests for linear solvers and matrix products against a dense NumPy reference."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from halfspace import settings
from halfspace.operators.linear_algebra import dense_gram, sparse_gram
from halfspace.operators.systems import SolveOptions, solve
from halfspace.plans.workspace import CachedLoopState
from halfspace.queries import matrices
from halfspace.sources.tables import SCHEMAS, load_table, create_local_table
from tests.brute_force import conjugate_gradients, read_rows
from tests.comparison import assert_same_rows, run_sql


class LinearSystem:
    def __init__(self, entries: list[dict], vectors: dict[int, dict], asymmetry: float):
        self.unknowns = sorted({entry[axis] for entry in entries for axis in "ij"})
        positions = {unknown: n for n, unknown in enumerate(self.unknowns)}
        self.a = np.zeros((len(positions), len(positions)))
        for entry in entries:
            self.a[positions[entry["i"]], positions[entry["j"]]] += entry["v"] or 0.0
        self.b, self.x = (
            np.array([vectors.get(i, {}).get(name) or 0.0 for i in positions])
            for name in "bx"
        )
        tolerance = asymmetry * np.maximum(np.abs(self.a), np.abs(self.a.T))
        self.valid = np.all(np.abs(self.a - self.a.T) <= tolerance) and np.all(
            self.a.diagonal() > 0
        )

    def iterate(self, b: np.ndarray, **solver_options) -> tuple[np.ndarray, int, bool]:
        return conjugate_gradients(self.a.dot, b, self.a.diagonal(), **solver_options)

    def status(self, b: np.ndarray) -> str:
        return (
            "rejected"
            if not self.valid
            else "solved" if self.iterate(b)[2] else "failed"
        )

    def assert_solves(self, solution: list[float], b: np.ndarray) -> None:
        assert np.linalg.norm(b - self.a @ solution) <= 2e-8 * np.linalg.norm(b)


def group_by_system(rows) -> dict[int, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["i"]):
        groups[row["system_id"]].append(row)
    return groups


def load_systems(data_dir: str, dense: bool = False) -> dict[int, LinearSystem]:
    vectors = group_by_system(read_rows(data_dir, "system_vectors"))
    if dense:
        entries = run_sql(matrices.READ_DENSE_MATRICES_SQL, data_dir).to_pylist()
    else:
        entries = read_rows(data_dir, "matrix_entries")
    return {
        system_id: LinearSystem(
            system_entries,
            {row["i"]: row for row in vectors[system_id]},
            0 if dense else 1e-9,
        )
        for system_id, system_entries in group_by_system(entries).items()
    }


@pytest.mark.parametrize(
    "query", [matrices.solve_sparse_systems, matrices.solve_dense_files]
)
def test_solver_returns_expected_status_and_solution(spark, tables, query):
    systems = load_systems(tables, dense=query is matrices.solve_dense_files)
    actual = group_by_system(query(spark, tables).collect())
    assert set(actual) == set(systems)
    for system_id, system in systems.items():
        rows, status = actual[system_id], system.status(system.b)
        assert [(row.i, row.status) for row in rows] == [
            (i, status) for i in system.unknowns
        ]
        if status == "solved":
            system.assert_solves([row.solution for row in rows], system.b)
        else:
            assert {row.solution for row in rows} == {None}


def test_step_limit_returns_fifth_iterate(spark, tables):
    systems = {
        key: system for key, system in load_systems(tables).items() if system.valid
    }
    actual = group_by_system(matrices.solve_with_step_limit(spark, tables).collect())
    assert set(actual) == set(systems)
    for system_id, system in systems.items():
        x, *convergence = system.iterate(system.b, max_steps=5, positive_curvature=True)
        assert [row.solution for row in actual[system_id]] == pytest.approx(
            x, rel=1e-9, abs=1e-9
        )
        assert {(row.n_steps, row.converged) for row in actual[system_id]} == {
            tuple(convergence)
        }


def test_self_check_recovers_known_solution(spark, tables):
    systems = {
        k: s for k, s in load_systems(tables).items() if s.status(s.a @ s.x) == "solved"
    }
    actual = group_by_system(matrices.solver_self_check(spark, tables).collect())
    assert set(actual) == set(systems)
    for system_id, system in systems.items():
        _, _, known_solution, solution, errors = zip(*actual[system_id])
        assert list(known_solution) == system.x.tolist()
        system.assert_solves(solution, system.a @ system.x)
        assert set(errors) == {np.abs(system.x - solution).max()}


def test_self_check_on_gram_matrices(spark, tables):
    systems = load_systems(tables, dense=True)
    actual = group_by_system(matrices.gram_solver_self_check(spark, tables).collect())
    assert set(actual) == {
        key for key, system in systems.items() if system.a.any(axis=0).all()
    }
    for system_id, rows in actual.items():
        system = systems[system_id]
        system.a = system.a.T @ system.a
        system.assert_solves([row.found for row in rows], system.a @ system.x)


@pytest.mark.parametrize(
    "options",
    [SolveOptions(max_steps=12), SolveOptions(max_steps=2, positive_curvature=True)],
)
def test_join_based_solver_matches_single_task_solver(spark, odd_tables, options):
    entries_df = load_table(spark, odd_tables, "matrix_entries").where("system_id != 4")
    inputs = entries_df, load_table(spark, odd_tables, "system_vectors")
    single_task_result = solve(*inputs, options).toArrow()
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 5}):
        assert_same_rows(solve(*inputs, options), single_task_result)


def test_long_running_solve_recovers_from_executor_loss(
    spark, lose_executors, monkeypatch
):
    n = 104
    original_advance = CachedLoopState.advance
    step_counter = itertools.count(1)
    tridiagonal = 2 * np.eye(n) - np.eye(n, k=1) - np.eye(n, k=-1)
    entries = (
        (7, i, j, tridiagonal[i, j]) for i, j in np.argwhere(tridiagonal).tolist()
    )
    entries_df = create_local_table(spark, entries, SCHEMAS["matrix_entries"])
    rhs_df = create_local_table(spark, [(7, 0, n + 1.0)], SCHEMAS["system_vectors"])

    def advance_with_executor_loss(loop, df):
        if next(step_counter) % 37 == 0:
            lose_executors()
        return original_advance(loop, df)

    monkeypatch.setattr(CachedLoopState, "advance", advance_with_executor_loss)
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 300}):
        rows = sorted(solve(entries_df, rhs_df, SolveOptions()).collect())
    assert {(row.system_id, row.status, row.n_steps) for row in rows} == {
        (7, "solved", n)
    }
    assert [row.solution for row in rows] == pytest.approx(range(n, 0, -1))


def test_solve_options_reject_zero_tolerance():
    with pytest.raises(ValueError):
        SolveOptions(tolerance=0)


def test_tiled_sparse_gram_matches_sql(spark, odd_tables):
    gram_df = sparse_gram(load_table(spark, odd_tables, "feature_cells"), tile=2)
    assert_same_rows(gram_df, run_sql(matrices.GRAM_MATRIX_SQL, odd_tables))


def test_tiled_dense_gram_is_exactly_symmetric(spark):
    matrix = np.random.default_rng(1).normal(size=(14, 14))
    rows = [(1, i, row.tolist()) for i, row in enumerate(matrix, 1)]
    matrix_df = create_local_table(
        spark, rows, "system_id BIGINT, i BIGINT, numbers ARRAY<DOUBLE>"
    )
    entries = sorted(dense_gram(matrix_df, tile=3).collect())
    product = np.array([row.v for row in entries]).reshape(matrix.shape)
    assert product == pytest.approx(matrix.T @ matrix)
    assert np.array_equal(product, product.T)
