"""Jacobi-preconditioned conjugate gradient solver for many linear systems of very different sizes.

Systems are first split by row count. Those within the task size limit are shuffled once and solved
in parallel, each in a single task. Larger systems keep their matrix and vectors in co-partitioned
DataFrames, and each iteration needs one shuffle of partial products for the whole batch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.operators.linear_algebra import POSITION, sum_entries
from halfspace.plans.joins import Salting, split_by_size
from halfspace.plans.workspace import CachedLoopState, materialize, new_scratch_path
from halfspace.sources import filesystem
from halfspace.sources.tables import create_local_table

_STATUS_SCHEMA = "status STRING, n_steps INT, residual DOUBLE"
_RESULT_SCHEMA = f"system_id BIGINT, i BIGINT, solution DOUBLE, {_STATUS_SCHEMA}"
_VECTOR_COLUMNS = ("diagonal", "b", "x", "r", "direction")
_STEPS_PER_WRITE = 8


@dataclass(frozen=True)
class SolveOptions:
    tolerance: float = 1e-8
    """Maximum residual norm, relative to the norm of the right-hand side."""
    max_steps: int = 1000
    asymmetry: float = 1e-9
    """Maximum relative difference between ``A[i, j]`` and ``A[j, i]``."""
    positive_curvature: bool = False
    """Stop on negative curvature as well as on zero curvature, which would divide by zero."""

    def __post_init__(self) -> None:
        if not self.tolerance > 0 or self.max_steps < 0:
            raise ValueError(
                "the tolerance must be positive and the step limit not negative"
            )

    def can_step(self, n_steps: int, rho: float, curvature: float) -> bool:
        curvature_ok = curvature > 0 if self.positive_curvature else curvature != 0
        return (
            n_steps < self.max_steps
            and curvature_ok
            and rho > 0
            and math.isfinite(rho + curvature)
        )


class _StepDecision(NamedTuple):
    status: str | None
    n_steps: int = 0
    residual: float | None = None
    alpha: float | None = None
    beta: float | None = None


def solve(entries: DataFrame, rhs: DataFrame, options: SolveOptions) -> DataFrame:
    """Solve ``A x = b`` starting at ``x = 0``, given the ``entries`` of A and column ``b`` of ``rhs``.

    Returns one row per index that occurs in a matrix, with the last iterate as ``solution`` and
    its system's ``n_steps``, ``residual`` norm and ``status``. A system is ``rejected`` if it is
    not symmetric with a positive diagonal, ``solved`` if its true residual meets the tolerance, and
    otherwise ``failed``.
    """
    systems_df = entries.selectExpr(*POSITION, "j", "coalesce(v, 0D) AS v").union(
        rhs.where("b != 0").selectExpr(*POSITION, "NULL", "b")
    )
    small_df, large_batches = split_by_size(
        systems_df, "system_id", "count(*)", spread_by=["i", "j"]
    )
    small_solutions = (
        small_df.repartition(
            settings.shuffle_partitions(systems_df.sparkSession), "system_id"
        )
        .groupBy("system_id")
        .applyInArrow(lambda system: _solve_in_task(system, options), _RESULT_SCHEMA)
    )
    large_solutions = (
        _solve_distributed(ids, batch_df, options) for ids, batch_df in large_batches
    )
    return reduce(DataFrame.union, large_solutions, small_solutions)


def summarize(solutions: DataFrame) -> DataFrame:
    """Return one row per system with its status, step count, residual and number of unknowns."""
    by_system = solutions.groupBy("system_id", "status", "n_steps", "residual")
    return by_system.agg(F.count("*").alias("n_unknowns"))


def _solve_in_task(system: pa.Table, options: SolveOptions) -> pa.Table:
    """Solve one system in memory. Rows with a null ``j`` hold the right-hand side."""
    in_matrix = system["j"].is_valid().to_numpy()
    i = system["i"].to_numpy()
    j = system["j"].drop_null().to_numpy()
    v = system["v"].to_numpy()
    unknowns, (row, column) = np.unique(
        np.stack([i[in_matrix], j]), return_inverse=True
    )
    n = len(unknowns)
    # Index both (i, j) and (j, i) for every entry; a missing transposed entry counts as 0.
    cells, (ij, ji) = np.unique(
        [row * n + column, column * n + row], return_inverse=True
    )
    values = np.bincount(ij, v[in_matrix], len(cells))
    diagonal = np.bincount(row, v[in_matrix] * (row == column), n)
    max_abs = np.maximum(np.abs(values[ij]), np.abs(values[ji]))
    is_symmetric = np.all(
        np.abs(values[ij] - values[ji]) <= options.asymmetry * max_abs
    )

    solution = pa.nulls(n, pa.float64())
    status = "rejected"
    n_steps = 0
    residual = None
    if n and is_symmetric and np.all(diagonal > 0):
        in_rhs = ~in_matrix & np.isin(i, unknowns)
        b = np.zeros(n)
        b[np.searchsorted(unknowns, i[in_rhs])] = v[in_rhs]
        solution, n_steps, residual = _conjugate_gradient(
            *np.divmod(cells, n), values, diagonal, b, options
        )
        status = (
            "solved" if residual <= options.tolerance * np.linalg.norm(b) else "failed"
        )
    return pa.table(
        {
            "system_id": pa.repeat(system["system_id"][0], n),
            "i": unknowns,
            "solution": solution,
            "status": pa.repeat(status, n),
            "n_steps": pa.repeat(pa.scalar(n_steps, pa.int32()), n),
            "residual": pa.repeat(pa.scalar(residual, pa.float64()), n),
        }
    )


def _conjugate_gradient(
    row: np.ndarray,
    column: np.ndarray,
    values: np.ndarray,
    diagonal: np.ndarray,
    b: np.ndarray,
    options: SolveOptions,
) -> tuple[np.ndarray, int, float]:
    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(row, values * vector[column], len(b))

    threshold = options.tolerance * np.linalg.norm(b)
    x = np.zeros_like(b)
    r = b
    direction = b / diagonal
    n_steps = 0
    rho = r @ direction
    with np.errstate(all="ignore"):
        # The updated residual can drift below the true residual, so confirm convergence with b - Ax.
        while not (
            np.linalg.norm(r) <= threshold
            and np.linalg.norm(b - matvec(x)) <= threshold
        ):
            product = matvec(direction)
            curvature = direction @ product
            if not options.can_step(n_steps, rho, curvature):
                break
            x, r = x + rho / curvature * direction, r - rho / curvature * product
            rho, prev_rho = r @ (r / diagonal), rho
            direction = r / diagonal + rho / prev_rho * direction
            n_steps += 1
        return x, n_steps, np.linalg.norm(b - matvec(x))


def _solve_distributed(
    ids: Sequence[int], df: DataFrame, options: SolveOptions
) -> DataFrame:
    """Solve one batch of large systems, collecting only a few scalars per system and step.

    While solving, ``system_id`` is replaced by the system's index in ``ids``, which also indexes
    its step coefficients.
    """
    spark = df.sparkSession
    results_path = new_scratch_path(df.sparkSession, "solutions")
    df = df.withColumn("system_id", F.col("group"))
    entries = materialize(sum_entries(df.where("j IS NOT NULL")))
    state = materialize(_build_initial_state(entries, df.where("j IS NULL")))

    def write_finished(
        state: DataFrame, decisions: Mapping[int, _StepDecision]
    ) -> None:
        if finished := [
            (n, ids[n], *decision[:3])
            for n, decision in decisions.items()
            if decision.status
        ]:
            _select_finished_solutions(state, finished).write.parquet(
                results_path, mode="append"
            )

    rejected = _find_invalid_systems(entries, state, options)
    decisions = {
        n: _StepDecision("rejected" if n in rejected else None) for n in range(len(ids))
    }
    write_finished(state, decisions)
    state = state.where(~F.col("system_id").isin(list(rejected)))
    salting = Salting(entries, ["system_id", "j"])
    with settings.override_conf(
        spark, settings.AQE_DISABLED_CONF
    ), ExitStack() as resources:
        # Partition and sort the matrix once, by column index; the products are partitioned by row index.
        matrix = (
            salting.split(entries.where("v != 0"), ["i"])
            .repartition(settings.shuffle_partitions(spark), *salting.join_keys)
            .sortWithinPartitions(*salting.join_keys)
        )
        resources.callback(matrix.persist().unpersist)
        loop, n_steps = (
            resources.enter_context(CachedLoopState(spark, _STEPS_PER_WRITE)),
            0,
        )
        while any(decision.status is None for decision in decisions.values()):
            state = loop.advance(_with_matvec_products(state, matrix, salting))
            inner_products = _compute_inner_products(state).collect()
            decisions = {
                sums.system_id: _decide_next_step(sums, n_steps, options)
                for sums in inner_products
            }
            write_finished(state, decisions)
            state, n_steps = _apply_step(state, decisions, len(ids)), n_steps + 1
    if not filesystem.exists(spark, results_path):
        return create_local_table(spark, [], _RESULT_SCHEMA)
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def _build_initial_state(entries: DataFrame, rhs: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, i, IF(i = j, v, 0D), j, 0D) AS (i, diagonal)"
    unknowns = entries.selectExpr("system_id", unpivot_expr).groupBy(*POSITION)
    return (
        unknowns.agg(F.sum("diagonal").alias("diagonal"))
        .join(rhs.selectExpr(*POSITION, "v AS b"), POSITION, "left")
        .fillna({"b": 0.0})
        .selectExpr("*", "0D AS x", "b AS r", "try_divide(b, diagonal) AS direction")
    )


def _find_invalid_systems(
    entries: DataFrame, state: DataFrame, options: SolveOptions
) -> set[int]:
    asymmetric_df = (
        entries.where("i != j")
        .groupBy("system_id", F.least("i", "j"), F.greatest("i", "j"))
        .agg(
            F.expr("sum(IF(i < j, v, 0D)) AS above"),
            F.expr("sum(IF(i > j, v, 0D)) AS below"),
        )
        .where(
            f"abs(above - below) > {options.asymmetry}D * greatest(abs(above), abs(below))"
        )
    )
    invalid_df = asymmetric_df.select("system_id").union(
        state.where("diagonal <= 0").select("system_id")
    )
    return {row.system_id for row in invalid_df.distinct().collect()}


def _with_matvec_products(
    state: DataFrame, matrix: DataFrame, salting: Salting
) -> DataFrame:
    """Compute ``A @ direction`` and ``A @ x`` (for the true residual) in a single join.

    Each unknown's state columns are carried through on its diagonal entry to avoid a second join.
    """
    vectors = salting.copy(state.withColumnRenamed("i", "j"))
    agg_exprs = [f"sum(IF(i = j, {name}, NULL)) AS {name}" for name in _VECTOR_COLUMNS]
    agg_exprs += ["sum(v * direction) AS image", "sum(v * x) AS reached"]
    joined_df = vectors.hint("merge").join(matrix, salting.join_keys)
    return joined_df.groupBy(*POSITION).agg(*map(F.expr, agg_exprs))


def _compute_inner_products(state: DataFrame) -> DataFrame:
    return state.groupBy("system_id").agg(
        F.expr("sqrt(sum(b * b)) AS b_norm"),
        F.expr("sqrt(sum(pow(b - reached, 2))) AS residual"),
        F.expr("sum(direction * image) AS curvature"),
        F.expr("sum(try_divide(r * r, diagonal)) AS rho"),
        F.expr("sum(try_divide(r * image, diagonal)) AS r_image"),
        F.expr("sum(try_divide(image * image, diagonal)) AS image_image"),
    )


def _decide_next_step(sums: Row, n_steps: int, options: SolveOptions) -> _StepDecision:
    """Return a system's final status, or ``alpha`` and ``beta`` for its next step.

    The next ``rho`` is predicted from this step's sums and recomputed in the following step, which
    avoids a second aggregation per step without accumulating rounding error.
    """
    if sums.residual <= options.tolerance * sums.b_norm:
        return _StepDecision("solved", n_steps, sums.residual)
    if not options.can_step(n_steps, sums.rho, sums.curvature):
        return _StepDecision("failed", n_steps, sums.residual)
    alpha = sums.rho / sums.curvature
    next_rho = sums.rho - alpha * (2 * sums.r_image - alpha * sums.image_image)
    return _StepDecision(
        None, n_steps, sums.residual, alpha, max(next_rho, 0.0) / sums.rho
    )


def _select_finished_solutions(
    state: DataFrame, finished: Sequence[tuple]
) -> DataFrame:
    status_df = create_local_table(
        state.sparkSession, finished, f"system_id INT, id BIGINT, {_STATUS_SCHEMA}"
    )
    solution_expr = "IF(status = 'rejected', NULL, x) AS solution"
    return state.join(F.broadcast(status_df), "system_id").selectExpr(
        "id AS system_id",
        "CAST(i AS BIGINT)",
        solution_expr,
        "status",
        "n_steps",
        "residual",
    )


def _apply_step(
    state: DataFrame, decisions: Mapping[int, _StepDecision], n_systems: int
) -> DataFrame:
    """Apply one conjugate gradient update and drop finished systems.

    The coefficients are passed as array literals so that every step reuses the same generated code.
    """

    def build_coefficient_expr(name: str) -> str:
        values = (getattr(decisions.get(n), name, None) for n in range(n_systems))
        literals = ", ".join(
            "double(NULL)" if v is None else f"double('{v}')" for v in values
        )
        return f"array({literals})[system_id]"

    alpha = build_coefficient_expr("alpha")
    beta = build_coefficient_expr("beta")
    return state.where(f"{alpha} IS NOT NULL").selectExpr(
        *POSITION,
        "diagonal",
        "b",
        f"x + {alpha} * direction AS x",
        f"r - {alpha} * image AS r",
        f"(r - {alpha} * image) / diagonal + {beta} * direction AS direction",
    )
