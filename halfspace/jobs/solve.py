"""Solve linear systems stored in tables or text files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.operators.linear_algebra import (
    POSITION,
    dense_gram,
    multiply,
    to_entries,
)
from halfspace.operators.systems import SolveOptions, solve, summarize
from halfspace.plans.joins import join_lookup
from halfspace.plans.workspace import materialize
from halfspace.sources.matrix_text import parse_matrices, write_matrices
from halfspace.sources.tables import write_table, write_tables
from halfspace.sources.text_files import read_lines

logger = logging.getLogger(__name__)


class SolveResult(NamedTuple):
    solutions: DataFrame
    report: DataFrame
    """One row per system."""


def solve_tables(
    entries: DataFrame,
    rhs: DataFrame,
    output_path: str,
    options: SolveOptions = SolveOptions(),
) -> SolveResult:
    """Write the ``solutions`` and ``report`` tables; unsolved systems have null solution values."""
    results = solve(entries, rhs, options)
    masked = results.withColumn(
        "solution", F.expr("IF(status = 'solved', solution, NULL)")
    )
    solutions = write_table(masked, f"{output_path}/solutions")
    report = write_table(summarize(solutions), f"{output_path}/report")
    logger.info(
        "status, steps and residual of each system are in %s/report", output_path
    )
    return SolveResult(solutions.select(*POSITION, "status", "solution"), report)


def solve_files(
    spark: SparkSession,
    matrix_path: str,
    vector_path: str,
    output_path: str,
    tolerance: float = 1e-8,
    max_steps: int = 1000,
) -> SolveResult:
    """Solve the systems defined by dense matrix files and a table of right-hand sides.

    Matrices must be exactly symmetric. Invalid files are listed in ``<output_path>/quarantine``.
    """
    options = SolveOptions(tolerance, max_steps, asymmetry=0.0)
    parsed = parse_matrices(read_lines(spark, matrix_path))
    write_table(parsed.quarantine, f"{output_path}/quarantine")
    return solve_tables(
        parsed.entries(), spark.read.parquet(vector_path), output_path, options
    )


def check_solver(
    entries: DataFrame,
    vectors: DataFrame,
    output_path: str,
    options: SolveOptions = SolveOptions(),
) -> SolveResult:
    """Solve ``A found = A x`` and compare ``found`` with the ``known`` vector x.

    Writes each solved system's step count and maximum absolute error to ``report``, and lists
    unsolved systems in ``skipped``.
    """
    rhs = materialize(
        multiply(entries, vectors, "x").selectExpr(*POSITION, "product AS b")
    )
    comparison = materialize(
        solve(entries, rhs, options)
        .join(vectors.select(*POSITION, "x"), POSITION, "left")
        .selectExpr(
            *POSITION,
            "status",
            "n_steps",
            "coalesce(x, 0D) AS known",
            "solution AS found",
        )
    )
    system_stats = comparison.groupBy("system_id", "status", "n_steps").agg(
        F.expr("max(abs(known - found)) AS max_abs_error")
    )
    tables = {
        "report": system_stats.where("status = 'solved'").drop("status"),
        "skipped": system_stats.where("status != 'solved'").select(
            "system_id", "status"
        ),
    }
    report = write_tables(tables, output_path)["report"]
    values = comparison.select(*POSITION, "known", "found")
    errors = report.select("system_id", "max_abs_error")
    return SolveResult(
        join_lookup(values, errors, ["system_id"], spread_by=["i"]), report
    )


def write_gram_files(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the symmetric positive semidefinite Gram matrix M'M for each matrix file M.

    Results are written to ``<output_path>/matrices`` and invalid files are listed in
    ``<output_path>/quarantine``. Returns the entries at full precision.
    """
    parsed = parse_matrices(lines, in_place=True)
    write_table(parsed.quarantine, f"{output_path}/quarantine")
    gram_rows = materialize(dense_gram(parsed.rows, as_rows=True))
    write_matrices(gram_rows, f"{output_path}/matrices")
    return to_entries(gram_rows)
