"""Matrix products and linear systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.jobs import solve as jobs
from halfspace.operators import linear_algebra
from halfspace.operators.systems import SolveOptions, solve
from halfspace.plans.workspace import materialize, new_scratch_path
from halfspace.queries.inputs import TOKENS_SQL, matrix_lines, number_sql
from halfspace.queries.preparation import CELLS_SQL
from halfspace.sources.matrix_text import parse_matrices, rows_per_task
from halfspace.sources.tables import load_table, table_path, write_tables
from halfspace.sources.text_files import read_text_files, restore_archive

DENSE_ENTRIES_SQL = f"""
matrix_rows AS (
    SELECT system_id, row_number() OVER (PARTITION BY system_id ORDER BY line_no) AS i,
           count(*) OVER (PARTITION BY system_id) AS n,
           list_transform({TOKENS_SQL}, lambda t: {number_sql("t")}) AS numbers
    FROM matrix_lines WHERE len({TOKENS_SQL}) > 0),
dense AS (
    SELECT system_id, i, generate_subscripts(numbers, 1) AS j, unnest(numbers) AS v
    FROM (FROM matrix_rows QUALIFY bool_and(len(numbers) = n AND list_count(numbers) = n)
                                   OVER (PARTITION BY system_id)))"""


def read_dense_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid matrix files into an entries table and quarantine invalid files."""
    matrices = parse_matrices(
        read_text_files(spark, _restore_matrix_files(spark, sf_dir))
    )
    tables = {"entries": matrices.entries(), "quarantine": matrices.quarantine}
    return write_tables(tables, new_scratch_path(spark, "matrices"))["entries"]


READ_DENSE_MATRICES_SQL = f"WITH {DENSE_ENTRIES_SQL} FROM dense"


def write_spd_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each matrix file's Gram matrix (symmetric positive semidefinite) as solver input."""
    return jobs.write_gram_files(
        matrix_lines(spark, sf_dir), new_scratch_path(spark, "gram-files")
    )


WRITE_SPD_FILES_SQL = f"""
WITH {DENSE_ENTRIES_SQL}
SELECT system_id, a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM dense a JOIN dense b USING (system_id, i) GROUP BY system_id, a.j, b.j"""


def solve_dense_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve the linear system for each dense matrix file."""
    matrices_path = _restore_matrix_files(spark, sf_dir)
    vectors_path = table_path(sf_dir, "system_vectors")
    return jobs.solve_files(
        spark, matrices_path, vectors_path, new_scratch_path(spark, "solved")
    ).solutions


def solve_sparse_systems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve all sparse linear systems, regardless of size."""
    return jobs.solve_tables(
        *_load_systems(spark, sf_dir), new_scratch_path(spark, "solved")
    ).solutions


def solve_with_step_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate solutions to all sparse systems after at most five iterations."""
    solutions = solve(
        *_load_systems(spark, sf_dir),
        SolveOptions(max_steps=5, positive_curvature=True),
    )
    return solutions.where("status != 'rejected'").selectExpr(
        "system_id", "i", "solution", "n_steps", "status = 'solved' AS converged"
    )


def solver_self_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure solver error using a right-hand side generated from a known solution."""
    return jobs.check_solver(
        *_load_systems(spark, sf_dir), new_scratch_path(spark, "self-check")
    ).solutions


def gram_solver_self_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the solver self-check on dense, ill-conditioned systems: M'M for each matrix file M."""
    matrices = parse_matrices(matrix_lines(spark, sf_dir))
    entries = materialize(linear_algebra.dense_gram(matrices.rows))
    vectors = load_table(spark, sf_dir, "system_vectors")
    return jobs.check_solver(
        entries, vectors, new_scratch_path(spark, "self-check")
    ).solutions


def system_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply each sparse matrix by its trial vector and compute the residual."""
    return linear_algebra.compute_residuals(*_load_systems(spark, sf_dir))


SYSTEM_RESIDUALS_SQL = """
WITH unknowns AS (
    SELECT system_id, i FROM matrix_entries UNION SELECT system_id, j FROM matrix_entries),
sums AS (
    SELECT e.system_id, e.i, sum(v * x) AS row_sum, sum(v) FILTER (e.i = j) AS own
    FROM matrix_entries e LEFT JOIN system_vectors s ON s.system_id = e.system_id AND s.i = j
    GROUP BY ALL)
SELECT system_id, i, coalesce(row_sum, 0) AS product, coalesce(b, 0) - product AS residual,
       coalesce(own, 0) AS diagonal, residual / nullif(diagonal, 0) AS scaled_residual
FROM unknowns LEFT JOIN sums USING (system_id, i) LEFT JOIN system_vectors USING (system_id, i)"""


def vector_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each system's right-hand side and trial vector by dot product, norms and distances."""
    return linear_algebra.compare_vectors(
        load_table(spark, sf_dir, "system_vectors"), "b", "x"
    )


VECTOR_MEASURES_SQL = """
SELECT system_id, count(*) AS n_rows, sum(b * x) AS dot, sum(abs(b)) AS norm1,
       sqrt(sum(b * b)) AS norm2, max(abs(b)) AS norm_inf, sum(abs(b - x)) AS distance_l1,
       sqrt(sum((b - x) ** 2)) AS distance_l2, max(abs(b - x)) AS max_abs_difference
FROM (SELECT system_id, coalesce(b, 0) AS b, coalesce(x, 0) AS x FROM system_vectors)
GROUP BY system_id"""


def gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gram matrix of the wide feature columns for use in the normal equations."""
    return linear_algebra.sparse_gram(load_table(spark, sf_dir, "feature_cells"))


GRAM_MATRIX_SQL = f"""
WITH {CELLS_SQL}
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS n_shared,
       sum(a.val * b.val) AS v
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature_id <= b.feature_id
WHERE a.val != 0 AND b.val != 0 GROUP BY ALL"""


def _restore_matrix_files(spark: SparkSession, folder: str) -> str:
    return restore_archive(matrix_lines(spark, folder), rows_per_task(spark))


def _load_systems(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "matrix_entries"), load_table(
        spark, folder, "system_vectors"
    )
