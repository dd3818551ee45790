"""Read and write dense square matrices as ``<system_id>.txt`` files with one row per line."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.functions import tokens as lex
from halfspace.functions.formatting import format_numbers
from halfspace.operators.linear_algebra import to_entries, to_rows
from halfspace.plans.joins import join_lookup
from halfspace.plans.ranking import number_within
from halfspace.plans.workspace import materialize
from halfspace.sources.text_files import write_text_files

FILE_NAME = "concat(system_id, '.txt')"
_SYSTEM_ID = (
    r"try_cast(regexp_extract(file_name, r'\A(0|-?[1-9][0-9]*)\.txt\z', 1) AS BIGINT)"
)

# Row length grows with matrix size, so each row counts as this many lines toward the chunk limit.
_LINES_PER_ROW = 64


class MatrixFiles(NamedTuple):
    rows: DataFrame
    """``(system_id, i, numbers)`` for each row of each valid file."""
    quarantine: DataFrame
    """``file_name`` and ``reason`` for invalid files: bad_name, empty, bad_number or not_square."""

    def entries(self) -> DataFrame:
        return to_entries(self.rows)


def rows_per_task(spark: SparkSession) -> int:
    return max(settings.chunk_lines(spark) // _LINES_PER_ROW, 1)


def parse_matrices(lines: DataFrame, *, in_place: bool = False) -> MatrixFiles:
    """Parse files with n non-blank lines of exactly n numbers each, and quarantine invalid files.

    By default, rows are shuffled by matrix to assign row numbers. Callers that repartition anyway
    can set ``in_place`` to shuffle only files whose rows are not on consecutive lines.
    """
    parsed = materialize(
        lines.selectExpr(
            "file_name",
            "line_no",
            f"{lex.has_tokens('line_text')} AS filled",
            f"{lex.to_numbers('line_text')} AS numbers",
        )
    )
    file_stats = parsed.groupBy("file_name").agg(
        F.expr("count_if(filled) AS n"),
        F.expr(f"count_if({lex.all_finite('numbers')}) AS n_numeric"),
        F.expr("min(array_size(numbers)) AS narrowest"),
        F.expr("max(array_size(numbers)) AS widest"),
        F.expr("min(line_no) FILTER (WHERE filled) AS first_line"),
        F.expr("max(line_no) FILTER (WHERE filled) AS last_line"),
        F.expr("count(DISTINCT IF(filled, line_no, NULL)) AS n_distinct"),
    )
    reason_sql = f"""
        CASE WHEN {_SYSTEM_ID} IS NULL THEN 'bad_name'
             WHEN n = 0 THEN 'empty'
             WHEN n_numeric < n THEN 'bad_number'
             WHEN narrowest != n OR widest != n THEN 'not_square'
        END AS reason"""
    columns = ["file_name", f"{_SYSTEM_ID} AS system_id", reason_sql]
    if in_place:
        consecutive_sql = (
            "n_distinct = n AND first_line + (n - 1) = last_line AS consecutive"
        )
        columns += ["first_line", consecutive_sql]
    files = materialize(file_stats.selectExpr(*columns))
    valid_files = files.where("reason IS NULL").drop("reason")
    rows = join_lookup(
        parsed.where("filled"), valid_files, ["file_name"], spread_by=["line_no"]
    )
    rows = _number_in_place(rows) if in_place else _number_by_rank(rows)
    return MatrixFiles(
        rows.select("system_id", "i", "numbers"),
        files.where("reason IS NOT NULL").select("file_name", "reason"),
    )


def write_matrices(matrices: DataFrame, folder: str) -> None:
    """Write rows ``(system_id, i, numbers)``, or entries ``(system_id, i, j, v)`` without gaps."""
    spark = matrices.sparkSession
    rows = matrices if "numbers" in matrices.columns else to_rows(matrices)
    lines = rows.select(
        F.expr(f"{FILE_NAME} AS file_name"),
        F.col("i").alias("line_no"),
        format_numbers("numbers", "%f ").alias("line_text"),
    )
    with settings.override_conf(spark, settings.SMALL_ARROW_BATCH_CONF):
        write_text_files(lines, folder, rows_per_task(spark))


def _number_by_rank(rows: DataFrame) -> DataFrame:
    return number_within(
        rows, ["system_id"], "line_no", "i", rows_per_task(rows.sparkSession)
    )


def _number_in_place(rows: DataFrame) -> DataFrame:
    consecutive_rows = rows.where("consecutive").withColumn(
        "i", F.expr("line_no - first_line + 1L")
    )
    return consecutive_rows.unionByName(_number_by_rank(rows.where("NOT consecutive")))
