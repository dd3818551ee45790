"""Input table loaders that return the schemas the operators expect.

Constants ending in ``_SQL``, here and in the query modules, are DuckDB reference implementations.
They document the semantics independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.models import Models
from halfspace.operators.instances import select_labelled
from halfspace.sources.matrix_text import FILE_NAME
from halfspace.sources.tables import load_table, table_path
from halfspace.sources.text_files import read_lines, restore_archive

CURRENT_MODEL = "current.model"

# With this class order, a positive decision value corresponds to label 1.
BINARY_LABELS = (1, -1)


def example_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "example_lines"))


def load_example_lines_with_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load archived lines including duplicates, for operators that can deduplicate more cheaply."""
    return load_table(spark, folder, "example_lines", spread=True).drop("written_at")


def restore_example_files(spark: SparkSession, folder: str) -> str:
    """Restore the archived example lines as text files in a new folder and return its path."""
    return restore_archive(load_table(spark, folder, "example_lines"))


def load_current_model_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "model_lines").where(
        f"file_name = '{CURRENT_MODEL}'"
    )


def matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = load_table(spark, folder, "matrix_lines", spread=True)
    return lines.selectExpr(f"{FILE_NAME} AS file_name", "line_no", "line_text")


def load_labelled_examples(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    """Load the examples that have a label in ``label_col`` as training instances."""
    return select_labelled(
        load_table(spark, folder, "examples"), label_col, keep=["row_id", "origin"]
    )


def load_train_requests_and_examples(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "train_requests"), load_table(
        spark, folder, "examples"
    )


def load_stored_models(spark: SparkSession, folder: str) -> Models:
    headers, weights = (
        load_table(spark, folder, name) for name in ("models", "model_weights")
    )
    return Models(headers, weights, "model_id")


def integer_sql(token: str) -> str:
    return (
        f"IF(regexp_full_match({token}, '[+-]?[0-9]+'), try_cast({token} AS INT), NULL)"
    )


def number_sql(token: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({token} AS DOUBLE)"
    return f"IF(regexp_full_match({token}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


TOKENS_SQL = r"regexp_extract_all(line_text, '[^ \t\r]+')"

SHAPED_MODELS_SQL = """
shaped AS (
    SELECT *, IF(nr_class = 2 AND solver != 4, 1, nr_class) AS n_vectors,
           nr_feature + IF(bias >= 0, 1, 0) AS n_slots
    FROM models),
vectors AS (SELECT *, unnest(range(n_vectors))::INT AS class_pos FROM shaped),
slots AS (
    SELECT s.*, coalesce(w, 0) AS w
    FROM (SELECT *, unnest(range(1, n_slots + 1))::INT AS idx FROM vectors) s
    LEFT JOIN model_weights USING (model_id, class_pos, idx))"""
