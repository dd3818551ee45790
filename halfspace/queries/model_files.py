"""Importing, exporting and describing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.jobs import exchange
from halfspace.operators import catalog
from halfspace.plans.workspace import new_scratch_path
from halfspace.queries.inputs import (
    SHAPED_MODELS_SQL,
    TOKENS_SQL,
    integer_sql,
    number_sql,
    load_stored_models,
)
from halfspace.solvers import SOLVERS
from halfspace.sources.model_store import ModelStore
from halfspace.sources.model_text import check_files
from halfspace.sources.tables import load_table
from halfspace.sources.text_files import read_text_files, restore_archive

SOLVER_NAMES_SQL = "solvers(solver, solver_name) AS (VALUES {})".format(
    ", ".join(f"({solver.code}, '{solver.name}')" for solver in SOLVERS.values())
)

MODEL_FILES_SQL = f"""
{SOLVER_NAMES_SQL},
split_lines AS (
    SELECT *, min(line_no) FILTER (t = ['w']) OVER (PARTITION BY file_name) AS marker
    FROM (SELECT file_name, line_no, {TOKENS_SQL} AS t FROM model_lines)),
heads AS (
    SELECT file_name, list(t[1] ORDER BY t[1]) AS keywords,
           bool_and(t[1] = 'label' OR len(t) = 2) AS paired,
           bool_or(t[1] = 'solver_type' AND len(t) > 1 AND solver IS NULL) AS unknown,
           max(solver) FILTER (t[1] = 'solver_type') AS solver,
           max({integer_sql("t[2]")}) FILTER (t[1] = 'nr_class') AS nr_class,
           max({integer_sql("t[2]")}) FILTER (t[1] = 'nr_feature') AS nr_feature,
           max({number_sql("t[2]")}) FILTER (t[1] = 'bias') AS bias,
           coalesce(max(list_transform(t[2:], lambda x: {integer_sql("x")}))
                    FILTER (t[1] = 'label'), []) AS class_labels
    FROM split_lines LEFT JOIN solvers ON solver_name = t[2]
    WHERE line_no < marker AND len(t) > 0 GROUP BY file_name),
weight_lines AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS idx,
           list_transform(t, lambda x: {number_sql("x")}) AS numbers
    FROM split_lines WHERE line_no > marker AND len(t) > 0),
bodies AS (
    SELECT file_name, count(*) AS n_lines, list(DISTINCT len(numbers)) AS widths,
           bool_and(list_count(numbers) = len(numbers)) AS all_numbers
    FROM weight_lines GROUP BY file_name),
files AS (
    SELECT *, CASE
        WHEN unknown THEN 'unknown_solver'
        WHEN (paired AND solver IS NOT NULL AND nr_class >= 1 AND nr_feature >= 1
              AND bias IS NOT NULL AND IF(solver > 10,
                  nr_class = 2 AND keywords = ['bias', 'nr_class', 'nr_feature', 'solver_type'],
                  len(class_labels) = nr_class AND list_unique(class_labels) = nr_class
                  AND keywords = ['bias', 'label', 'nr_class', 'nr_feature', 'solver_type'])
             ) IS NOT TRUE THEN 'bad_header'
        WHEN (all_numbers AND n_lines = nr_feature::BIGINT + (bias >= 0)::INT
              AND widths = [IF(nr_class = 2 AND solver != 4, 1, nr_class)]
             ) IS NOT TRUE THEN 'bad_weights'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT file_name FROM model_lines)
    LEFT JOIN heads USING (file_name) LEFT JOIN bodies USING (file_name)),
file_weights AS (
    SELECT file_name, (generate_subscripts(numbers, 1) - 1)::INT AS class_pos, idx::INT AS idx,
           unnest(numbers) AS w
    FROM weight_lines JOIN files USING (file_name) WHERE status = 'ok')"""


def save_model_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each stored model to a text file named after the model."""
    models = load_stored_models(spark, sf_dir).keyed_by("model_name")
    lines = exchange.export_files(models, new_scratch_path(spark, "model-files"))
    return lines.withColumnRenamed("file_name", "model_name")


def load_model_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid files from the model archive into tables and return their weights."""
    lines = read_text_files(
        spark, restore_archive(load_table(spark, sf_dir, "model_lines"))
    )
    models = exchange.import_files(
        lines, ModelStore(spark, new_scratch_path(spark, "models"))
    )
    return catalog.get_labelled_weights(models).selectExpr(
        "model_name AS file_name",
        "class_pos",
        "CAST(idx AS INT)",
        "class_label",
        "is_bias",
        "w",
    )


LOAD_MODEL_FILES_SQL = f"""
WITH {MODEL_FILES_SQL}
SELECT file_name, class_pos, idx, class_labels[class_pos + 1] AS class_label,
       idx > nr_feature AS is_bias, w
FROM file_weights JOIN files USING (file_name)"""


def check_model_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every file in the model archive."""
    return check_files(load_table(spark, sf_dir, "model_lines", spread=True))


CHECK_MODEL_FILES_SQL = f"""
WITH {MODEL_FILES_SQL}
SELECT file_name, verdicts.status, solver, nr_class, class_labels, nr_feature, bias
FROM (SELECT file_name, status FROM files) verdicts
LEFT JOIN (FROM files WHERE status = 'ok') USING (file_name)"""


def import_models_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the archived models into a copy of the stored models and summarize the result."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    existing = store.save(load_stored_models(spark, sf_dir).keyed_by("model_name"))
    imported = exchange.import_files(
        load_table(spark, sf_dir, "model_lines", spread=True), store
    )
    return (
        catalog.compute_weight_norms(store.load())
        .join(
            existing.headers.selectExpr("model_name", "true AS old"),
            "model_name",
            "left",
        )
        .join(
            imported.headers.selectExpr("model_name", "true AS new"),
            "model_name",
            "left",
        )
        .selectExpr(
            "model_name",
            "IF(old, IF(new, 'replaced', 'kept'), 'added') AS outcome",
            "solver",
            "nr_class",
            "CAST(nr_feature AS INT)",
            "bias",
            "n_nonzero",
            "norm1 AS abs_sum",
        )
    )


IMPORT_MODELS_UPSERT_SQL = f"""
WITH {MODEL_FILES_SQL},
merged AS (
    SELECT file_name AS model_name,
           IF(file_name IN (SELECT model_name FROM models), 'replaced', 'added') AS outcome,
           solver, nr_class, nr_feature, bias, w
    FROM files JOIN file_weights USING (file_name)
    UNION ALL
    SELECT model_name, 'kept', solver, nr_class, nr_feature, bias, coalesce(w, 0)
    FROM models LEFT JOIN model_weights USING (model_id)
    WHERE model_name NOT IN (SELECT file_name FROM file_weights))
SELECT * EXCLUDE (w), count(*) FILTER (w != 0) AS n_nonzero, sum(abs(w)) AS abs_sum
FROM merged GROUP BY ALL"""


def model_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each stored model as a single self-contained record."""
    return exchange.export_records(
        load_stored_models(spark, sf_dir), new_scratch_path(spark, "records")
    )


MODEL_RECORDS_SQL = f"""
WITH {SHAPED_MODELS_SQL}
SELECT model_id, solver, nr_class, nr_feature, bias, class_labels,
       list(vector ORDER BY class_pos) AS weights
FROM models
JOIN (SELECT model_id, class_pos, list(w ORDER BY idx) AS vector FROM slots GROUP BY ALL)
USING (model_id) GROUP BY ALL"""


def model_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metadata and weight statistics for each stored model."""
    return catalog.describe(load_stored_models(spark, sf_dir))


MODEL_CATALOG_SQL = f"""
WITH {SHAPED_MODELS_SQL}, {SOLVER_NAMES_SQL}
SELECT model_id, solver_name, n_vectors, n_slots, solver IN (0, 6, 7) AS has_probabilities,
       count(*) FILTER (w != 0) AS n_nonzero, sum(abs(w)) AS norm1, sqrt(sum(w * w)) AS norm2
FROM slots JOIN solvers USING (solver) GROUP BY ALL"""


def top_feature_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 features by absolute weight for each model and class."""
    return catalog.get_top_weights(load_stored_models(spark, sf_dir), 20)


TOP_FEATURE_WEIGHTS_SQL = """
SELECT model_id, class_pos,
       (row_number() OVER (PARTITION BY model_id, class_pos
                           ORDER BY abs(w) DESC, idx))::INT AS weight_rank,
       class_labels[class_pos + 1] AS class_label, idx, w
FROM model_weights JOIN models USING (model_id)
WHERE w != 0 AND idx <= nr_feature QUALIFY weight_rank <= 20"""
