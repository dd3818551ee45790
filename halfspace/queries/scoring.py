"""Scoring requests and text files with stored models, and evaluating the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.prediction import HAS_PROBABILITIES, IS_REGRESSION
from halfspace.jobs.predict import predict_files, predict_lines
from halfspace.operators import evaluation
from halfspace.operators.scoring import (
    Scorer,
    align_features,
    with_predictions,
    with_probabilities,
)
from halfspace.plans.workspace import new_scratch_path
from halfspace.queries import inputs
from halfspace.queries.inputs import CURRENT_MODEL, SHAPED_MODELS_SQL
from halfspace.queries.model_files import MODEL_FILES_SQL
from halfspace.queries.text_data import PARSED_LINES_SQL
from halfspace.sources.model_text import parse_single_file
from halfspace.sources.tables import Route, load_table, write_routed, write_table
from halfspace.sources.text_files import LINE_KEY, restore_archive

PREDICTED_SQL = """
    CASE WHEN solver > 10 THEN z[1]
         WHEN nr_class = 2 THEN class_labels[IF(z[1] > 0, 1, 2)]
         ELSE class_labels[list_position(z, list_max(z))] END AS predicted,
    list_transform(IF(nr_class = 2, [z[1], -z[1]], z), lambda v: 1 / (1 + exp(-v))) AS odds"""

SCORED_REQUESTS_SQL = f"""
{SHAPED_MODELS_SQL},
requests AS (SELECT DISTINCT * FROM score_requests),
seen AS (
    SELECT request_id, model_id, class_pos, unnest(list_append(
               list_filter(coalesce(features, []), lambda f: f.idx <= nr_feature),
               {{'idx': nr_feature + 1, 'val': greatest(bias, 0)}}), recursive := true)
    FROM requests JOIN vectors USING (model_id)),
decisions AS (
    SELECT request_id, class_pos, model_id, coalesce(sum(val * w ORDER BY idx), 0) AS decision_value
    FROM seen LEFT JOIN model_weights USING (model_id, class_pos, idx) GROUP BY ALL),
scored AS (
    SELECT *, {PREDICTED_SQL}
    FROM (SELECT request_id, list(decision_value ORDER BY class_pos) AS z
          FROM decisions GROUP BY ALL)
    JOIN requests USING (request_id) JOIN models USING (model_id))"""

SCORED_LINES_SQL = f"""
{PARSED_LINES_SQL}, {MODEL_FILES_SQL},
paired AS (
    SELECT p.*, m.file_name AS model_file, solver, nr_class, class_labels, nr_feature, bias
    FROM parsed p JOIN files m ON m.file_name = '{CURRENT_MODEL}' WHERE fault IS NULL),
seen AS (
    SELECT file_name, line_no, model_file, idx, val
    FROM (SELECT *, unnest(indices) AS idx, unnest(vals) AS val FROM paired) WHERE idx <= nr_feature
    UNION ALL
    SELECT file_name, line_no, model_file, nr_feature + (bias >= 0)::INT, greatest(bias, 0)
    FROM paired),
decisions AS (
    SELECT s.file_name, line_no, class_pos, sum(val * w ORDER BY s.idx) AS decision_value
    FROM seen s JOIN file_weights f ON f.file_name = model_file AND f.idx = s.idx GROUP BY ALL),
scored AS (
    SELECT *, {PREDICTED_SQL}
    FROM (SELECT file_name, line_no, list(decision_value ORDER BY class_pos) AS z
          FROM decisions GROUP BY ALL)
    JOIN paired USING (file_name, line_no))"""

QUALITY_SQL = """
    count(*) AS n_rows,
    IF(max(solver) > 10, NULL, count(*) FILTER (predicted = true_label)) AS n_correct,
    100 * n_correct / n_rows AS accuracy, avg((predicted - true_label) ** 2) AS mse,
    IF(count(DISTINCT predicted) > 1 AND count(DISTINCT true_label) > 1,
       corr(predicted, true_label) ** 2, 'nan'::DOUBLE) AS scc"""


def predict_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text file with the current model file and write the predictions."""
    test_path = inputs.restore_example_files(spark, sf_dir)
    model_path = restore_archive(inputs.load_current_model_lines(spark, sf_dir))
    result = predict_files(
        spark, test_path, model_path, new_scratch_path(spark, "predictions")
    )
    return result.predictions.selectExpr(
        *LINE_KEY, "label AS true_label", "predicted", "predicted = label AS correct"
    )


PREDICT_TEXT_FILES_SQL = f"""
WITH {SCORED_LINES_SQL}
SELECT file_name, line_no, line_label AS true_label, predicted, predicted = line_label AS correct
FROM scored"""


def predict_text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the prediction and class probabilities for each text line."""
    model = parse_single_file(inputs.load_current_model_lines(spark, sf_dir))
    lines = inputs.example_lines(spark, sf_dir)
    output_path = new_scratch_path(spark, "probabilities")
    result = predict_lines(lines, model, output_path, probabilities=True)
    per_class_expr = F.inline(F.arrays_zip(F.lit(result.class_labels), "probabilities"))
    return result.predictions.select(
        *LINE_KEY,
        per_class_expr.alias("class_label", "probability"),
        F.col("predicted").cast("int"),
    )


PREDICT_TEXT_PROBABILITIES_SQL = f"""
WITH {SCORED_LINES_SQL}
SELECT file_name, line_no, unnest(class_labels) AS class_label,
       unnest(odds) / list_sum(odds) AS probability, predicted::INT AS predicted
FROM scored"""


def align_requests_to_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each request's feature dictionary to the sorted vector its model expects."""
    requests = load_table(spark, sf_dir, "score_requests")
    models = inputs.load_stored_models(spark, sf_dir)
    aligned = align_features(requests, models, ["request_id"])
    return aligned.selectExpr(
        "request_id",
        "model_id",
        "features.idx AS indices",
        "features.val AS vals",
        "n_unseen",
    ).distinct()


ALIGN_REQUESTS_TO_MODELS_SQL = """
SELECT request_id, model_id, list_transform(x, lambda f: f.idx) AS indices,
       list_transform(x, lambda f: f.val) AS vals, n_unseen
FROM (SELECT DISTINCT request_id, model_id, coalesce(features, []) AS given,
             list_sort(list_filter(given, lambda f: f.val != 0 AND f.idx <= nr_feature))
                 || IF(bias >= 0, [{'idx': nr_feature + 1, 'val': bias}], []) AS x,
             len(list_filter(given, lambda f: f.idx > nr_feature))::INT AS n_unseen
      FROM score_requests JOIN models USING (model_id))"""


def decision_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute raw decision values for each request using the model it references."""
    scored = _deduplicate_predictions(_score_requests(spark, sf_dir), "z")
    exploded = scored.selectExpr("*", "posexplode(z) AS (class_pos, decision_value)")
    return exploded.select("request_id", "class_pos", "model_id", "decision_value")


DECISION_VALUES_SQL = f"WITH {SCORED_REQUESTS_SQL} FROM decisions"


def predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a prediction for each request, or a status explaining why it was not scored."""
    status_expr = "IF(solver IS NULL, 'unknown_model', 'ok') AS status"
    predictions = _deduplicate_predictions(
        _score_requests(spark, sf_dir), status_expr, "predicted"
    )
    return write_table(predictions, new_scratch_path(spark, "predictions"))


PREDICT_REQUESTS_SQL = f"""
WITH {SCORED_REQUESTS_SQL}
SELECT request_id, requests.model_id, IF(z IS NULL, 'unknown_model', 'ok') AS status, predicted
FROM requests LEFT JOIN scored USING (request_id)"""


def predict_request_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class probabilities for requests to logistic models; route others to ``refused``."""
    reason_expr = f"""CASE WHEN solver IS NULL THEN 'unknown_model'
                      WHEN NOT {HAS_PROBABILITIES} THEN 'not_logistic' END AS reason"""
    scored = with_probabilities(_score_requests(spark, sf_dir))
    request_cols = ["request_id", "model_id"]
    result_cols = ["class_labels", "probabilities"]
    routes = [
        Route("probabilities", "reason IS NULL", request_cols + result_cols),
        Route("refused", "reason IS NOT NULL", [*request_cols, "reason"]),
    ]
    output_path = new_scratch_path(spark, "probabilities")
    probabilities, _ = write_routed(
        _deduplicate_predictions(scored, reason_expr, *result_cols), routes, output_path
    )
    per_class_expr = (
        "inline(arrays_zip(class_labels, probabilities)) AS (class_label, probability)"
    )
    return probabilities.selectExpr(*request_cols, per_class_expr).select(
        "request_id", "class_label", "model_id", "probability"
    )


PREDICT_REQUEST_PROBABILITIES_SQL = f"""
WITH {SCORED_REQUESTS_SQL}
SELECT request_id, unnest(class_labels) AS class_label, model_id,
       unnest(odds) / list_sum(odds) AS probability
FROM scored WHERE solver IN (0, 6, 7)"""


def evaluate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy, mean squared error and squared correlation of each model on its requests."""
    moments = evaluation.moments(
        _predict_labelled_requests(spark, sf_dir), ["model_id", "regression"]
    )
    return evaluation.measures(moments, ["model_id"], "regression")


EVALUATE_MODELS_SQL = f"""
WITH {SCORED_REQUESTS_SQL}
SELECT model_id, {QUALITY_SQL} FROM scored WHERE true_label IS NOT NULL GROUP BY model_id"""


def accuracy_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier."""
    predictions = _predict_labelled_requests(spark, sf_dir).where("NOT regression")
    return evaluation.confusion(predictions, ["model_id"]).selectExpr(
        "model_id",
        "label AS true_label",
        "CAST(predicted AS INT)",
        "n_rows",
        "n_class",
        "class_percent",
    )


ACCURACY_BY_CLASS_SQL = f"""
WITH {SCORED_REQUESTS_SQL}
SELECT model_id, true_label, predicted::INT AS predicted, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY model_id, true_label))::BIGINT AS n_class,
       100 * n_rows / n_class AS class_percent
FROM scored WHERE true_label IS NOT NULL AND solver < 11 GROUP BY model_id, true_label, predicted"""


def _score_requests(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    requests = load_table(spark, folder, "score_requests").where(condition)
    scorer = Scorer(inputs.load_stored_models(spark, folder))
    return with_predictions(scorer.score(requests))


def _deduplicate_predictions(scored: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request. Deduplicating after scoring avoids shuffling the features."""
    return scored.selectExpr("request_id", "model_id", *columns).distinct()


def _predict_labelled_requests(spark: SparkSession, folder: str) -> DataFrame:
    scored = _score_requests(spark, folder, "true_label IS NOT NULL").where(
        "solver IS NOT NULL"
    )
    return _deduplicate_predictions(
        scored, f"{IS_REGRESSION} AS regression", "true_label AS label", "predicted"
    )
