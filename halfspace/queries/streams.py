"""Queries that backfill each streaming job from a stored table and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.plans.workspace import new_scratch_path
from halfspace.queries.inputs import load_current_model_lines, load_stored_models
from halfspace.queries.scoring import QUALITY_SQL, SCORED_LINES_SQL, SCORED_REQUESTS_SQL
from halfspace.queries.text_data import PARSED_LINES_SQL
from halfspace.sources.model_text import parse_single_file
from halfspace.streaming.lines import LineIngest, TextAccuracy
from halfspace.streaming.replay import backfill
from halfspace.streaming.requests import DailyMetrics, RequestServing


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append incoming text lines to a training table and update its daily size statistics."""
    job = LineIngest(spark, new_scratch_path(spark, "line-ingest"))
    return backfill(sf_dir, "example_lines", job)


STREAM_INGEST_LINES_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT written_at::DATE AS written_day, count(*) - count(fault) AS n_instances,
       count(fault) AS n_bad,
       coalesce(sum(len(indices)) FILTER (fault IS NULL), 0)::BIGINT AS n_entries,
       coalesce(max(list_max(indices)) FILTER (fault IS NULL), 0) AS max_idx
FROM parsed GROUP BY written_day"""


def stream_text_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming text lines with the current model and track accuracy per file."""
    model = parse_single_file(load_current_model_lines(spark, sf_dir))
    job = TextAccuracy(spark, new_scratch_path(spark, "text-accuracy"), model)
    return backfill(sf_dir, "example_lines", job).drop("mse", "scc")


STREAM_TEXT_ACCURACY_SQL = f"""
WITH {SCORED_LINES_SQL}
SELECT file_name, count(*) AS n_rows, count(*) FILTER (predicted = line_label) AS n_correct,
       100 * n_correct / n_rows AS accuracy
FROM scored GROUP BY file_name"""


def stream_predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming requests with the stored models, emitting one prediction per request."""
    job = RequestServing(
        spark, new_scratch_path(spark, "serving"), load_stored_models(spark, sf_dir)
    )
    return backfill(sf_dir, "score_requests", job)


STREAM_PREDICT_REQUESTS_SQL = f"""
WITH {SCORED_REQUESTS_SQL} SELECT request_id, model_id, sent_at, predicted FROM scored"""


def stream_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each served model's daily evaluation metrics as labelled requests arrive."""
    job = DailyMetrics(
        spark,
        new_scratch_path(spark, "daily-metrics"),
        load_stored_models(spark, sf_dir),
    )
    return backfill(sf_dir, "score_requests", job)


STREAM_DAILY_METRICS_SQL = f"""
WITH {SCORED_REQUESTS_SQL}
SELECT model_id, sent_at::DATE AS sent_day, {QUALITY_SQL}
FROM scored WHERE true_label IS NOT NULL GROUP BY model_id, sent_day"""
