"""Streaming jobs for sparse text lines ``(file_name, line_no, line_text, written_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.models import Models
from halfspace.operators.evaluation import (
    MOMENTS_SCHEMA,
    measures,
    merge_moments,
    moments,
)
from halfspace.operators.scoring import Scorer, with_predictions
from halfspace.sources.sparse_text import (
    aggregate_sizes,
    build_line_routes,
    compute_line_sizes,
    parse_lines,
)
from halfspace.sources.text_files import LINE_KEY
from halfspace.streaming.base import StreamJob
from halfspace.streaming.totals import RunningTotals


class LineIngest(StreamJob):
    """Appends parsed lines to ``instances`` or ``quarantine`` and updates ``daily_sizes``."""

    keys = LINE_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "written_day DATE, n_instances BIGINT, n_bad BIGINT, n_entries BIGINT, max_idx INT"
        self._sizes = RunningTotals(
            spark, f"{folder}/daily_sizes", schema, ["written_day"], aggregate_sizes
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid, rejected = self.append(
            parse_lines(batch), build_line_routes(batch.columns), batch_id
        )
        parsed = valid.unionByName(rejected, allowMissingColumns=True)
        sizes = compute_line_sizes(parsed, "CAST(written_at AS DATE) AS written_day")
        self._sizes.upsert(aggregate_sizes(sizes, ["written_day"]), batch_id)

    def result(self) -> DataFrame:
        return self._sizes.read()


class TextAccuracy(StreamJob):
    """Appends lines to ``predictions`` or ``quarantine`` and updates ``file_quality``."""

    keys = LINE_KEY

    def __init__(self, spark: SparkSession, folder: str, model: Models):
        super().__init__(spark, folder)
        self._scorer = Scorer(model)
        schema = f"file_name STRING, {MOMENTS_SCHEMA}"
        self._quality = RunningTotals(
            spark, f"{folder}/file_quality", schema, ["file_name"], merge_moments
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        instances_route, quarantine_route = build_line_routes(batch.columns)
        predictions_route = instances_route._replace(
            name="predictions", columns=[*LINE_KEY, "label", "predicted"]
        )
        scored = with_predictions(self._scorer.score_all(parse_lines(batch)))
        predictions, _ = self.append(
            scored, [predictions_route, quarantine_route], batch_id
        )
        self._quality.upsert(moments(predictions, ["file_name"]), batch_id)

    def result(self) -> DataFrame:
        return measures(self._quality.read(), ["file_name"])
