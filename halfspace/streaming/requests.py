"""Streaming jobs for requests ``(request_id, model_id, sent_at, true_label, features)``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.prediction import IS_REGRESSION
from halfspace.models import Models
from halfspace.operators.evaluation import (
    MOMENTS_SCHEMA,
    measures,
    merge_moments,
    moments,
)
from halfspace.operators.scoring import Scorer, with_predictions
from halfspace.sources import filesystem
from halfspace.sources.tables import Route, create_local_table
from halfspace.streaming.base import StreamJob
from halfspace.streaming.totals import RunningTotals

_PREDICTIONS_SCHEMA = (
    "request_id BIGINT, model_id BIGINT, sent_at TIMESTAMP_NTZ, predicted DOUBLE"
)
_METRIC_KEYS = ["model_id", "regression", "sent_day"]
_CONCURRENT_RENAMES = 8


class RequestServing(StreamJob):
    """Appends each request to ``predictions`` or, if its model is unknown, to ``quarantine``."""

    keys = ("request_id",)

    def __init__(self, spark: SparkSession, folder: str, models: Models):
        super().__init__(spark, folder)
        self._scorer = Scorer(models)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        routes = [
            Route(
                "predictions",
                "z IS NOT NULL",
                [*self.keys, "model_id", "sent_at", "predicted"],
            ),
            Route("quarantine", "z IS NULL", batch.columns),
        ]
        self.append(with_predictions(self._scorer.score(batch)), routes, batch_id)

    def result(self) -> DataFrame:
        path = f"{self.folder}/predictions"
        if not filesystem.exists(self.spark, path):
            return create_local_table(self.spark, [], _PREDICTIONS_SCHEMA)
        return self.spark.read.schema(_PREDICTIONS_SCHEMA).parquet(path).drop("batch")


class DailyMetrics(StreamJob):
    """Maintains ``daily_metrics``, with one row of evaluation metrics per model and request date.

    The underlying aggregates are stored in ``daily_moments``. A batch overwrites the file in each
    affected date partition with a single rename, and overwrites it again if the batch is retried.
    """

    keys = ("request_id",)

    def __init__(self, spark: SparkSession, folder: str, models: Models):
        super().__init__(spark, folder)
        self._scorer = Scorer(models)
        schema = f"model_id BIGINT, regression BOOLEAN, sent_day DATE, {MOMENTS_SCHEMA}"
        self._metrics = RunningTotals(
            spark, f"{folder}/daily_moments", schema, _METRIC_KEYS, merge_moments
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._scorer.score(batch.where("true_label IS NOT NULL"))
        predictions = with_predictions(scored.where("solver IS NOT NULL")).selectExpr(
            "model_id",
            f"{IS_REGRESSION} AS regression",
            "CAST(sent_at AS DATE) AS sent_day",
            "true_label AS label",
            "predicted",
        )
        upserted = self._metrics.upsert(moments(predictions, _METRIC_KEYS), batch_id)
        changed_days = upserted.selectExpr("sent_day AS changed_day").distinct()
        self._publish(
            self.result().join(
                changed_days, F.expr("sent_day <=> changed_day"), "left_semi"
            )
        )

    def _publish(self, metrics: DataFrame) -> None:
        table_path = f"{self.folder}/daily_metrics"
        with filesystem.scratch_folder(self.spark, self.folder) as scratch:
            writer = metrics.repartition("sent_day").write.option(
                "maxRecordsPerFile", 0
            )
            writer.parquet(f"{scratch}/days", partitionBy="sent_day")

            def overwrite_partition(partition: str) -> None:
                [name] = filesystem.list_children(
                    self.spark, f"{scratch}/days/{partition}"
                )
                staging_path = filesystem.detach_checksum(
                    self.spark, f"{scratch}/days/{partition}/{name}"
                )
                filesystem.move(
                    self.spark,
                    staging_path,
                    f"{table_path}/{partition}/day.parquet",
                    replace_file=True,
                )

            with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
                list(
                    pool.map(
                        overwrite_partition,
                        filesystem.list_children(self.spark, f"{scratch}/days"),
                    )
                )

    def result(self) -> DataFrame:
        return measures(self._metrics.read(), ["model_id", "sent_day"], "regression")
