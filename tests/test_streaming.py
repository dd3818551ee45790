"""Tests that streaming jobs recover from failures between writes and drop late duplicates."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from halfspace.queries.inputs import load_current_model_lines, load_stored_models
from halfspace.queries.streams import (
    STREAM_DAILY_METRICS_SQL,
    STREAM_INGEST_LINES_SQL,
    STREAM_PREDICT_REQUESTS_SQL,
    STREAM_TEXT_ACCURACY_SQL,
)
from halfspace.sources.tables import load_table, create_local_table
from halfspace.streaming.base import read_parquet_stream
from halfspace.streaming.lines import LineIngest
from halfspace.streaming.replay import backfill
from halfspace.streaming.requests import DailyMetrics, RequestServing
from halfspace.streaming.totals import RunningTotals
from tests.comparison import assert_same_rows, run_sql


class JobFailingAfterAppend(LineIngest):
    def append(self, df, routes, batch_id):
        stored = super().append(df, routes, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the totals")
        return stored


class JobFailingBeforeCommit(LineIngest):
    def process(self, batch_df, batch_id):
        super().process(batch_df, batch_id)
        raise RuntimeError("stopped before the commit")


def test_ingestion_is_exactly_once_across_restarts(spark, odd_tables, tmp_path):
    lines_df = load_table(spark, odd_tables, "example_lines")
    input_dir = tmp_path / "in"
    job_dir = tmp_path / "job"

    def run_job(job_cls: type[LineIngest]) -> LineIngest:
        job = job_cls(spark, str(job_dir))
        stream_df = read_parquet_stream(
            spark, str(input_dir), lines_df.schema, files_per_batch=1
        )
        job.start(stream_df, state_partitions=2).awaitTermination()
        return job

    lines_df.where("line_no > 20").write.parquet(str(input_dir / "newest"))
    lines_df.where("line_no > 10").write.parquet(str(input_dir / "older"))
    for job_cls in (JobFailingAfterAppend, JobFailingBeforeCommit):
        with pytest.raises(StreamingQueryException, match="stopped before"):
            run_job(job_cls)
    lines_df.write.parquet(str(input_dir / "everything"))

    assert_same_rows(
        run_job(LineIngest).result(), run_sql(STREAM_INGEST_LINES_SQL, odd_tables)
    )
    valid_df, quarantined_df = (
        spark.read.parquet(str(job_dir / name)) for name in ("instances", "quarantine")
    )
    keys = ["file_name", "line_no"]
    assert any((job_dir / "checkpoint" / "state").rglob("*.changelog"))
    assert_same_rows(
        valid_df.select(keys).union(quarantined_df.select(keys)),
        lines_df.select(keys).distinct(),
    )


def restart_after_crash(job, df, input_dir: str):
    """Crash the job between its writes and commit, rerun it with duplicate input, and return it."""

    def process_and_fail(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    def append_input_and_run():
        df.write.parquet(input_dir, mode="append")
        stream_df = read_parquet_stream(job.spark, input_dir, df.schema)
        job.start(stream_df, state_partitions=2).awaitTermination()

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        append_input_and_run()
    del job.process
    append_input_and_run()
    return job


def test_each_request_is_served_or_quarantined_once_after_crash(
    spark, odd_tables, tmp_path
):
    requests_df = load_table(spark, odd_tables, "score_requests")
    job = RequestServing(
        spark, f"{tmp_path}/job", load_stored_models(spark, odd_tables)
    )
    served_df = restart_after_crash(job, requests_df, f"{tmp_path}/in").result()
    assert_same_rows(served_df, run_sql(STREAM_PREDICT_REQUESTS_SQL, odd_tables))
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/quarantine").select(
        "request_id"
    )
    assert_same_rows(
        quarantined_df,
        requests_df.select("request_id").subtract(served_df.select("request_id")),
    )


class JobFailingBeforePublish(DailyMetrics):
    def _publish(self, metrics_df):
        raise RuntimeError("stopped before the metrics")


def test_daily_metrics_have_one_current_row_per_key_after_crash(
    spark, odd_tables, tmp_path
):
    requests_df = load_table(spark, odd_tables, "score_requests")
    job_args = spark, str(tmp_path / "job"), load_stored_models(spark, odd_tables)
    input_dir = str(tmp_path / "score_requests.parquet")
    requests_df.where("request_id % 2 = 0").write.parquet(input_dir)
    backfill(str(tmp_path), "score_requests", DailyMetrics(*job_args))
    requests_df.write.parquet(input_dir, mode="append")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        backfill(str(tmp_path), "score_requests", JobFailingBeforePublish(*job_args))
    backfill(str(tmp_path), "score_requests", DailyMetrics(*job_args))

    expected = run_sql(STREAM_DAILY_METRICS_SQL, odd_tables)
    metrics_df = spark.read.parquet(str(tmp_path / "job" / "daily_metrics"))
    assert_same_rows(metrics_df.select(expected.column_names), expected)


def test_totals_write_only_changed_keys_between_snapshots(spark, tmp_path):
    def sum_counts(df, keys):
        return df.groupBy(*keys).agg(F.sum("n").alias("n"))

    schema = "key STRING, n BIGINT"
    totals = RunningTotals(
        spark, str(tmp_path), schema, ["key"], sum_counts, snapshot_every=2
    )
    for batch_id, keys in [(0, "ab"), (1, "b"), (1, "b"), (2, "c"), (3, "a")]:
        totals.upsert(
            create_local_table(spark, [(key, 1) for key in keys], schema), batch_id
        )
    assert dict(totals.read().collect()) == {"a": 2, "b": 2, "c": 1}
    batch_counts_df = spark.read.parquet(str(tmp_path)).groupBy("batch").count()
    assert dict(batch_counts_df.collect()) == {0: 2, 1: 1, 2: 3, 3: 1}
