"""Backfill by replaying a stored table through a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.plans.workspace import new_scratch_path
from halfspace.sources import filesystem
from halfspace.sources.tables import load_table, table_path
from halfspace.streaming.base import StreamJob, read_parquet_stream

_MAX_FILES_PER_BATCH = 1000
_BYTES_PER_STATE_PARTITION = 4 << 30


def backfill(folder: str, table_name: str, job: StreamJob) -> DataFrame:
    """Run ``job`` over a stored table, streaming it in place if it is a folder of files."""
    df = load_table(job.spark, folder, table_name)
    path = table_path(folder, table_name)
    if not filesystem.is_folder(job.spark, path):
        return replay(df, job)
    job.start(read_parquet_stream(job.spark, path, df.schema)).awaitTermination()
    return job.result()


def replay(df: DataFrame, job: StreamJob, n_chunks: int = 3) -> DataFrame:
    """Split ``df`` into random chunks, stream them through ``job`` and return its result.

    The job stops before the last chunk and restarts from its checkpoint to process it, as a
    scheduled job would.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    chunk_id = F.floor(F.rand(0) * n_chunks)
    df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        f"{folder}/held"
    )
    chunks = filesystem.list_children(spark, f"{folder}/held")
    if not chunks:
        return job.result()
    n_files = len(filesystem.list_children(spark, f"{folder}/held/{chunks[0]}"))
    state_partitions = max(
        min(4 * n_files, spark.sparkContext.defaultParallelism),
        filesystem.total_bytes(spark, folder) // _BYTES_PER_STATE_PARTITION,
    )
    for run_chunks in filter(None, (chunks[:-1], chunks[-1:])):
        for chunk in run_chunks:
            filesystem.move(spark, f"{folder}/held/{chunk}", f"{folder}/inbox/{chunk}")
        files_per_batch = min(n_files, _MAX_FILES_PER_BATCH)
        stream = read_parquet_stream(
            spark, f"{folder}/inbox", df.schema, files_per_batch
        )
        job.start(stream, state_partitions=state_partitions).awaitTermination()
    return job.result()
