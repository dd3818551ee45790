"""Base class for streaming jobs, with deduplication by key and idempotent writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from halfspace import settings
from halfspace.sources.tables import Route, write_routed

# Duplicates can arrive arbitrarily late, so state cannot be expired with a watermark. RocksDB keeps
# the keys on executor disks instead of the heap, and only changes are checkpointed.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they are moved into ``path`` or any of its subfolders."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamJob:
    """A streaming job that processes each key exactly once, even with duplicate or late records.

    All tables and the checkpoint are stored under ``folder``. Each micro-batch commits a
    ``batch=<n>`` partition to each table with a single rename and never modifies an existing one,
    so restarting a job on the same folder neither loses nor duplicates rows.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs for a deduplicated micro-batch, evaluating ``batch`` exactly once."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""
        raise NotImplementedError

    def start(
        self,
        stream: DataFrame,
        *,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Run a batch every ``trigger_interval``, or by default process available data and stop."""
        deduplicated = _deduplicate_before_shuffle(stream, self.keys).dropDuplicates(
            list(self.keys)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = deduplicated.writeStream.foreachBatch(self.process).trigger(**trigger)
        n_partitions = state_partitions or settings.shuffle_partitions(self.spark)
        conf = {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": n_partitions}
        with settings.override_conf(self.spark, conf):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def append(
        self, rows: DataFrame, routes: Sequence[Route], batch_id: int
    ) -> list[DataFrame]:
        """Append this batch's rows to each route's table and return the stored partitions."""
        batch_routes = [
            route._replace(name=f"{route.name}/batch={batch_id}") for route in routes
        ]
        return write_routed(rows, batch_routes, self.folder, keep_existing=True)


def _deduplicate_before_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch map-side, which Spark's stateful deduplication does not do."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
