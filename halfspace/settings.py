"""Size thresholds for choosing between a compact plan and a fully distributed one.

Thresholds are read from the Spark session config, so they can be tuned per cluster with
``--conf``. They do not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.halfspace.broadcastBytes"
TASK_ENTRIES = "spark.halfspace.taskEntries"
BLOCK_ENTRIES = "spark.halfspace.blockEntries"
CHUNK_LINES = "spark.halfspace.chunkLines"
SPREAD_BYTES = "spark.halfspace.spreadBytes"

# For iterative steps with explicit partitioning, where AQE replanning would cost a job per stage.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
# For jobs whose shuffle files are never reused. Spark reads this when a DataFrame is created.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# For jobs with potentially large rows, where one Arrow batch could hold much of a partition.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table or weight set to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def task_entries(spark: SparkSession) -> int:
    """Return the maximum rows per key, or entries per matrix, assigned to a single task."""
    return int(spark.conf.get(TASK_ENTRIES, "2000000"))


def block_entries(spark: SparkSession) -> int:
    """Return the maximum entries per training or scoring batch; a single row may exceed it."""
    return min(int(spark.conf.get(BLOCK_ENTRIES, "250000")), task_entries(spark))


def chunk_lines(spark: SparkSession) -> int:
    """Return the maximum lines per chunk when numbering, unpacking or writing a text file."""
    return int(spark.conf.get(CHUNK_LINES, "16384"))


def spread_bytes(spark: SparkSession) -> int:
    """Return the size below which an input may be repartitioned just to increase parallelism."""
    return int(spark.conf.get(SPREAD_BYTES, str(1 << 30)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_files_conf(spark: SparkSession) -> dict[str, int]:
    """Return config for reading many small files, omitting keys already set on the session.

    By default Spark counts every file as at least 4 MiB, and lists each folder in its own task.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": 128 << 10,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": shuffle_partitions(
            spark
        ),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
