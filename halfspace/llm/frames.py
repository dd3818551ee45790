"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.plans.workspace import materialize

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 3_900_000,
}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Run one phase of a job and materialize ``rows`` to shared storage.

    The phase's shuffle files are never reused, so Spark cleans them up immediately. Arrow batches
    are kept small because the JVM and Python each hold several off-heap copies of a batch.
    """
    with settings.override_conf(rows.sparkSession, _PHASE_SETTINGS):
        # The shuffle cleanup setting is read at DataFrame creation, so create a new one here.
        return materialize(rows.select("*"))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
