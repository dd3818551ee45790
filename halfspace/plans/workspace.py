"""Checkpoints and intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from halfspace.sources.filesystem import scratch_folder

logger = logging.getLogger(__name__)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="halfspace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, and log it so the output can be located."""
    path = f"{get_checkpoint_root(spark)}/halfspace/{prefix}-{uuid.uuid4().hex}"
    logger.info("%s: %s", prefix, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


class LoopState:
    """Stores the state DataFrame of an iterative algorithm.

    Each version is written to shared storage, which keeps query plans short and limits recomputation
    after executor loss to one iteration. A version is deleted as soon as the next one is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = f"{get_checkpoint_root(spark)}/halfspace"
        self._current = ExitStack()

    def __enter__(self) -> LoopState:
        return self

    def __exit__(self, *_: object) -> None:
        self._current.close()

    def advance(self, df: DataFrame) -> DataFrame:
        with ExitStack() as stack:
            path = f"{stack.enter_context(scratch_folder(self._spark, self._parent))}/state"
            df.write.parquet(path)
            self._current.close()
            self._current = stack.pop_all()
        return self._spark.read.schema(df.schema).parquet(path)


class CachedLoopState(LoopState):
    """Writes every ``write_every``-th version to storage and caches the others on the executors.

    A cached version keeps its partitioning, and is recomputed from the last written one if an
    executor is lost. Run an action on each version before advancing again, with
    ``settings.AQE_DISABLED_CONF`` applied.
    """

    def __init__(self, spark: SparkSession, write_every: int):
        super().__init__(spark)
        self._write_every = write_every
        self._cached: list[DataFrame] = []

    def __exit__(self, *_: object) -> None:
        self._release()
        super().__exit__()

    def advance(self, df: DataFrame) -> DataFrame:
        if len(self._cached) + 1 == self._write_every:
            written_df = super().advance(df)
            self._release()
            return written_df
        if len(self._cached) > 1:
            self._cached[-2].unpersist()
        self._cached.append(df.persist())
        return df

    def _release(self) -> None:
        for cached_df in reversed(self._cached[-2:]):
            cached_df.unpersist()
        self._cached.clear()
