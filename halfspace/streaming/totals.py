"""Aggregate tables that streaming jobs update incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.sources import filesystem
from halfspace.sources.tables import create_local_table

MergeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class RunningTotals:
    """An aggregate table with one current row per key, upserted on each batch.

    Each batch writes updated totals for the keys it changed, and reads return the latest row per
    key. A full snapshot is written every ``snapshot_every`` batches to limit read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: MergeFn,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = keys
        self._merge = merge_fn
        self._snapshot_every = snapshot_every

    def upsert(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Merge one increment per key and return the rows written. Idempotent per ``batch_id``."""
        previous_totals = self._newest([n for n in self._batches() if n < batch_id])
        combined = increments.withColumn("_new", F.lit(True)).unionByName(
            previous_totals.withColumn("_new", F.lit(False))
        )
        if batch_id % self._snapshot_every:
            key_changed = f"max(_new) OVER (PARTITION BY {', '.join(self._keys)})"
            combined = combined.withColumn("_new", F.expr(key_changed)).where("_new")
        target_path = f"{self._folder}/batch={batch_id}"
        with filesystem.scratch_folder(self._spark, self._folder) as scratch:
            self._merge(combined.drop("_new"), self._keys).write.parquet(
                f"{scratch}/totals"
            )
            if not filesystem.exists(self._spark, target_path):
                filesystem.move(self._spark, f"{scratch}/totals", target_path)
        return self._spark.read.schema(self._schema).parquet(target_path)

    def read(self) -> DataFrame:
        return self._newest(self._batches())

    def _batches(self) -> list[int]:
        return [
            int(name.split("=")[1])
            for name in filesystem.list_children(self._spark, self._folder)
        ]

    def _newest(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_local_table(self._spark, [], self._schema)
        snapshot_id = max(
            (n for n in batch_ids if n % self._snapshot_every == 0), default=0
        )
        versions = (
            self._spark.read.schema(f"{self._schema}, batch BIGINT")
            .option("basePath", self._folder)
            .parquet(
                *(f"{self._folder}/batch={n}" for n in batch_ids if n >= snapshot_id)
            )
        )
        is_latest = f"batch = max(batch) OVER (PARTITION BY {', '.join(self._keys)})"
        return (
            versions.withColumn("_last", F.expr(is_latest))
            .where("_last")
            .drop("_last", "batch")
        )
