"""Versioned storage for model tables, where each save upserts models by key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.prediction import IS_REGRESSION
from halfspace.models import Models
from halfspace.plans.joins import join_lookup
from halfspace.plans.workspace import materialize
from halfspace.sources import filesystem
from halfspace.sources.tables import write_tables

_HEADER_TYPES = {
    "solver": "INT",
    "nr_class": "INT",
    "class_labels": "ARRAY<INT>",
    "nr_feature": "BIGINT",
    "bias": "DOUBLE",
    "cost_c": "DOUBLE",
    "tube_p": "DOUBLE",
    "model_id": "BIGINT",
    "task": "STRING",
}
# Model files lack these columns, so they are forward-filled from the model's earlier versions.
_INHERITED_COLUMNS = ("model_id", "cost_c", "tube_p")
_TASK_TYPE_SQL = (
    f"IF({IS_REGRESSION}, 'regression', IF(nr_class > 2, 'multiclass', 'binary'))"
)
_WEIGHT_TYPES = {"class_pos": "INT", "idx": "BIGINT", "w": "DOUBLE"}


class ModelStore:
    """Store models as ``headers`` and ``weights`` tables, in one ``version=<n>`` folder per save.

    Tables are staged and renamed into place once complete, so readers never see a header without
    its weights and an interrupted save has no effect. Concurrent saves are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "model_name"):
        self._spark = spark
        self.folder = folder
        self._key = key

    def versions(self) -> list[int]:
        names = filesystem.list_children(self._spark, self.folder)
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )

    def save(self, models: Models, **extra_tables: DataFrame) -> Models:
        """Upsert models, write any extra tables alongside them, and return the saved models."""
        headers = self._conform(models.headers, models.key, _HEADER_TYPES)
        tables = {
            "headers": headers.withColumn(
                "task", F.expr(f"coalesce(task, {_TASK_TYPE_SQL})")
            ),
            "weights": self._conform(models.weights, models.key, _WEIGHT_TYPES),
            **extra_tables,
        }
        with filesystem.scratch_folder(self._spark, self.folder) as staging_dir:
            write_tables(tables, f"{staging_dir}/tables")
            version = max(self.versions(), default=0) + 1
            filesystem.move(
                self._spark, f"{staging_dir}/tables", f"{self.folder}/version={version}"
            )
        return self.load(version)

    def load(self, version: int | None = None) -> Models:
        """Load the models saved in ``version``, or by default the latest version of each model."""
        if version is not None:
            return Models(
                self._read("headers", _HEADER_TYPES, [version]).drop("version"),
                self._read("weights", _WEIGHT_TYPES, [version]).drop("version"),
                self._key,
            )
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {self.folder}")
        is_latest = f"version = max(version) OVER (PARTITION BY {self._key})"
        headers = self._read("headers", _HEADER_TYPES, versions).withColumn(
            "new", F.expr(is_latest)
        )
        fill_window = f"IGNORE NULLS OVER (PARTITION BY {self._key} ORDER BY version)"
        headers = headers.withColumns(
            {c: F.expr(f"last({c}) {fill_window}") for c in _INHERITED_COLUMNS}
        )
        headers = materialize(headers.where("new").drop("new"))
        weights = join_lookup(
            self._read("weights", _WEIGHT_TYPES, versions),
            headers.select(self._key, "version"),
            [self._key, "version"],
            spread_by=["idx"],
        )
        return Models(headers.drop("version"), weights.drop("version"), self._key)

    def latest_table(self, table_name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self._spark.read.parquet(
            f"{self.folder}/version={self.versions()[-1]}/{table_name}"
        )

    def history(self, table_name: str) -> DataFrame:
        """Read a table's rows across all versions."""
        paths = (
            f"{self.folder}/version={version}/{table_name}"
            for version in self.versions()
        )
        return self._spark.read.parquet(*paths)

    def _conform(
        self, df: DataFrame, key: str, column_types: Mapping[str, str]
    ) -> DataFrame:
        return df.selectExpr(
            f"CAST({key} AS STRING) AS {self._key}",
            *(
                f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
                if name != self._key
            ),
        )

    def _read(
        self, table_name: str, column_types: Mapping[str, str], versions: list[int]
    ) -> DataFrame:
        schema = {self._key: "STRING", **column_types, "version": "INT"} | {
            self._key: "STRING"
        }
        return (
            self._spark.read.schema(", ".join(map(" ".join, schema.items())))
            .option("basePath", self.folder)
            .parquet(
                *(
                    f"{self.folder}/version={version}/{table_name}"
                    for version in versions
                )
            )
        )
