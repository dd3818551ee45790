"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfspace import settings
from halfspace.functions.vectors import FEATURES_TYPE
from halfspace.sources import filesystem

SCHEMAS = {
    "example_lines": "file_name STRING, line_no BIGINT, line_text STRING, written_at TIMESTAMP_NTZ",
    "examples": f"""row_id BIGINT, origin STRING, binary_label INT, class_label INT,
                    response DOUBLE, features {FEATURES_TYPE}""",
    "feature_cells": "feature_id BIGINT, row_id BIGINT, val DOUBLE",
    "grid_lines": "case_id BIGINT, file_kind STRING, line_no BIGINT, line_text STRING",
    "matrix_entries": "system_id BIGINT, i BIGINT, j BIGINT, v DOUBLE",
    "matrix_lines": "system_id BIGINT, line_no BIGINT, line_text STRING",
    "model_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "model_weights": "model_id BIGINT, class_pos INT, idx INT, w DOUBLE",
    "models": """model_id BIGINT, model_name STRING, task STRING, solver INT, nr_class INT,
                 class_labels ARRAY<INT>, nr_feature INT, bias DOUBLE, cost_c DOUBLE,
                 tube_p DOUBLE""",
    "score_requests": f"""request_id BIGINT, model_id BIGINT, sent_at TIMESTAMP_NTZ,
                          true_label DOUBLE, features {FEATURES_TYPE}""",
    "system_vectors": "system_id BIGINT, i BIGINT, b DOUBLE, x DOUBLE",
    "train_requests": "run_id BIGINT, option_text STRING",
}

_SINGLE_SPLIT_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Scan parallelism is limited by the number of row groups. Set ``spread`` to repartition a small
    table across all cores before expensive per-row work; large tables are never repartitioned.
    """
    path = table_path(folder, name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(path)
    if spread and _underutilizes_cores(df, filesystem.total_bytes(spark, path)):
        # Hash partition by row index, since round-robin partitioning would sort the rows first.
        repartitioned = df.repartition(
            spark.sparkContext.defaultParallelism, "_metadata.row_index"
        )
        return repartitioned.select(*df.columns)
    return df


def _underutilizes_cores(scan: DataFrame, n_bytes: int) -> bool:
    if n_bytes >= settings.spread_bytes(scan.sparkSession):
        return False
    if n_bytes <= _SINGLE_SPLIT_BYTES:
        return True
    n_nonempty_partitions = scan.select(F.spark_partition_id()).distinct().count()
    return 2 * n_nonempty_partitions < scan.sparkSession.sparkContext.defaultParallelism


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(arrow_table(rows, to_arrow_schema(schema)), schema)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables to ``<folder>/<name>`` as concurrent jobs."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table), df, f"{folder}/{name}"
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


class Route(NamedTuple):
    """The name, filter condition and columns of an output table."""

    name: str
    condition: str
    columns: Sequence[str]


def write_routed(
    rows: DataFrame,
    routes: Sequence[Route],
    folder: str,
    *,
    keep_existing: bool = False,
) -> list[DataFrame]:
    """Write each row to the table of its first matching route, evaluating ``rows`` only once.

    Each table is committed to ``<folder>/<route name>`` with a single rename. With
    ``keep_existing``, tables from a previous attempt are left unchanged, so retries are idempotent.
    """
    spark = rows.sparkSession
    when_clauses = " ".join(
        f"WHEN {route.condition} THEN {i}" for i, route in enumerate(routes)
    )
    columns = []
    for name in dict.fromkeys(name for route in routes for name in route.columns):
        route_ids = ", ".join(
            str(i) for i, route in enumerate(routes) if name in route.columns
        )
        columns.append(f"IF(route IN ({route_ids}), {name}, NULL) AS {name}")
    routed = rows.withColumn("route", F.expr(f"CASE {when_clauses} END")).where(
        "route IS NOT NULL"
    )
    tables = []
    with filesystem.scratch_folder(spark, folder) as scratch:
        routed.selectExpr("route", *columns).write.partitionBy("route").parquet(
            f"{scratch}/rows"
        )
        for i, route in enumerate(routes):
            staging_path, target_path = (
                f"{scratch}/rows/route={i}",
                f"{folder}/{route.name}",
            )
            empty_df = rows.select(*route.columns).limit(0)
            if not (keep_existing and filesystem.exists(spark, target_path)):
                if not filesystem.exists(spark, staging_path):
                    empty_df.write.parquet(staging_path)
                filesystem.move(spark, staging_path, target_path)
            tables.append(spark.read.schema(empty_df.schema).parquet(target_path))
    return tables
