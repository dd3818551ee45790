"""Build, summarize and reshape DataFrames of instances with a sparse ``features`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.functions import vectors
from halfspace.functions.tokens import is_finite
from halfspace.plans.joins import join_lookup
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.plans.ranking import number_rows
from halfspace.plans.workspace import materialize


def select_labelled(
    df: DataFrame, label_expr: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``label``, ``features`` and the ``keep`` columns for training, dropping null labels."""
    instances = df.selectExpr(
        *keep, f"CAST({label_expr} AS DOUBLE) AS label", "features"
    )
    return instances.where("label IS NOT NULL")


def from_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build ``features`` from numeric expressions, dropping rows with null or non-finite values."""
    valid_df = df.where(" AND ".join(map(is_finite, columns)))
    return valid_df.withColumn("features", F.expr(vectors.from_columns(columns)))


def from_arrays(df: DataFrame, column: str) -> DataFrame:
    """Build ``features`` from an array column, dropping rows with null or non-finite elements."""
    valid_df = df.where(f"forall({column}, x -> {is_finite('x')})")
    return valid_df.withColumn("features", F.expr(vectors.from_dense(column)))


def sparsify(df: DataFrame, column: str) -> DataFrame:
    """Build ``features`` from the finite, non-zero elements of an array or index-to-value map."""
    is_map = df.schema[column].dataType.typeName() == "map"
    entries = vectors.from_map(column) if is_map else vectors.from_dense(column)
    return df.withColumn(
        "features", F.expr(f"coalesce({vectors.drop_zeros(entries)}, array())")
    )


def width(instances: DataFrame) -> int:
    """Return the largest feature index across all instances, or 0 if there are no features."""
    [(max_index,)] = instances.selectExpr(
        "coalesce(max(array_max(features.idx)), 0)"
    ).collect()
    return max_index


def compute_dimensions(instances: DataFrame) -> DataFrame:
    """Return a single row of instance, entry and feature counts."""
    entries = instances.selectExpr("posexplode_outer(features.idx) AS (position, idx)")
    per_feature = entries.groupBy("idx").agg(
        F.expr("count(position) AS entries"),
        F.expr("count_if(coalesce(position, 0) = 0) AS row_starts"),
        F.expr("max(position) + 1 AS longest"),
    )
    return per_feature.selectExpr(
        "coalesce(sum(row_starts), 0) AS n_rows",
        "coalesce(sum(IF(idx IS NULL, row_starts, 0)), 0) AS n_empty",
        "coalesce(sum(entries), 0) AS n_entries",
        "coalesce(max(longest), 0) AS max_row_entries",
        "coalesce(max(idx), 0) AS nr_feature",
        "count(idx) AS n_used",
        "coalesce(max(idx), 0) + 1L AS n_slots",
    )


def to_cells(instances: DataFrame, key: str, bias: float = -1.0) -> DataFrame:
    """Explode features into ``(idx, val, is_bias)`` rows; all instances share one bias index."""
    max_index = width(instances)
    cells = instances.selectExpr(
        key, f"inline({vectors.with_bias('features', max_index, bias)})"
    )
    return cells.withColumn("is_bias", F.expr(f"idx > {max_index}"))


def compute_row_norms(instances: DataFrame, key: str) -> DataFrame:
    """Compute each instance's non-zero count and its squared L2, L1 and infinity norms."""
    return with_pushdown_barrier(instances, vals="features.val").selectExpr(
        key,
        "size(filter(vals, v -> v != 0)) AS n_nonzero",
        "aggregate(vals, 0D, (total, v) -> total + v * v) AS sq_norm",
        "aggregate(vals, 0D, (total, v) -> total + abs(v)) AS norm1",
        "greatest(abs(array_min(vals)), abs(array_max(vals)), 0D) AS norm_inf",
    )


def transpose(instances: DataFrame, key: str) -> DataFrame:
    """Index the entries in compressed sparse column (CSC) order.

    ``row_no`` numbers the instances from 1, ``entry_pos`` numbers all entries from 0 by feature and
    then instance, and ``column_start`` is the first position of the entry's feature.
    """
    numbered, _ = number_rows(instances.select(key, "features"), [key], "before")
    cells = numbered.selectExpr(key, "before + 1 AS row_no", "inline(features)")
    entries, _ = number_rows(cells, ["idx", key], "entry_pos")
    column_offsets = materialize(
        entries.groupBy("idx").agg(F.min("entry_pos").alias("column_start"))
    )
    return join_lookup(entries, column_offsets, ["idx"], spread_by=[key])
