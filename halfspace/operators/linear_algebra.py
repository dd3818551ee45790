"""Products and norms of matrices and vectors stored as DataFrames.

Matrices use coordinate (COO) format, ``(system_id, i, j, v)``, where duplicate entries are summed.
Vectors are ``(system_id, i, ...)`` rows. Null and missing values are treated as 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.operators.cells import nonzero_cells
from halfspace.plans.joins import join_lookup
from halfspace.plans.workspace import materialize

POSITION = ["system_id", "i"]

_SORTED_CELLS = "sort_array(collect_list(struct(feature_id, val))) AS cells"


def sum_entries(entries: DataFrame) -> DataFrame:
    """Sum duplicate entries, returning one row per matrix position."""
    return entries.groupBy(*POSITION, "j").agg(F.expr("coalesce(sum(v), 0D) AS v"))


def to_entries(rows: DataFrame) -> DataFrame:
    """Convert dense matrix rows ``(system_id, i, numbers)`` to COO entries."""
    cells = rows.selectExpr(*POSITION, "posexplode(numbers) AS (before, v)")
    return cells.selectExpr(*POSITION, "before + 1L AS j", "v")


def to_rows(entries: DataFrame) -> DataFrame:
    """Convert COO entries to rows ``(system_id, i, numbers)``; requires one entry per position."""
    row_values = F.expr("sort_array(collect_list(struct(j, v))).v AS numbers")
    return entries.groupBy(*POSITION).agg(row_values)


def multiply(entries: DataFrame, vectors: DataFrame, column: str) -> DataFrame:
    """Compute the matrix-vector ``product`` and ``diagonal`` at each row or column index used."""
    factors = vectors.selectExpr("system_id", "i AS j", f"{column} AS factor")
    terms = join_lookup(
        sum_entries(entries),
        factors,
        ["system_id", "j"],
        "left",
        spread_by=["i"],
        source=entries,
    )
    stack_expr = "stack(2, i, v * coalesce(factor, 0D), IF(i = j, v, 0D), j, 0D, 0D)"
    return (
        terms.selectExpr("system_id", f"{stack_expr} AS (i, product, diagonal)")
        .groupBy(*POSITION)
        .agg(F.sum("product").alias("product"), F.sum("diagonal").alias("diagonal"))
    )


def compute_residuals(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``b - A x`` from columns ``b`` and ``x``, unscaled and divided by the diagonal."""
    joined = multiply(entries, vectors, "x").join(
        vectors.select(*POSITION, "b"), POSITION, "left"
    )
    residual = "coalesce(b, 0D) - product"
    return joined.selectExpr(
        *POSITION,
        "product",
        f"{residual} AS residual",
        "diagonal",
        f"try_divide({residual}, diagonal) AS scaled_residual",
    )


def add_scaled(
    first: DataFrame, second: DataFrame, column: str, factor: float
) -> DataFrame:
    """Compute ``first + factor * second`` for two DataFrames of vectors."""
    scaled = second.select(*POSITION, F.col(column) * factor)
    combined = first.select(*POSITION, column).union(scaled)
    return combined.groupBy(*POSITION).agg(
        F.expr(f"coalesce(sum({column}), 0D) AS {column}")
    )


def compare_vectors(vectors: DataFrame, first: str, second: str) -> DataFrame:
    """Compute two columns' dot product and distances, and the norms of ``first``, per system."""
    pairs = vectors.selectExpr(
        "system_id", f"coalesce({first}, 0D) AS u", f"coalesce({second}, 0D) AS v"
    )
    return pairs.groupBy("system_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(u * v) AS dot"),
        F.expr("sum(abs(u)) AS norm1"),
        F.expr("sqrt(sum(u * u)) AS norm2"),
        F.expr("max(abs(u)) AS norm_inf"),
        F.expr("sum(abs(u - v)) AS distance_l1"),
        F.expr("sqrt(sum((u - v) * (u - v))) AS distance_l2"),
        F.expr("max(abs(u - v)) AS max_abs_difference"),
    )


def sparse_gram(raw_cells: DataFrame, tile: int = 256) -> DataFrame:
    """Compute the upper triangle of the Gram matrix X'X for a feature set stored by column.

    Every pairwise product within an instance contributes to the result, so none can be skipped.
    Products are aggregated map-side, and long instances are split into tiles of about ``tile``
    cells to distribute their products across tasks. Instances with at most ``tile`` input rows
    are not split, so a single shuffle both sums and collects their cells.
    """
    n_partitions = settings.shuffle_partitions(raw_cells.sparkSession)
    long_row_ids = materialize(
        raw_cells.groupBy("row_id").count().where(f"count > {tile}").drop("count")
    )
    short_row_cells, long_row_cells = (
        join_lookup(raw_cells, long_row_ids, ["row_id"], how, spread_by=["feature_id"])
        for how in ("left_anti", "left_semi")
    )
    cells = nonzero_cells(short_row_cells.repartition(n_partitions, "row_id"))
    short_rows = materialize(
        cells.groupBy("row_id").agg(F.expr(_SORTED_CELLS)).select("cells")
    )
    tiles = _split_into_tiles(long_row_cells, tile)
    within_tile_pairs = (
        short_rows.union(tiles.select("cells"))
        .selectExpr("cells", "posexplode(cells) AS (k, a)")
        .selectExpr("a", "explode(slice(cells, k + 1, size(cells))) AS b")
    )
    left_tiles = tiles.where("piece < n_pieces - 1").selectExpr(
        "row_id",
        "piece AS low",
        "explode(sequence(piece + 1, n_pieces - 1)) AS high",
        "cells",
    )
    right_tiles = tiles.where("piece > 0").selectExpr(
        "row_id",
        "explode(sequence(0L, piece - 1)) AS low",
        "piece AS high",
        "cells AS others",
    )
    join_keys = ["row_id", "low", "high"]
    cross_tile_pairs = (
        left_tiles.repartition(n_partitions, *join_keys)
        .join(right_tiles.hint("merge"), join_keys)
        .selectExpr("explode(cells) AS a", "others")
        .selectExpr("a", "explode(others) AS b")
    )
    return (
        within_tile_pairs.union(cross_tile_pairs)
        .groupBy(
            F.expr("least(a.feature_id, b.feature_id) AS feature_a"),
            F.expr("greatest(a.feature_id, b.feature_id) AS feature_b"),
        )
        .agg(F.count("*").alias("n_shared"), F.expr("sum(a.val * b.val) AS v"))
    )


def _split_into_tiles(raw_cells: DataFrame, tile: int) -> DataFrame:
    """Return ``(row_id, n_pieces, piece, cells)`` tiles of about ``tile`` non-zero cells each."""
    cells = materialize(nonzero_cells(raw_cells))
    tile_counts = cells.groupBy("row_id").agg(
        F.expr(f"ceil(count(*) / {tile}) AS n_pieces")
    )
    long_rows = materialize(tile_counts.where("n_pieces > 1"))
    return materialize(
        join_lookup(cells, long_rows, ["row_id"], "left", spread_by=["feature_id"])
        .fillna({"n_pieces": 1})
        .groupBy(
            "row_id",
            "n_pieces",
            F.expr("pmod(xxhash64(feature_id), n_pieces) AS piece"),
        )
        .agg(F.expr(_SORTED_CELLS))
    )


def dense_gram(
    rows: DataFrame, tile: int = 1024, *, as_rows: bool = False
) -> DataFrame:
    """Compute all entries of the Gram matrix M'M from dense rows ``(system_id, i, numbers)``.

    Each task multiplies two blocks of at most ``tile`` columns and ``4 * tile`` rows. Only the
    upper triangle is computed, so the result is exactly symmetric.

    With ``as_rows``, the result is returned as dense rows. Single-block matrices are then computed
    in one task, and only the partial products of larger matrices are shuffled for aggregation.
    """
    if not as_rows:
        return _multi_block_gram(rows, tile)
    rows = materialize(rows)
    exceeds_block_size = f"size(numbers) > {tile} OR i > {4 * tile}"
    large_ids = materialize(
        rows.where(exceeds_block_size).select("system_id").distinct()
    )
    small_matrices, large_matrices = (
        join_lookup(rows, large_ids, ["system_id"], how, spread_by=["i"])
        for how in ("left_anti", "left_semi")
    )
    return _single_block_gram(small_matrices).union(
        to_rows(_multi_block_gram(large_matrices, tile))
    )


def _single_block_gram(rows: DataFrame) -> DataFrame:
    """Compute the rows of M'M, summing in row order, for matrices that fit in one task."""

    def compute_block_gram(block: pa.Table) -> pa.Table:
        matrix = _as_matrix(block["numbers"])
        # Copy so that NumPy uses the same routine as for two blocks; otherwise rounding differs.
        upper = np.triu(matrix.T @ matrix.copy())
        product = upper + np.triu(upper, 1).T
        n = len(upper)
        columns = [
            pa.repeat(block["system_id"][0], n),
            np.arange(1, n + 1),
            list(product),
        ]
        return pa.table(columns, [*POSITION, "numbers"])

    return (
        rows.select(*POSITION, "numbers")
        .where("size(numbers) > 0")
        .repartition(settings.shuffle_partitions(rows.sparkSession), "system_id")
        .sortWithinPartitions(*POSITION)
        .groupBy("system_id")
        .applyInArrow(
            compute_block_gram, "system_id BIGINT, i BIGINT, numbers ARRAY<DOUBLE>"
        )
    )


def _multi_block_gram(rows: DataFrame, tile: int) -> DataFrame:
    """Compute the entries of M'M by block multiplication, for matrices of any size."""

    def multiply_blocks(key: tuple, blocks: pa.Table) -> pa.Table:
        system_id, _, low, high = (scalar.as_py() for scalar in key)
        left = _as_matrix(blocks["left"])
        right = _as_matrix(blocks["right"])
        product = left.T @ right
        i, j = np.triu_indices(left.shape[1], (low - high) * tile, right.shape[1])
        columns = [
            np.full(len(i), system_id),
            i + low * tile + 1,
            j + high * tile + 1,
            product[i, j],
        ]
        return pa.table(columns, ["system_id", "i", "j", "v"])

    last_block = f"(size(numbers) - 1) DIV {tile}"
    partition_keys = ["system_id", "band", "low", "high"]
    upper = (
        rows.selectExpr("*", f"explode(sequence(0L, {last_block})) AS low")
        .selectExpr("*", f"explode(sequence(low, {last_block})) AS high")
        .selectExpr(
            "system_id",
            f"(i - 1) DIV {4 * tile} AS band",
            "low",
            "high",
            f"slice(numbers, CAST(low * {tile} + 1 AS INT), {tile}) AS left",
            f"slice(numbers, CAST(high * {tile} + 1 AS INT), {tile}) AS right",
        )
        .repartition(settings.shuffle_partitions(rows.sparkSession), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(multiply_blocks, "system_id BIGINT, i BIGINT, j BIGINT, v DOUBLE")
    )
    mirrored = "stack(2, i, j, true, j, i, i != j) AS (i, j, is_new)"
    entries = sum_entries(upper).selectExpr("system_id", mirrored, "v")
    return entries.where("is_new").drop("is_new")


def _as_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
