"""Exact grouping of near-duplicate embeddings, using 8-bit quantization to prune candidates.

Distinct vectors are partitioned into tiles, and quantized dot products are computed for every tile
pair. Each vector stores the norm of its quantization error, which bounds the difference between
that product and the cosine similarity. Full-precision vectors are fetched only for candidate pairs
that may reach the threshold. Those pairs are recomputed unless the same bound already guarantees a
match, as it does among very close duplicates. Tasks return counts and a spanning forest, never
pairs.

There are no false negatives, but the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.llm.arrays import pack_bytes, unpack_bytes, unpack_matrix
from halfspace.llm.components import connected_components, merge_roots, with_components
from halfspace.llm.frames import checkpoint
from halfspace.plans.joins import join_lookup

_MAX_PRODUCTS_PER_BLOCK = 1 << 21
# Allows for float32 rounding when scaling a dot product and computing its error bound.
_ROUNDING_TOLERANCE = 1e-5
_DIGEST = "xxhash64(vector) || ':' || xxhash64(1, vector)"
_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
               AND forall(vector, x -> abs(x) < double('inf'))"""


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``, with error norms ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        scaled = 127 * (vectors / abs(vectors).max(axis=1, keepdims=True))
        codes = np.rint(scaled)
        scales = 1 / np.linalg.norm(scaled, axis=1)
        return cls(
            codes.astype(np.int8),
            scales,
            scales * np.linalg.norm(scaled - codes, axis=1),
        )

    def possible_pairs(
        self, left: np.ndarray, right: np.ndarray | None, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of row pairs that may reach the threshold, and a mask of guaranteed matches.

        Compares ``left`` with ``right``, or with itself if ``right`` is None. For unit vectors with
        error norms e and f, the dot product error is at most e + f + e * f.
        """
        # Choose a float type that represents the integer dot products of the codes exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        columns = left if right is None else right
        if not len(columns):
            return
        right_codes = self.codes[columns].astype(dtype)
        scales = self.scales[columns].astype(dtype)
        max_error = self.errors[columns].max()
        step = max(_MAX_PRODUCTS_PER_BLOCK // len(columns), 1)
        for start in range(0, len(left), step):
            rows = left[start : start + step]
            offset = start if right is None else 0
            products = self.codes[rows].astype(dtype) @ right_codes[offset:].T
            products *= scales[offset:]
            cutoffs = (
                threshold - _cosine_error_bound(self.errors[rows], max_error)
            ) / self.scales[rows]
            hits = np.flatnonzero(products >= cutoffs.astype(dtype)[:, None])
            a = rows[hits // products.shape[1]]
            b = columns[offset + hits % products.shape[1]]
            estimates = products.ravel()[hits] * self.scales[a]
            error_bound = _cosine_error_bound(self.errors[a], self.errors[b])
            is_candidate = (estimates + error_bound >= threshold) & (
                (a < b) | (right is not None)
            )
            yield a[is_candidate], b[is_candidate], (
                estimates - error_bound >= threshold
            )[is_candidate]


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors are always linked. Each connected component is identified by its smallest id,
    and that id is kept. Shorter vectors are zero-padded. Rows with a null id, or with a vector that
    is null, zero or contains null or non-finite values, have no links and are kept. Rows with the
    same id have separate link counts but share a component. Empty input gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors_df = embeddings.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).cast("ARRAY<DOUBLE>").alias("vector"),
    ).selectExpr("*", f"IF({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL) AS digest")
    distinct_df = checkpoint(
        vectors_df.where("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("leader"), F.count("*").alias("n_copies"))
        .withColumn("serial", F.monotonically_increasing_id())
    )
    [(n_vectors, width)] = distinct_df.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).collect()
    # Use the largest tiles that fit in a task, unless too few tile pairs would leave cores idle.
    tiles_for_memory = math.ceil(n_vectors * width / settings.task_entries(spark))
    tiles_for_cores = min(
        math.isqrt(4 * spark.sparkContext.defaultParallelism), n_vectors // 1024
    )
    n_tiles = max(tiles_for_memory, tiles_for_cores, 1)
    tiled_df = distinct_df.withColumn("tile", F.pmod(F.xxhash64("serial"), n_tiles))

    def apply_per_tile_pair(
        members: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        partitioned_df = members.repartition(
            max(settings.shuffle_partitions(spark), n_tiles), "i", "j"
        )
        return partitioned_df.groupBy("i", "j").applyInArrow(
            lambda t: func(t, width, threshold), schema
        )

    candidates_df = apply_per_tile_pair(
        _quantize_vectors(tiled_df, width)
        .selectExpr("*", f"explode(sequence(0L, {n_tiles - 1}L)) AS met")
        .selectExpr("*", "least(tile, met) AS i", "greatest(tile, met) AS j"),
        _filter_candidates,
        "i BIGINT, j BIGINT, serial BIGINT",
    )
    candidate_vectors_df = tiled_df.drop("digest").join(
        checkpoint(candidates_df), "serial"
    )
    matches_df = apply_per_tile_pair(
        candidate_vectors_df,
        _verify_candidates,
        "serial BIGINT, leader BIGINT, root BIGINT, n BIGINT",
    )
    matches_df = checkpoint(matches_df)

    counts_df = matches_df.groupBy("serial").agg(F.sum("n").alias("n"))
    lookup_df = checkpoint(
        distinct_df.join(counts_df, "serial", "left")
        .selectExpr("digest", "leader", "nvl(n, 0) + n_copies - 1 AS n_links")
        .where("n_links > 0")
    )
    linked_df = join_lookup(
        vectors_df.drop("vector"), lookup_df, ["digest"], "left", spread_by=["vec_id"]
    )
    linked_df = checkpoint(
        linked_df.selectExpr("vec_id", "leader", "nvl(n_links, 0) AS n_links")
    )
    edges_df = linked_df.select("vec_id", "leader").union(
        matches_df.select("leader", "root")
    )
    return with_components(
        linked_df.drop("leader"), "vec_id", connected_components(edges_df)
    )


def _cosine_error_bound(
    left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    return left_errors + right_errors + left_errors * right_errors + _ROUNDING_TOLERANCE


def _quantize_vectors(tiled_df: DataFrame, width: int) -> DataFrame:
    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scales, errors = QuantizedVectors.of(
                unpack_matrix(batch["vector"], width)
            )
            packed = pack_bytes(codes.ravel(), np.arange(len(batch) + 1) * width)
            columns = [batch["serial"], batch["tile"], packed, scales, errors]
            yield pa.record_batch(columns, ["serial", "tile", "code", "scale", "error"])

    schema = "serial BIGINT, tile BIGINT, code BINARY, scale DOUBLE, error DOUBLE"
    return tiled_df.select("serial", "tile", "vector").mapInArrow(
        quantize_batches, schema
    )


def _split_tile_pair(members: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    i, j, tiles = (members[name].to_numpy() for name in ("i", "j", "tile"))
    return np.flatnonzero(tiles == i), (
        None if i[0] == j[0] else np.flatnonzero(tiles == j)
    )


def _filter_candidates(members: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return the rows that belong to at least one candidate pair within this tile pair."""
    data, _ = unpack_bytes(members["code"].combine_chunks())
    scales = members["scale"].to_numpy()
    errors = members["error"].to_numpy()
    quantized = QuantizedVectors(data.view(np.int8).reshape(-1, width), scales, errors)
    is_candidate = np.zeros(len(members), bool)
    for a, b, _ in quantized.possible_pairs(*_split_tile_pair(members), threshold):
        is_candidate[a] = is_candidate[b] = True
    return members.select(["i", "j", "serial"]).filter(is_candidate)


def _verify_candidates(members: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return each matched vector's link count and component root within this tile pair."""
    members = members.sort_by("leader")
    vectors = unpack_matrix(members["vector"], width)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(vectors, axis=1)
    n_copies = members["n_copies"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    batch_size = max((1 << 18) // width, 1)
    for left, right, is_match in QuantizedVectors.of(vectors).possible_pairs(
        *_split_tile_pair(members), threshold
    ):
        unverified = np.flatnonzero(~is_match)
        for batch in np.split(
            unverified, range(batch_size, len(unverified), batch_size)
        ):
            a, b = left[batch], right[batch]
            cosines = (vectors[a] * vectors[b]).sum(axis=1) / (norms[a] * norms[b])
            is_match[batch] = cosines >= threshold
        a, b = left[is_match], right[is_match]
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        merge_roots(roots, a, b)
    columns = [
        members["serial"],
        members["leader"],
        members["leader"].take(roots),
        n_links,
    ]
    return pa.table(columns, ["serial", "leader", "root", "n"]).filter(n_links > 0)
