"""Exact top-k inner product search over buckets of similar norm (Teflioudi et al., 2015).

Candidates are sharded by descending norm. Each query first searches the highest-norm shard, then
uses its k-th score as a lower bound to prune shards whose norms are too small. Within a shard, that
bound becomes a cosine threshold for each bucket, which selects coordinate-based or norm-based
pruning. The remaining candidates are verified by computing their inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.llm.arrays import concat_ranges, unpack_matrix
from halfspace.llm.frames import checkpoint
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.sources.tables import create_local_table

_HITS_SCHEMA = "serial BIGINT, query_id BIGINT, vec_id BIGINT, score DOUBLE"
# Eight bins per doubling of the norm; all finite norms fit in fewer than 9,000 bins.
_NORM_BIN_EXPR = "floor(8 * log2(least(greatest({}, 1e-150), 1e160)))"
_BUCKET_ROWS = (32, 1024)
_BUCKET_SPREAD = 0.9
_QUERY_ROWS = 512
_N_FOCUS_COORDS = 4
# Relative tolerance applied to every bound, well above floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending id. If there are fewer than ``k`` candidates, all are returned.
    Scores are doubles, so they are exact up to 2^53 for integer vectors. Vectors with fewer
    dimensions are zero-padded. Rows with a null id, a null vector, or null, non-finite or
    overflowing components are dropped. Duplicate queries each get their own results, and duplicate
    candidates each occupy a rank. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    candidates_df = checkpoint(_prepare_vectors(candidates, id_column, vector_column))
    queries_df = checkpoint(_prepare_vectors(queries, id_column, vector_column))
    candidates_df = candidates_df.withColumn(
        "class", F.expr(_NORM_BIN_EXPR.format("norm"))
    )
    bin_stats = (
        candidates_df.groupBy("class")
        .agg(F.count("*"), F.max(F.size("vector")))
        .collect()
    )
    [(n_queries, width)] = queries_df.selectExpr(
        "count(*)", "max(size(vector))"
    ).collect()
    if not bin_stats or not n_queries:
        return _best(create_local_table(spark, [], _HITS_SCHEMA), k).drop("serial")

    bins, counts, widths = zip(*sorted(bin_stats, reverse=True))
    width, bin_ends = max(1, width, *widths), list(accumulate(counts))
    rows_per_task = max(settings.task_entries(spark) // width, 2 * k)
    rows_per_shard = min(
        max(bin_ends[-1] // spark.sparkContext.defaultParallelism, 1024), rows_per_task
    )
    n_batches = math.ceil(n_queries / rows_per_task)

    # Use a hash instead of a rank within each bin, so equal norms are spread across shards.
    bin_ranges = create_local_table(
        spark, zip(bins, counts, bin_ends), "class BIGINT, n BIGINT, last BIGINT"
    )
    sharded_candidates = candidates_df.join(
        F.broadcast(bin_ranges), "class"
    ).selectExpr(
        f"(last - 1 - pmod(xxhash64(serial), n)) DIV {rows_per_shard} AS shard",
        f"explode(sequence(0L, {n_batches - 1}L)) AS batch",
        "id",
        "vector",
    )
    queries_df = queries_df.withColumn("batch", F.pmod(F.xxhash64("serial"), n_batches))

    def search(routed_queries: DataFrame, shards: DataFrame) -> DataFrame:
        def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_batch, shard, k, width, exclude_own_id)

        routed_queries = routed_queries.select(
            "shard", "batch", "serial", "id", "vector", "floor"
        )
        cogrouped = routed_queries.groupBy("shard", "batch").cogroup(
            shards.groupBy("shard", "batch")
        )
        return cogrouped.applyInArrow(search_shard, _HITS_SCHEMA)

    initial_queries = queries_df.withColumns(
        {"shard": F.lit(0).cast("bigint"), "floor": F.lit(-math.inf)}
    )
    initial_hits = checkpoint(
        _best(search(initial_queries, sharded_candidates.where("shard = 0")), k)
    )
    lower_bounds = initial_hits.where(f"rank = {k}").selectExpr(
        "serial", "score AS floor"
    )
    min_bin_expr = _NORM_BIN_EXPR.format(
        f"try_divide(floor, norm) * {1 - _BOUND_TOLERANCE}"
    )
    bin_structs = ", ".join(
        f"struct({bin_id}L, {count}L)" for bin_id, count in zip(bins, counts)
    )
    n_eligible_expr = f"aggregate(array({bin_structs}), 0L, (n, c) -> n + IF(c.col1 >= shortest, c.col2, 0))"
    bounded_queries = checkpoint(
        with_pushdown_barrier(
            queries_df.join(lower_bounds, "serial", "left"), shortest=min_bin_expr
        )
        .selectExpr("*", f"({n_eligible_expr} - 1) DIV {rows_per_shard} AS reach")
        .where("reach > 0")
        .fillna({"floor": -math.inf})
    )
    [(max_shard,)] = bounded_queries.selectExpr("nvl(max(reach), 0)").collect()
    remaining_hits = search(
        bounded_queries.selectExpr("*", "explode(sequence(1L, reach)) AS shard"),
        sharded_candidates.where(f"shard BETWEEN 1 AND {max_shard}"),
    )
    return _best(initial_hits.drop("rank").unionByName(remaining_hits), k).drop(
        "serial"
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("ARRAY<DOUBLE>").alias("vector"),
    )
    with_norms = with_pushdown_barrier(
        vectors, norm="sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))"
    )
    valid_vectors = with_norms.where("id IS NOT NULL AND norm < double('inf')")
    return valid_vectors.withColumn("serial", F.monotonically_increasing_id())


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("serial", "query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(f"rank <= {k}")


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, width: int, exclude_own_id: bool
) -> pa.Table:
    ids = shard["id"].to_numpy()
    vectors = unpack_matrix(shard["vector"], width)
    norms = np.linalg.norm(vectors, axis=1)
    buckets = list(_bucket_by_norm(norms, ids))
    results = []
    for start in range(0, max(len(queries), 1), _QUERY_ROWS):
        search = _TopKSearch(
            queries.slice(start, _QUERY_ROWS), k, width, exclude_own_id
        )
        for indices in buckets:
            search.visit(ids[indices], vectors[indices], norms[indices])
        results.append(search.hits())
    return pa.concat_tables(results)


def _bucket_by_norm(norms: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket of similar norms, in descending norm order."""
    order = np.lexsort((ids, -norms))
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            negated_norms.searchsorted(_BUCKET_SPREAD * negated_norms[start], "right")
            - start
        )
        end = start + np.clip(n_similar, *_BUCKET_ROWS)
        yield order[start:end]
        start = end


class _TopKSearch:
    """Tracks the running top-k candidates and score lower bounds for a batch of queries."""

    def __init__(self, queries: pa.Table, k: int, width: int, exclude_own_id: bool):
        self._k, self._exclude_own_id = k, exclude_own_id
        self._serials = queries["serial"].to_numpy()
        self._ids = queries["id"].to_numpy()
        self._vectors = unpack_matrix(queries["vector"], width)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._focus = np.argsort(-abs(self._vectors), axis=1)[:, :_N_FOCUS_COORDS]
        self._aims = np.take_along_axis(
            _normalize_vectors(self._vectors, self._norms), self._focus, 1
        )
        self._best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self._floors = queries["floor"].to_numpy().copy()

    def visit(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Search one bucket, whose rows must be sorted by descending norm."""
        upper_bounds = self._norms * norms[0]
        min_scores = self._floors - _BOUND_TOLERANCE * upper_bounds
        if not (active := min_scores <= upper_bounds).any():
            return
        min_cosines = np.divide(
            min_scores,
            upper_bounds,
            out=np.full(len(min_scores), -1.0),
            where=upper_bounds > 0,
        )
        # Coordinate pruning pays off once the threshold fixes the sign on the query's largest axis.
        prune_by_coords = np.clip(min_cosines, 0, 1) ** 2 + self._aims[:, 0] ** 2 > 1
        eligible = self._norms[:, None] * norms >= min_scores[:, None]
        if self._exclude_own_id:
            eligible &= self._ids[:, None] != ids
        if (query_mask := active & prune_by_coords).any():
            eligible[query_mask] &= self._within_angle(
                query_mask, min_cosines[query_mask], vectors, norms
            )
        if (query_mask := active & ~prune_by_coords).any():
            eligible[query_mask] = self._contenders(
                query_mask, eligible[query_mask], vectors, upper_bounds[query_mask]
            )

        query_idx, candidate_idx = np.nonzero(eligible)
        chunk_size = max((1 << 21) // vectors.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            scores = (
                self._vectors[query_idx[chunk]] * vectors[candidate_idx[chunk]]
            ).sum(axis=1)
            self._admit(query_idx[chunk], ids[candidate_idx[chunk]], scores)

    def hits(self) -> pa.Table:
        query_idx, ids, scores = self._best
        columns = [self._serials[query_idx], self._ids[query_idx], ids, scores]
        return pa.table(columns, ["serial", "query_id", "vec_id", "score"])

    def _within_angle(
        self,
        query_mask: np.ndarray,
        min_cosines: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates whose focus coordinates can meet the cosine threshold.

        The angles of two vectors to any axis differ by at most the angle between the vectors.
        """
        coordinates = _normalize_vectors(vectors, norms).T
        max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + 1e-6
        feasible = np.ones((len(min_cosines), len(norms)), bool)
        for axes, query_coords in zip(
            self._focus[query_mask].T, self._aims[query_mask].T
        ):
            values = coordinates[axes]
            angles = np.arccos(query_coords)[:, None]
            feasible &= values >= np.cos(np.minimum(angles + max_angles, np.pi))
            feasible &= values <= np.cos(np.maximum(angles - max_angles, 0))
        return feasible

    def _contenders(
        self,
        query_mask: np.ndarray,
        eligible: np.ndarray,
        vectors: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Batch-score rows that pass the norm bound and return a mask of possible top-k hits."""
        products = np.full(eligible.shape, -np.inf)
        n_to_score = np.flatnonzero(eligible.any(axis=0)).max(initial=-1) + 1
        products[:, :n_to_score] = self._vectors[query_mask] @ vectors[:n_to_score].T
        products[~eligible] = -np.inf
        lower_bounds = self._floors[query_mask]
        if n_to_score > self._k and np.isinf(lower_bounds).any():
            lower_bounds = np.maximum(
                lower_bounds, np.partition(products, -self._k, axis=1)[:, -self._k]
            )
        return eligible & (
            products >= (lower_bounds - _BOUND_TOLERANCE * upper_bounds)[:, None]
        )

    def _admit(self, *new_hits: np.ndarray) -> None:
        query_idx, ids, scores = (
            np.concatenate(pair) for pair in zip(self._best, new_hits)
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = concat_ranges(1, np.bincount(query_idx))
        top_idx = order[ranks <= self._k]
        kth_idx = order[ranks == self._k]
        self._best = query_idx[top_idx], ids[top_idx], scores[top_idx]
        self._floors[query_idx[kth_idx]] = np.maximum(
            self._floors[query_idx[kth_idx]], scores[kth_idx]
        )


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.clip(vectors / np.where(norms > 0, norms, 1)[:, None], -1, 1)
