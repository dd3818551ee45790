from __future__ import annotations

import math

import numpy as np
import pytest

from halfspace import settings
from halfspace.llm import queries
from halfspace.llm.top_k import top_inner_products
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_embeddings_df, folder, sort_rows

INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [-math.inf], [1e200, 1e200]]


def brute_force_top_k(query_rows, rows, k, exclude_own_id):
    for query_id, query in query_rows:
        scored = [
            (-float(sum(x * y for x, y in zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if not (exclude_own_id and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def vectors(sigma, n_dims):
    """Generate (id, vector) rows with log-normal norms, plus duplicates and edge cases.

    Low dimensionality produces the high cosine thresholds needed for coordinate-based pruning.
    """
    rng = np.random.default_rng(12)
    directions = rng.normal(size=(2400, n_dims))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    embeddings = np.rint(directions * rng.lognormal(4, sigma, (2400, 1))).tolist()
    embeddings += [embeddings[0]] * 1200 + [[0.0] * n_dims, [], [-70.0]]
    rows = list(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    return [*rows, rows[1]]


@pytest.mark.parametrize(
    "spread, width, entries, exclude_own_id",
    [(0.0, 3, 2_000_000, True), (1.5, 24, 2_000_000, False), (0.3, 4, 160, True)],
    ids=["equal lengths", "uneven lengths", "many shards and batches"],
)
def test_search_matches_brute_force(spark, spread, width, entries, exclude_own_id):
    rows = vectors(spread, width)
    query_rows = rows[:60] + rows[-5:]
    invalid_rows = [*enumerate(INVALID_EMBEDDINGS, 9000), (None, [1e6] * width)]
    input_dfs = make_embeddings_df(
        spark, query_rows + invalid_rows
    ), make_embeddings_df(spark, rows + invalid_rows)
    with settings.override_conf(spark, {settings.TASK_ENTRIES: entries}):
        actual = top_inner_products(
            *input_dfs, 4, exclude_own_id=exclude_own_id
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_top_k(query_rows, rows, 4, exclude_own_id)
    )


def test_negative_scores_and_too_few_candidates(spark):
    query_rows = [(0, [-1.0, -1.0])]
    rows = [(n, [float(n), 1.0]) for n in range(1, 40)]
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 8}):
        for k in (2, 50):
            actual_df = top_inner_products(
                make_embeddings_df(spark, query_rows),
                make_embeddings_df(spark, rows),
                k,
            )
            assert sort_rows(actual_df.collect()) == sort_rows(
                brute_force_top_k(query_rows, rows, k, False)
            )


def test_empty_tables(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 1).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 1).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, folder("sf0.1"))
    assert_same_rows(queries.nearest_embeddings(spark, folder("sf0.1")), expected)
