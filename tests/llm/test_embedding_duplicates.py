from __future__ import annotations

import math

import numpy as np
import pytest

from halfspace import settings
from halfspace.llm import queries
from halfspace.llm.embedding_duplicates import QuantizedVectors, find_embedding_groups
from tests.llm import corpus
from tests.llm.corpus import make_embeddings_df, sort_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
]
THRESHOLD_CASES = [(0.95 + 1e-12, 1), (0.95 - 1e-12, -1)]


def brute_force_duplicates(rows):
    width = max(len(vector) for _, vector in rows)
    matrix = np.array(
        [vector + [0.0] * (width - len(vector)) for _, vector in rows], np.longdouble
    )
    matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    adjacency = (matrix @ matrix.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    components = corpus.find_connected_components(
        (rows[a][0], rows[b][0]) for a, b in np.argwhere(adjacency)
    )
    for (vec_id, _), degree in zip(rows, adjacency.sum(axis=1).tolist()):
        component = components.get(vec_id, vec_id)
        yield vec_id, degree, component, component == vec_id


def make_clustered_embeddings():
    """Generate clusters that straddle the cosine threshold, plus duplicates and extreme scales."""
    rng = np.random.default_rng(13)
    centroids = rng.normal(size=(12, 16))[rng.integers(0, 12, 300)]
    points = centroids + 0.27 * rng.normal(size=(300, 16))
    vectors = (points * rng.lognormal(0, 3, (300, 1))).tolist()
    vectors += [vectors[0]] * 150 + [[1e300, 1e299], [1e-300, 0.0, 0.0], [3.0]]
    vectors += [
        [0.0, -1.0],
        *([0.0, -c, s * math.sqrt(1 - c * c)] for c, s in THRESHOLD_CASES),
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[5], (rows[6][0], vectors[7])]


@pytest.mark.parametrize(
    "limits",
    [{}, {settings.TASK_ENTRIES: 800, settings.BROADCAST_BYTES: 0}],
    ids=["one", "many"],
)
def test_groups_match_brute_force_for_any_tile_count(spark, limits):
    invalid_rows = [*enumerate(INVALID_EMBEDDINGS * 2, 1000), (None, [3.0])]
    with settings.override_conf(spark, limits):
        actual = find_embedding_groups(
            make_embeddings_df(spark, make_clustered_embeddings() + invalid_rows)
        ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    assert sort_rows(actual) == sort_rows(
        [*brute_force_duplicates(make_clustered_embeddings()), *singletons]
    )


@pytest.mark.parametrize("width", [3, 64, 1100])
def test_quantized_candidates_have_full_recall_and_bounded_error(width):
    rng = np.random.default_rng(width)
    centroid = rng.standard_t(3, width)
    vectors = centroid + rng.uniform(0, 1, (400, 1)) * rng.normal(size=(400, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    is_candidate = np.zeros((400, 400), bool)
    quantized = QuantizedVectors.of(vectors)
    for a, b, is_definite_match in quantized.possible_pairs(np.arange(400), None, 0.95):
        is_candidate[a, b] = True
        assert (cosines[a, b][is_definite_match] >= 0.95).all()
        assert (
            cosines[a, b][~is_definite_match] < 0.95 + 4.2 * quantized.errors.max()
        ).all()
    assert (cosines >= 0.95).any() and is_candidate[cosines >= 0.95].all()
    assert cosines[is_candidate].min() > 0.95 - 4.2 * quantized.errors.max()


def test_empty_table(spark):
    assert find_embedding_groups(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute_force_duplicates(
        corpus.read_stored_rows("sf0.01", "embeddings", "vec_id", "embedding")
    )
    actual_df = queries.near_duplicate_embeddings(spark, corpus.folder("sf0.01"))
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
