from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from halfspace.llm.components import connected_components, merge_roots
from halfspace.sources.tables import create_local_table
from tests.llm.corpus import find_connected_components


def test_labels_chains_stars_and_loops_with_min_node_id(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(100, 140)), *pairwise(rng.sample(range(-60, 0), 60))]
    edges += [(999, leaf) for leaf in range(500, 700)] + [(7, 7), (101, 100)]
    components_df = connected_components(
        create_local_table(spark, [*edges, (None, 3)], "a BIGINT, b BIGINT")
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_merges_roots_incrementally_across_batches(edges):
    roots = np.arange(31)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 3):
        merge_roots(roots, *batch.T)
    expected = find_connected_components(edges)
    assert roots.tolist() == [expected.get(node, node) for node in range(31)]
