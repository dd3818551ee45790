from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfspace import settings
from halfspace.llm import queries
from halfspace.llm.minhash import MinHashConfig
from halfspace.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_words,
    sort_rows,
)


def brute_force_near_duplicates(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        fallback_shingles = {tuple(words)} if words else set()
        shingle_sets.append(
            set(zip(*(words[i:] for i in range(width)))) or fallback_shingles
        )
    valid_docs = [
        (n, shingles)
        for (n, _), shingles in zip(rows, shingle_sets)
        if shingles and n is not None
    ]
    component_by_id = corpus.find_connected_components(
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if 0.7 < len(left) / len(right) < 1.3
        and 180 * len(left & right) >= 80 * (len(left) + len(right))
    )
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        component = component_by_id.get(doc_id, doc_id)
        yield doc_id, len(shingles), component, component == doc_id


def rows():
    rng = random.Random(3)
    base = random_words(rng, 100)
    chain = random_words(rng, 200)
    boundary = random_words(rng, 11)
    texts = [apply_random_edits(rng, base, n % 9) for n in range(90)] + [
        " ".join(base).upper()
    ] * 30
    texts += [
        " ".join(chain[i : i + 100]) for i in range(0, 100, 8)
    ] + corpus.EDGE_CASE_TEXTS * 2
    # Sharing 8 of 10 bigrams exactly meets the similarity threshold. Case folding is ASCII-only.
    texts += [
        " ".join(boundary),
        " ".join(boundary[:9]),
        " ".join(boundary[:7]),
        "É",
        "é",
        "ONE",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, texts[0]),
        (600, "p q r"),
        (600, "p q r"),
        (600, "one"),
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows()), MinHashConfig(shingle_words=width)
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        brute_force_near_duplicates(rows(), width)
    )


def test_oversized_hubs_preserve_connectivity(spark):
    with settings.override_conf(
        spark, {settings.TASK_ENTRIES: 9000, settings.BROADCAST_BYTES: 0}
    ):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, rows()), MinHashConfig(shingle_words=2)
        )
        assert sort_rows(groups_df.collect()) == sort_rows(
            brute_force_near_duplicates(rows(), 2)
        )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(4), 80))
    docs_df = make_documents_df(
        spark, [(3, text), (2, f"{text} more"), (4, None), (None, text), (5, "other")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(
        docs_df.where("NOT doc_id <=> 3").collect()
    )


def test_dedup_removes_exact_duplicate_rows(spark):
    distinct = [(1, "a b c"), (1, "another text"), (2, None), (3, "alone")]
    docs_df = make_documents_df(
        spark, [*distinct, *distinct[:3] * 4, (4, "a b c"), (4, "a b c")]
    )
    assert sort_rows(
        row[:2] for row in drop_near_duplicates(docs_df).collect()
    ) == sort_rows(distinct)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("shared, error", [(800, 0.03), (950, 0.017), (1000, 1e-12)])
def test_odd_sketches_estimate_high_similarities(shared, error):
    config = MinHashConfig(shingle_words=1)
    n_exclusive = (1000 - shared) // 2
    estimates = []
    for trial in range(150):
        words = [f"{trial}-{n}" for n in range(1000)]
        pair = pa.array(
            [" ".join(words[n_exclusive:]), " ".join(words[: 1000 - n_exclusive])]
        )
        samples = config.samples(*config.shingles(pair))
        assert np.equal(*config.bands(samples)).any()
        estimates.append(config.estimate(*config.sketches(samples)))
    assert np.sqrt(np.mean((np.array(estimates) - shared / 1000) ** 2)) < error
    assert min(estimates) > config.lowest_estimate


def test_query_matches_brute_force(spark):
    expected = brute_force_near_duplicates(
        corpus.read_stored_rows("sf0.01", "documents", "doc_id", "text"), 2
    )
    actual_df = queries.near_duplicate_documents(spark, corpus.folder("sf0.01"))
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
