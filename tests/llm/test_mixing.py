from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from halfspace.llm import queries, recipe
from halfspace.llm.domains import fit_domain_classifier
from halfspace.llm.mixing import fit_mixture, resample
from halfspace.sources.tables import create_local_table
from tests.llm import corpus

MEMBERSHIPS_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, n_tokens BIGINT, posterior ARRAY<DOUBLE>"
)
TOPICS = {
    "food": "bread salt soup rice milk".split(),
    "code": "int void class return for".split(),
}


def expected_tokens(plan):
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in plan)


def test_soft_memberships_meet_targets_with_bounded_rates(spark):
    rng = np.random.default_rng(6)
    posteriors = rng.dirichlet([1.5, 0.4, 0.4], 3000)
    n_tokens = rng.integers(0, 200, 3000)
    rows = zip(range(3000), range(3000), n_tokens.tolist(), posteriors.tolist())
    mixture = fit_mixture(
        create_local_table(spark, rows, MEMBERSHIPS_SCHEMA), [6, 7, 7], budget_share=0.8
    )
    plan = mixture.plan.collect()
    targets = 0.8 * n_tokens.sum() * np.array([0.3, 0.35, 0.35])
    assert expected_tokens(plan) == pytest.approx(targets, rel=1e-3)
    assert mixture.expected == pytest.approx(expected_tokens(plan))
    assert min(row.rate for row in plan) == 0 and max(row.rate for row in plan) <= 4
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    assert sum(row.copies * row.n_tokens for row in plan) == pytest.approx(
        targets.sum(), rel=0.03
    )


def test_infeasible_targets_return_closest_mixture(spark, caplog):
    rows = [(n, n, 10, [1.0, 0.0, 0.0] if n else [0.0, 1.0, 0.0]) for n in range(30)]
    mixture = fit_mixture(
        create_local_table(spark, rows, MEMBERSHIPS_SCHEMA), [1, 1, 1], max_rate=2.0
    )
    assert mixture.expected == pytest.approx([100, 20, 0], abs=0.1)
    assert "targets" in caplog.text


def test_edge_case_documents_are_classified_and_resampled(spark):
    rng = random.Random(7)
    topics = ["food"] * 40 + ["code"] * 10
    rows = [
        (n, " ".join(rng.choices(TOPICS[t], k=30)), t) for n, t in enumerate(topics)
    ]
    rows += [(100 + n, text, None) for n, text in enumerate(corpus.EDGE_CASE_TEXTS[:5])]
    rows += [(200, " bread void salt class", "other"), (None, rows[45][1], None)]
    rows += [(201, " soup rice" * 3000, None), rows[44], rows[44]]
    docs_df = corpus.make_df(spark, rows, "doc_id BIGINT, text STRING, topic STRING")
    classifier = fit_domain_classifier(
        docs_df, ["food", "code", "unseen"], recipe.vocabulary(), domain_column="topic"
    )
    plan_df = fit_mixture(classifier.memberships(docs_df), [5, 1, 0]).plan
    plan_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert plan_by_id[0].posterior[0] > 0.99 and plan_by_id[None].posterior[1] > 0.99
    assert plan_by_id[100].posterior == pytest.approx([40 / 52, 12 / 52, 0])
    assert 1e-4 < plan_by_id[200].posterior[1] < 0.99

    resampled_df = resample(docs_df, plan_df)
    assert resampled_df.columns == docs_df.columns
    copies = Counter(row[0] for row in rows for _ in range(plan_by_id[row[0]].copies))
    assert (
        Counter(row.doc_id for row in resampled_df.collect()) == copies
        and copies[44] >= 6
    )


def test_empty_table(spark):
    docs_df = corpus.make_df(spark, [], "doc_id BIGINT, text STRING, lang STRING")
    plan_df = recipe.fit_language_mixture(docs_df, budget_share=1.0, max_rate=2.0).plan
    assert resample(docs_df, plan_df).collect() == []


def test_query_classifies_languages_and_meets_target_weights(spark):
    plan = queries.language_mixture(spark, corpus.folder("sf0.01")).collect()
    languages = dict(corpus.read_stored_rows("sf0.01", "documents", "doc_id", "lang"))
    assert len(plan) == len(languages)
    assert np.mean([row.domain == languages[row.doc_id] for row in plan]) > 0.97
    shares = expected_tokens(plan) / sum(row.n_tokens for row in plan)
    assert shares == pytest.approx(list(recipe.LANGUAGE_WEIGHTS.values()), abs=2e-4)
