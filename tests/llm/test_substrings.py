from __future__ import annotations

import random

import pytest

from halfspace.llm import queries, substrings
from halfspace.llm.kmers import ShuffleConfig, find_repeated_edges
from halfspace.llm.substrings import compact_paths, remove_repeats
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    folder,
    random_words,
    sort_rows,
)
from tests.llm.test_words import split


def brute_force_substring_dedup(rows, k):
    first_seen = {}
    for doc_id, text in rows:
        words = split(text) if doc_id is not None else []
        for pos in range(len(words) - k + 1):
            window = tuple(words[pos : pos + k])
            first_seen[window] = min(
                first_seen.get(window, (doc_id, pos)), (doc_id, pos)
            )
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for pos in range(len(words) - k + 1):
            if doc_id is not None and first_seen[tuple(words[pos : pos + k])] < (
                doc_id,
                pos,
            ):
                removed_positions.update(range(pos, pos + k))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions), sorted(
            removed_positions
        )


def make_corpus():
    rng = random.Random(2)
    base = random_words(rng, 120)
    passage = " ".join(random_words(rng, 15))
    texts = [apply_random_edits(rng, base, n % 5) for n in range(20)] + EDGE_CASE_TEXTS
    texts += [
        f"{' '.join(random_words(rng, n))}\n{passage}\t\tend{n}" for n in range(25)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(4)]
    ids = rng.sample(range(-50, 50), len(texts))
    unique = " ".join(random_words(rng, 30))
    duplicate_id_rows = [
        (70, unique),
        (70, unique),
        (71, passage),
        (71, " ".join(random_words(rng, 20))),
    ]
    edge_case_rows = [
        (-(2**63), passage),
        (2**63 - 1, passage),
        (None, passage),
        (71, None),
    ]
    return [*zip(ids, texts), *duplicate_id_rows, *edge_case_rows]


def expand_removed_spans(rows):
    for *fields, spans in rows:
        yield *fields, [
            pos for start, length in spans for pos in range(start, start + length)
        ]


@pytest.mark.parametrize(
    "k, routing",
    [
        (5, ShuffleConfig()),
        (1, ShuffleConfig()),
        (6, ShuffleConfig(chunk_bytes=2000, fan_out=4, fingerprint_bits=5)),
    ],
    ids=["usual", "single words", "three hops and colliding fingerprints"],
)
def test_remove_repeats_matches_brute_force(spark, k, routing):
    actual_df = remove_repeats(
        make_documents_df(spark, make_corpus()), k, routing=routing
    )
    assert sort_rows(expand_removed_spans(actual_df.collect())) == sort_rows(
        brute_force_substring_dedup(make_corpus(), k)
    )


def test_large_input_plans_tolerate_executor_loss(
    spark, low_limits, lose_executors, monkeypatch
):
    def checkpoint_then_lose_executors(df, original_checkpoint=substrings.checkpoint):
        checkpointed_df = original_checkpoint(df)
        lose_executors()
        return checkpointed_df

    monkeypatch.setattr(substrings, "checkpoint", checkpoint_then_lose_executors)
    docs_df = make_documents_df(spark, make_corpus()).repartition(4, "text")
    actual_df = remove_repeats(docs_df, 5, routing=ShuffleConfig(fingerprint_bits=12))
    assert sort_rows(expand_removed_spans(actual_df.collect())) == sort_rows(
        brute_force_substring_dedup(make_corpus(), 5)
    )


def test_compacted_paths_end_at_graph_branches(spark):
    rows = [(1, "a b c d e f g h"), (2, "x a b c d e f g y"), (3, "d e f g z")]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text").coalesce(1)
    paths_df = compact_paths(find_repeated_edges(docs_df, 3))
    actual = paths_df.select(
        "source_id", "source_start", "n_edges", "visitors", "shifts"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 0, 3, [2], [1]),
        (1, 3, 2, [2, 3], [1, -3]),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, folder("sf0.01"))
    assert_same_rows(queries.repeated_passages(spark, folder("sf0.01")), expected)
