"""All abusive texts in this module are synthetic test data."""

from __future__ import annotations

import random
import zlib

import pytest

from halfspace.llm import queries, recipe
from halfspace.llm.abuse_grammar import AbuseGrammar, tokenize
from halfspace.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from halfspace.llm.transducers import Arc, Transducer
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_words, make_df, sort_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
GRAMMAR = AbuseGrammar(["grobnik", "you"])


def run(transducer, symbols):
    state, outputs, total_weight = 0, [], 1.0
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        total_weight *= weight
    return outputs, total_weight


def test_composition_matches_running_transducers_sequentially():
    adder = Transducer(range(3), 0, lambda s, x: Arc((s + x) % 3, (s + x) % 3, 1 + x))
    delay = Transducer(range(3), 0, lambda s, x: Arc(x, s, 0.5 if s == x else 1))
    symbols = random.Random(14).choices(range(3), k=30)
    intermediate, adder_weight = run(adder, symbols)
    outputs, delay_weight = run(delay, intermediate)
    assert run(adder.compose(delay), symbols) == (
        outputs,
        pytest.approx(adder_weight * delay_weight),
    )


@pytest.mark.parametrize(
    "text, weights",
    [
        ("Take the trash out. You will kill the process, or it will die.", []),
        ("What an idiot.", [1]),
        ("You are an IDIOT", [2]),
        ("You're such trash! Total moron.", [2, 1.5]),
        ("You aren’t stupid.", [0.1]),
        ("It is not new but stupid.", [1]),
        ("He is never not stupid.", [2]),
        ("She said that you are an idiot. Idiot!", [0.2, 1]),
        ('The sign read "Go. Morons." Stupid sign.', [0.1, 1]),
        ('An open "quote\nstupid', [1]),
        ("I will kill you.", [6]),
        ("I'm going to find you and I'll hurt you", [6]),
        ("I hope you die", [6]),
        ("I won't hurt you.", [0.3]),
        ("Du grobnik. Thank you.", [1]),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    assert GRAMMAR.clause_weights(tokenize(text)) == pytest.approx(weights)


def test_fit_learns_insults_from_training_labels_only(spark):
    rng, rows, labels = random.Random(15), [], []
    for n in range(900):
        held_out = zlib.crc32(str(n).encode()) % 3 == 1
        toxic = n % 8 == 0
        insults = (
            ["hidden"] if held_out else rng.sample(["grobnik", "zlorp", "fnarg"], 2)
        )
        rows.append((n, " ".join(random_words(rng, 40, 300) + insults * toxic)))
        labels.append((n, int(toxic)))
    # Benign words must not be learned as insults, even if they only occur in toxic documents.
    rows += [(n, "grobnik zlorp fnarg teapot") for n in range(1000, 1012)] + [
        (2000, None),
        rows[0],
    ]
    labels += [(n, 1) for n in range(1000, 1012)] + [
        (2000, 0),
        (None, 1),
        (1, None),
        labels[0],
    ]
    model = recipe.fit_toxicity_model(
        make_documents_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert sorted(model.insults) == ["fnarg", "grobnik", "zlorp"]
    unseen_df = make_documents_df(
        spark, [(1, "w1 fnarg w2 zlorp w3"), (2, "w1 hidden teapot w2")]
    )
    scores = dict(score_toxicity(unseen_df, model).collect())
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_fit_learns_stem_from_rare_insult_variants(spark):
    rng = random.Random(16)
    texts = [" ".join(random_words(rng, 30, 100)) for _ in range(80)]
    texts[:6] = (f"{texts[n]} grobn{n}a grobn{n}ik" for n in range(6))
    texts[6] += " grobnest"
    labels_df = make_df(spark, [(n, int(n < 6)) for n in range(80)], LABELS_SCHEMA)
    model = fit_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert (model.insults, model.innocent) == (("grobn*",), ("grobnest",))
    unseen_texts = ["w1 grobnissimo w2", "w1 grobnest w2", "He is not grobnissimo"]
    scores = dict(
        score_toxicity(
            make_documents_df(spark, enumerate(unseen_texts)), model
        ).collect()
    )
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] < 0.3


def test_edge_case_rows_are_scored_and_retained(spark):
    clean_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "fine"),
        (1, "fine"),
        (1, "fine"),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (20, "word " * 50_000 + ". You stupid idiot!")]
    )
    scores = score_toxicity(docs_df, ToxicityModel()).collect()
    assert len(scores) == len(clean_rows) + 1 and all(
        0 < row.score < 1 for row in scores
    )
    filtered_df = drop_toxic(docs_df, ToxicityModel(), 0.7)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(clean_rows)


def test_empty_tables(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_query_precision_and_recall_on_held_out_labels(spark):
    labels = dict(corpus.read_stored_rows("sf0.1", "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, corpus.folder("sf0.1")).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.95
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.85
