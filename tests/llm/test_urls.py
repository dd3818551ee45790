"""All URLs in this module are synthetic test data."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import pytest

from halfspace.llm import queries
from halfspace.llm.recipe import SITE_RULES
from halfspace.llm.urls import UrlClassifier, fit_url_classifier, judge_urls
from tests.llm import corpus
from tests.llm.corpus import make_df, sort_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, blocked BOOLEAN"
LONG_PATH = "/en/" + "é" * 200_000
URL_CASES = [
    (
        "ftp://WWW.Example.com/en/A?x#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?u=/en/", "example.com", "", None, "block"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "block"),
    ("x://NET/fr/a\nb#/?", "net", "/fr/a\nb", "net/fr/", "block"),
    ("a/b://É.org/r/http://c.com/", "É.org", "/r/http://c.com/", None, "block"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
]


def test_applies_longest_matching_rule_with_classifier_fallback(spark):
    pages_df = make_df(
        spark, [(None, case[0], None) for case in URL_CASES], PAGES_SCHEMA
    )
    verdicts_df = judge_urls(pages_df, SITE_RULES, UrlClassifier(1.0, [0.0] * 8))
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "UDF", "Exchange"))
    assert sort_rows(row[1:5] for row in verdicts_df.collect()) == sort_rows(
        case[1:] for case in URL_CASES
    )


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng, rows = random.Random(11), []
    words = {
        True: "casino poker pills adult".split(),
        False: "news library school garden".split(),
    }
    for n in range(900):
        word = rng.choice(words[blocked := rng.random() < 0.3])
        name = "".join(rng.choices("bcdfgh", k=5))
        url = rng.choice(
            [f"http://{name}{word}.test/{n}", f"https://{name}.test/{word}-{n}"]
        )
        rows.append((n, url, blocked))
    train_df = make_df(
        spark, [*rows[:600], (0, None, True), (1, "x", None)], PAGES_SCHEMA
    )
    classifier = fit_url_classifier(train_df, max_rows=400)
    verdicts = judge_urls(
        make_df(spark, rows[600:], PAGES_SCHEMA), [], classifier
    ).collect()
    assert (
        sum((row.verdict == "block") == rows[row.page_id][2] for row in verdicts) >= 295
    )


@pytest.mark.parametrize("labels, probability", [([], 1 / 2), ([True, True], 3 / 4)])
def test_predicts_constant_probability_with_fewer_than_two_classes(
    spark, labels, probability
):
    train_df = make_df(
        spark,
        [(n, f"http://{n}/", label) for n, label in enumerate(labels)],
        PAGES_SCHEMA,
    )
    classifier = fit_url_classifier(train_df)
    [row] = judge_urls(
        make_df(spark, [(1, "http://a/", None)], PAGES_SCHEMA), [], classifier
    ).collect()
    assert row.block_probability == pytest.approx(probability)
    assert (
        judge_urls(make_df(spark, [], PAGES_SCHEMA), SITE_RULES, classifier).collect()
        == []
    )


def test_query_applies_site_rules(spark):
    verdicts_df = queries.url_verdicts(spark, corpus.folder("sf0.01"))
    verdicts_by_id = {row.page_id: row for row in verdicts_df.collect()}
    pages = corpus.read_stored_rows("sf0.01", "pages", "page_id", "url")
    assert len(verdicts_by_id) == len(pages)
    for page_id, url in pages:
        row, (_, host, path, _, _) = verdicts_by_id[page_id], urlsplit(url)
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in SITE_RULES
            if (host == rule.host or host.endswith(f".{rule.host}"))
            and path.startswith(rule.path)
        ]
        fallback = (0, None, "block" if row.block_probability > 0.5 else "allow")
        assert row[1:5] == (host, path, *max([fallback, *matching_rules])[1:])
