"""URL filtering with allow/block rules, falling back to logistic regression if no rule matches.

Parsing, rule matching, feature extraction and scoring are SQL expressions, so classifying a table
takes a single scan of its URL column and no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.llm.frames import checkpoint
from halfspace.plans.projection import with_pushdown_barrier

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """Matches URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic model with one weight per hash bucket of host and path character 3- to 5-grams."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        # The optimizer constant-folds this, which is much faster than one literal per weight.
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "ARRAY<DOUBLE>")
        buckets = _hash_ngrams(host, path, len(self.weights))
        margin = F.aggregate(
            buckets, F.lit(self.intercept), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-margin))


def fit_url_classifier(
    labelled_urls: DataFrame,
    *,
    url_column: str = "url",
    label_column: str = "blocked",
    max_rows: int = 20_000,
    n_buckets: int = 1 << 16,
    penalty: float = 1e-2,
) -> UrlClassifier:
    """Fit a classifier on at most ``max_rows`` distinct (host, path, label) rows, sampled by hash.

    Rows with a null label are ignored. With a single class or no n-grams, only the intercept is
    fitted, from the smoothed block rate. With no training rows, every URL gets probability 0.5.
    """
    examples = labelled_urls.select(
        *_extract_host_and_path(url_column),
        F.col(label_column).cast("double").alias("label"),
    ).where("label IS NOT NULL")
    sampled_examples = (
        examples.distinct().orderBy(F.xxhash64("host", "path"), "label").limit(max_rows)
    )
    buckets = _hash_ngrams(F.col("host"), F.col("path"), n_buckets)
    training_data = checkpoint(
        sampled_examples.select("label", buckets.cast("ARRAY<STRING>").alias("buckets"))
    )
    [(n_rows, n_blocked, n_with_features)] = training_data.selectExpr(
        "count(*)", "count_if(label = 1)", "count_if(size(buckets) > 0)"
    ).collect()

    weights = [0.0] * n_buckets
    if n_blocked in (0, n_rows) or not n_with_features:
        return UrlClassifier(
            math.log((n_blocked + 1) / (n_rows - n_blocked + 1)), weights
        )
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=n_buckets
    )
    vectorizer_model = vectorizer.fit(training_data)
    regression = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4)
    regression_model = regression.fit(vectorizer_model.transform(training_data))
    for bucket, weight in zip(
        vectorizer_model.vocabulary, regression_model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlClassifier(regression_model.intercept, weights)


def label_by_rules(
    urls: DataFrame, rules: Sequence[Rule], *, url_column: str = "url"
) -> DataFrame:
    """Return ``(url, blocked)`` training examples for the URLs that match a rule."""
    with_rule = _with_matching_rule(urls.select(F.col(url_column).alias("url")), rules)
    return with_rule.where("rule IS NOT NULL").selectExpr(
        "url", "rule.verdict = 'block' AS blocked"
    )


def judge_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    *,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is
    blocked when its probability exceeds ``threshold``. Rows are classified independently, so ids
    may be null or duplicated. Empty input returns no rows.
    """
    with_rule = _with_matching_rule(
        urls.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")),
        rules,
    )
    probability = classifier.block_probability(F.col("host"), F.col("path"))
    predicted_verdict = F.when(
        F.col("block_probability") > threshold, "block"
    ).otherwise("allow")
    return with_rule.withColumn("block_probability", probability).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _with_matching_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in sorted_rules])),
        "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>",
    )
    match_expr = "endswith('.' || host, '.' || r.host) AND startswith(path, r.path)"
    parsed = urls.select(
        "*", *_extract_host_and_path("url"), rules_array.alias("rules")
    )
    return with_pushdown_barrier(
        parsed, rule=f"get(filter(rules, r -> {match_expr}), 0)"
    ).drop("rules")


def _hash_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    def hash_field(name: str, text: Column, length: int) -> Column:
        # A regex lookahead runs in linear time; each substring call would rescan from the start.
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), n_buckets)
        )

    fields = {"host": host, "path": path}
    bucket_arrays = (
        hash_field(name, text, n)
        for name, text in fields.items()
        for n in _GRAM_LENGTHS
    )
    return F.array_distinct(F.concat(*bucket_arrays))
