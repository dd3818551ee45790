"""Toxicity scoring based on abuse grammar clause matches, fitted to labelled documents.

Fitting learns a lexicon of additional insult words and stems, in any language, and a calibration
from clause weight to toxicity probability. A document's score depends only on its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.llm.abuse_grammar import (
    STEM_LETTERS,
    AbuseGrammar,
    is_stem,
    extract_terms,
    tokenize,
)
from halfspace.llm.arrays import pack_bytes, pack_matrix, unpack_bytes, unpack_matrix
from halfspace.llm.frames import checkpoint, select_id_and_text

# Log-odds coefficients: intercept, log total clause weight, and log clause weight per 100 tokens.
_PRIOR = (-4.0, 6.0, 1.0)
_PRIOR_STRENGTH = 0.5

# A candidate insult needs this fraction of toxic documents and this log-likelihood ratio against
# the base rate. Only the top-ranked candidates go on to term selection.
_MIN_PRECISION = 0.75
_MIN_LOG_RATIO = 6.0
_MAX_CANDIDATE_TERMS = 4096
_MIN_COVERAGE_GAIN = 2.0
_RESIDUAL_DECAY = 0.8
# Words in fewer labelled documents than this are also pooled by stem, if enough of them share one.
_RARE_WORD_THRESHOLD = 6
_MIN_WORD_FORMS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon extending the English grammar, plus calibration. Usable without fitting."""

    insults: tuple[str, ...] = ()
    innocent: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = _PRIOR

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores as clean text."""
        grammar = AbuseGrammar(self.insults, self.innocent)
        coefficients = np.array(self.coefficients)

        @F.arrow_udf("DOUBLE")
        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(_logistic(_extract_features(grammar, texts) @ coefficients))

        return probabilities(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents, sampled from ``labels`` by id hash.

    Null ids and labels are ignored. Rows are deduplicated by id: a document is toxic if any of its
    labels is, and its last text in sort order is used. Identical texts with the same label are also
    deduplicated. If there are no labelled documents, the unfitted model is returned.
    """
    valid_labels = labels.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(label_column).cast("boolean").alias("toxic"),
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    sample = checkpoint(
        select_id_and_text(docs, id_column, text_column)
        .join(F.broadcast(doc_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    insults, benign_words = _learn_lexicon(sample)
    grammar = AbuseGrammar(insults, benign_words)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pack_matrix(_extract_features(grammar, texts))

    training_data = sample.select(
        "toxic", featurize("text").alias("evidence")
    ).toArrow()
    features = unpack_matrix(training_data["evidence"], len(_PRIOR))
    return ToxicityModel(
        insults, benign_words, _calibrate(features, training_data["toxic"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row's full text.

    Rows are scored independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score(F.col(text_column)) < threshold)


def _extract_features(grammar: AbuseGrammar, texts: pa.Array) -> np.ndarray:
    weights = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        words = tokenize(text.as_py())
        if total := sum(grammar.clause_weights(words)):
            weights[row] = total, 100 * total / len(words)
    return np.column_stack([np.ones(len(texts)), np.log1p(weights)])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, using damped Newton steps."""
    prior = np.array(_PRIOR)
    coefficients = prior.copy()
    for _ in range(200):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        max_logit_change = abs(features @ step).max(initial=1e-12)
        coefficients -= step * np.log1p(max_logit_change) / max_logit_change
        if max_logit_change < 1e-8:
            break
    return tuple(coefficients.tolist())


def _learn_lexicon(sample: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return insult words and stems, and the most frequent benign words sharing those stems."""
    [(base_rate,)] = sample.selectExpr("avg(int(toxic))").collect()
    if base_rate in (None, 0, 1):
        return (), ()
    counts = checkpoint(_count_document_frequencies(sample))
    word_forms = counts.where(f"length(word) >= {STEM_LETTERS}")
    word_forms = word_forms.withColumn(
        "stem", F.expr(f"left(word, {STEM_LETTERS}) || '*'")
    )
    candidates = _rank_candidate_terms(
        counts.unionByName(_aggregate_by_stem(word_forms)), base_rate
    )
    insults = _select_covering_terms(sample.where("toxic"), candidates)
    stem_matches = word_forms.where(F.col("stem").isin(list(filter(is_stem, insults))))
    benign_words = (
        stem_matches.where("2 * n_toxic < n")
        .orderBy(F.desc("n"), "word")
        .limit(_MAX_CANDIDATE_TERMS)
    )
    return insults, tuple(row.word for row in benign_words.collect())


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Return each word's document frequency, overall and among toxic documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = set(tokenize(text.as_py()))
                total_counts.update(words)
                toxic_counts.update(words if is_toxic else ())
            yield pa.record_batch(
                {
                    "word": pa.array(list(total_counts), pa.string()),
                    "n": pa.array(list(total_counts.values()), pa.int64()),
                    "n_toxic": pa.array(
                        [toxic_counts.get(word, 0) for word in total_counts], pa.int64()
                    ),
                }
            )

    partial_counts = sample.mapInArrow(
        count_words, "word STRING, n BIGINT, n_toxic BIGINT"
    )
    by_word = partial_counts.where(F.col("word").rlike(r"^\p{L}.{0,63}$")).groupBy(
        "word"
    )
    return by_word.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def _aggregate_by_stem(word_forms: DataFrame) -> DataFrame:
    """Sum the counts of rare words for each stem that occurs mostly in toxic documents.

    Rare word forms serve as a proxy for forms that are absent from the training data.
    """
    stem_stats = word_forms.groupBy(F.col("stem").alias("word")).agg(
        F.expr(f"sum(n) FILTER (WHERE n < {_RARE_WORD_THRESHOLD}) AS n_rare"),
        F.expr(
            f"sum(n_toxic) FILTER (WHERE n < {_RARE_WORD_THRESHOLD}) AS n_rare_toxic"
        ),
        F.expr(f"count_if(n < {_RARE_WORD_THRESHOLD}) AS n_forms"),
        F.expr("sum(n_toxic) / sum(n) AS share"),
    )
    toxic_stems = stem_stats.where(
        f"n_forms >= {_MIN_WORD_FORMS} AND share >= {_MIN_PRECISION}"
    )
    return toxic_stems.selectExpr("word", "n_rare AS n", "n_rare_toxic AS n_toxic")


def _rank_candidate_terms(counts: DataFrame, base_rate: float) -> list[str]:
    """Return the terms most associated with toxicity, by descending log-likelihood ratio."""
    precision = F.col("n_toxic") / F.col("n")
    non_toxic_part = F.when(
        precision < 1, (1 - precision) * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_ratio = F.col("n") * (precision * F.log(precision / base_rate) + non_toxic_part)
    scored_terms = counts.select(
        "word", precision.alias("share"), log_ratio.alias("log_ratio")
    )
    candidates = scored_terms.where(
        (F.col("share") >= max(_MIN_PRECISION, base_rate))
        & (F.col("log_ratio") >= _MIN_LOG_RATIO)
    )
    top_candidates = candidates.orderBy(F.desc("log_ratio"), "word").limit(
        _MAX_CANDIDATE_TERMS
    )
    return [term for term, _, _ in top_candidates.collect()]


def _select_covering_terms(
    toxic_docs: DataFrame, candidates: list[str]
) -> tuple[str, ...]:
    """Greedily select terms that cover toxic documents not yet covered by higher-ranked terms.

    Each selected term decays the residual weight of its documents. This filters out words that
    occur in a few toxic texts by chance, or in near-duplicates of one text. Stems are considered
    last because they are only a fallback for whole words.
    """
    if not candidates:
        return ()
    term_index = {term: i for i, term in enumerate(candidates)}
    n_bytes = -(-len(candidates) // 8)

    @F.arrow_udf("BINARY")
    def build_term_bitmaps(texts: pa.Array) -> pa.Array:
        has_term = np.zeros((len(texts), 8 * n_bytes), bool)
        for row, text in zip(has_term, texts):
            row[
                [
                    term_index[term]
                    for term in term_index.keys() & extract_terms(text.as_py())
                ]
            ] = True
        return pack_bytes(np.packbits(has_term), np.arange(len(texts) + 1) * n_bytes)

    data, _ = unpack_bytes(
        toxic_docs.select(build_term_bitmaps("text"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    bitmaps = data.reshape(-1, n_bytes)
    residuals = np.ones(len(bitmaps))
    selected_terms = []
    for term in sorted(candidates, key=is_stem):
        byte, bit = divmod(term_index[term], 8)
        doc_mask = (bitmaps[:, byte] & (0x80 >> bit)) > 0
        if residuals[doc_mask].sum() >= _MIN_COVERAGE_GAIN:
            residuals[doc_mask] *= _RESIDUAL_DECAY
            selected_terms.append(term)
    return tuple(selected_terms)
