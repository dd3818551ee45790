"""A naive Bayes classifier over token IDs that estimates each document's domain probabilities."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.arrays import pack_matrix
from halfspace.llm.frames import select_id_and_text, uniform
from halfspace.llm.tokenization import Vocabulary

_SMOOTHING = 0.1


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A naive Bayes model holding domain log priors and per-domain token log likelihoods.

    Tokens in a document are highly correlated, so its effective token count is capped at
    ``evidence_tokens``. This lets mixed-content documents retain probability in several domains.
    """

    domains: tuple[str, ...]
    vocabulary: Vocabulary
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    evidence_tokens: float

    def memberships(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_tokens`` and the domain ``posterior`` for each row.

        Null or empty text has no tokens, so its posterior equals the prior. IDs are passed through.
        """

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, token_ids, offsets in self.vocabulary.encode(batches):
                with_counts = chunk.drop_columns("text").append_column(
                    "n_tokens", np.diff(offsets)
                )
                yield with_counts.append_column(
                    "posterior", pack_matrix(self._posteriors(token_ids, offsets))
                )

        texts = select_id_and_text(docs, id_column, text_column)
        schema = (
            "doc_id BIGINT, text_hash BIGINT, n_tokens BIGINT, posterior ARRAY<DOUBLE>"
        )
        return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            classify, schema
        )

    def _posteriors(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n_tokens = np.diff(offsets)
        token_ids = token_ids.astype(np.intp)
        nonempty = n_tokens > 0
        scores = np.zeros((len(n_tokens), len(self.domains)))
        for domain, log_probs in enumerate(self.log_likelihoods):
            scores[nonempty, domain] = np.add.reduceat(
                log_probs[token_ids], offsets[:-1][nonempty]
            )
        scores = (
            scores / np.maximum(n_tokens / self.evidence_tokens, 1)[:, None]
            + self.log_priors
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labelled_docs: DataFrame,
    domains: Sequence[str],
    vocabulary: Vocabulary,
    *,
    domain_column: str,
    text_column: str = "text",
    rows_per_domain: int = 2000,
    evidence_tokens: float = 8.0,
) -> DomainClassifier:
    """Fit on token counts from a hash-based sample averaging ``rows_per_domain`` rows per domain.

    Rows with null text, or with a null or unlisted domain, are ignored. A domain without labelled
    rows gets zero probability. If no domain has labelled rows, the distribution is uniform.
    """
    domain_index = (
        F.array_position(F.lit(list(domains)), F.col(domain_column).cast("string")) - 1
    )
    train_docs = labelled_docs.select(
        domain_index.alias("domain"), F.col(text_column).alias("text")
    )
    train_docs = train_docs.where("domain >= 0 AND text IS NOT NULL")
    n_rows = np.zeros(len(domains))
    for domain, count in train_docs.groupBy("domain").count().collect():
        n_rows[domain] = count
    sample_rates = F.lit((rows_per_domain / np.maximum(n_rows, 1)).tolist())
    n_cells = len(domains) * vocabulary.n_ids

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for chunk, token_ids, offsets in vocabulary.encode(batches):
            domain_offsets = np.repeat(
                chunk["domain"].to_numpy() * vocabulary.n_ids, np.diff(offsets)
            )
            counts += np.bincount(domain_offsets + token_ids, minlength=n_cells)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sample = train_docs.where(
        uniform("text") < F.get(sample_rates, F.col("domain").cast("int"))
    )
    partial_counts = sample.mapInArrow(count_tokens, "cell BIGINT, n BIGINT")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(domains), vocabulary.n_ids), _SMOOTHING)
    counts.flat[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    with np.errstate(divide="ignore"):
        log_priors = np.log(n_rows / n_rows.sum()) if n_rows.any() else n_rows
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    return DomainClassifier(
        tuple(domains), vocabulary, log_priors, log_likelihoods, evidence_tokens
    )
