"""Resample a corpus to target domain weights, given soft domain memberships.

A document with t tokens, posterior p and sampling rate r adds r * t * p to the expected token
counts per domain. The rates are fitted by accelerated projected gradient descent to minimize the
squared errors against the targets, each divided by its domain's token supply. Measured in tokens,
the objective has curvature at most 1, so no line search is needed. Each step is one pass over the
data that aggregates a few values per task.

The rates are not persisted between passes. A step updates each rate by the dot product of its
posterior and a vector shared by all documents, so tasks recompute the rates by replaying the short
step history.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.arrays import unpack_matrix
from halfspace.llm.frames import checkpoint, uniform
from halfspace.plans.joins import join_lookup

_log = logging.getLogger(__name__)


class Mixture(NamedTuple):
    """A sampling plan (memberships with ``rate`` and ``copies``) and per-domain token counts."""

    plan: DataFrame
    supply: np.ndarray
    targets: np.ndarray
    expected: np.ndarray


def fit_mixture(
    memberships: DataFrame,
    weights: Sequence[float],
    *,
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates from 0 to ``max_rate`` for the output of ``DomainClassifier.memberships``.

    The token budget is ``budget_share`` times the corpus's token count, split by ``weights`` in the
    classifier's domain order. Optimization starts from uniform rates and stops when every domain's
    error is within ``tolerance`` times the budget. If the targets are infeasible, it returns the
    closest mixture and logs a warning. Each document's copy count is its rate, stochastically
    rounded using a hash.

    Rows without tokens do not affect the fit, but still get a rate from their posterior. Rows with
    the same id and text, including nulls, get the same random draw. Empty input gives an empty plan.
    """
    domain_weights = np.asarray(weights, np.float64)
    if (domain_weights < 0).any() or not (
        domain_weights.sum() > 0 and min(budget_share, max_rate, tolerance) > 0
    ):
        raise ValueError("weights, budget, highest rate and tolerance must be positive")
    checkpointed_df = checkpoint(memberships)
    supply, _ = _sum_tokens_by_domain(
        checkpointed_df, _DescentHistory(len(domain_weights), 1.0, 1.0)
    )
    budget = budget_share * supply.sum()
    targets = budget * domain_weights / domain_weights.sum()

    history = _DescentHistory(
        len(domain_weights), min(budget_share, max_rate), max_rate
    )
    expected = previous = history.start * supply
    divisor = np.maximum(supply, 1)
    steps_since_restart = 0
    while np.abs(expected - targets).max() > tolerance * budget:
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = expected + momentum * (expected - previous)
        history = history.extended(momentum, (targets - lookahead) / divisor)
        previous, (expected, abs_change) = expected, _sum_tokens_by_domain(
            checkpointed_df, history
        )
        improved = (
            ((expected - targets) ** 2 - (previous - targets) ** 2) / divisor
        ).sum() < 0
        steps_since_restart = steps_since_restart + 1 if improved else 0
        if abs_change.sum() <= 0.1 * tolerance * budget:
            _log.warning(
                "the corpus yields %s tokens for targets of %s", expected, targets
            )
            break

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates, _ = history.replay(
                unpack_matrix(batch["posterior"], history.n_domains)
            )
            yield batch.append_column("rate", rates)

    copies = F.floor(F.col("rate") + uniform("doc_id", "text_hash", F.lit(seed))).cast(
        "int"
    )
    rates_df = checkpointed_df.mapInArrow(
        add_rates, f"{checkpointed_df.schema.toDDL()}, rate DOUBLE"
    )
    return Mixture(rates_df.withColumn("copies", copies), supply, targets, expected)


def resample(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Repeat or drop rows of ``docs`` according to their fitted ``plan``, keeping all columns."""
    join_keys = ["id_hash", "text_hash"]
    copies_df = checkpoint(
        plan.where("copies != 1")
        .groupBy(F.xxhash64("doc_id").alias("id_hash"), "text_hash")
        .agg(F.max("copies").alias("copies"))
    )
    keyed_df = docs.select(
        F.xxhash64(F.col(id_column).cast("bigint")).alias("id_hash"),
        F.xxhash64(F.col(text_column).cast("string")).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    joined_df = join_lookup(keyed_df, copies_df, join_keys, "left", spread_by=["row"])
    return joined_df.selectExpr("inline(array_repeat(row, nvl(copies, 1)))")


@dataclass(frozen=True)
class _DescentHistory:
    """Gradient steps from uniform initial rates, stored as (momentum, per-domain update) pairs."""

    n_domains: int
    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def extended(self, momentum: float, update: np.ndarray) -> _DescentHistory:
        return replace(self, steps=(*self.steps, (momentum, update)))

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all steps and return the current and previous sampling rates."""
        rates = previous = np.full(len(posteriors), self.start, np.float64)
        for momentum, update in self.steps:
            unclipped = (
                rates
                + momentum * (rates - previous)
                + np.einsum("ij,j->i", posteriors, update)
            )
            previous = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return rates, previous


def _sum_tokens_by_domain(
    memberships: DataFrame, history: _DescentHistory
) -> np.ndarray:
    """Return per-domain totals of expected tokens and of absolute changes in the last step."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, history.n_domains))
        for batch in batches:
            posteriors = unpack_matrix(batch["posterior"], history.n_domains)
            rates, previous = history.replay(posteriors)
            tokens = (
                np.stack([rates, abs(rates - previous)]) * batch["n_tokens"].to_numpy()
            )
            sums += np.einsum("ki,ij->kj", tokens, posteriors)
        yield pa.record_batch({"cell": np.arange(sums.size), "tokens": sums.ravel()})

    input_df = memberships.select("n_tokens", "posterior")
    partial_sums_df = input_df.mapInArrow(sum_partition, "cell BIGINT, tokens DOUBLE")
    totals = np.zeros((2, history.n_domains))
    for cell, tokens in partial_sums_df.groupBy("cell").sum("tokens").collect():
        totals.flat[cell] = tokens
    return totals
