"""Interfaces that decouple an optimization method from the storage of its vectors.

A method has two parts. Its ``Optimizer`` sees only scalars and chooses the next ``Move``. The move
does the vector arithmetic on a ``State``, a dictionary of arrays over a subset of the features, and
returns partial sums that are aggregated across states. The same method therefore works for weights
that fit in memory and for weights that are sharded across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

import numpy as np

from halfspace.training.blocks import PassRequest, Totals
from halfspace.training.problem import Outcome, Problem

State = dict[str, np.ndarray]

# Relative changes in the objective below this threshold are lost in floating-point error.
NOISE_TOLERANCE = 1e-12
_MAX_STALLED_STEPS = 30


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the inner product with ``einsum``, which is far cheaper than waking BLAS threads."""
    return float(np.einsum("vi,vi->", left, right))


class PassMetrics(NamedTuple):
    """Aggregated metrics for one problem from one pass over the data."""

    totals: Totals
    sums: np.ndarray
    peak: float


class Move(Protocol):
    request: PassRequest

    def apply(self, state: State) -> np.ndarray:
        """Update the state, which initially holds only ``w``, and return the probe vectors."""

    def absorb(self, state: State, pass_result: np.ndarray) -> tuple[np.ndarray, float]:
        """Merge the pass result into the state; return partial sums and a partial maximum."""


class ParameterSpace(Protocol):
    def step(self, moves: Mapping[int, Move]) -> dict[int, PassMetrics]:
        """Apply the moves of several problems in a single pass over the data."""


class Optimizer:
    """Base class providing progress tracking and stopping criteria."""

    move: Move
    width: int
    """The number of vectors transferred per pass, used for planning."""

    def __init__(self, problem: Problem):
        self.problem = problem
        self.outcome = Outcome()
        self.width = problem.n_vectors
        self.best = "w"
        self._idle = 0
        self._lowest_gradient = math.inf

    def observe(self, metrics: PassMetrics) -> None:
        """Evaluate the last move, then set the next one or stop the optimization."""
        raise NotImplementedError

    def _accept(
        self,
        metrics: PassMetrics,
        penalty: float,
        gradient_norm: float,
        n_nonzero: float,
        moved: bool,
    ) -> None:
        """Record the trial point as the current weights."""
        outcome = self.outcome
        objective = penalty + metrics.totals.loss
        if not math.isfinite(objective + gradient_norm):
            raise FloatingPointError(
                "the objective is not finite; check the scale of the data"
            )
        changed = abs(outcome.objective - objective) > NOISE_TOLERANCE * objective
        self._idle = (
            0 if changed or gradient_norm < self._lowest_gradient else self._idle + 1
        )
        self._lowest_gradient = min(self._lowest_gradient, gradient_norm)
        if math.isnan(outcome.start_objective):
            outcome.start_objective, outcome.start_gradient_norm = (
                objective,
                gradient_norm,
            )
        outcome.objective, outcome.gradient_norm = objective, gradient_norm
        outcome.n_support, outcome.n_nonzero = int(metrics.totals.n_support), int(
            n_nonzero
        )
        outcome.steps += int(moved)
        self.best = "trial"
        self._check_end()

    def _reject(self) -> None:
        self._idle += 1
        self.best = "w"
        self._check_end()

    def _check_end(self) -> None:
        if self.problem.stop.is_met(self.outcome):
            self.outcome.status = "converged"
        elif self.outcome.steps >= self.problem.max_steps:
            self.outcome.status = "step_limit"
        elif self._idle >= _MAX_STALLED_STEPS:
            self.outcome.status = "stalled"


def run_optimizers(
    space: ParameterSpace,
    optimizers: Mapping[int, Optimizer],
    on_update: Callable[[], None] | None = None,
) -> None:
    """Run all optimizers to completion, excluding finished ones from later passes."""
    while running := {
        n: opt for n, opt in optimizers.items() if opt.outcome.status == "running"
    }:
        previous_steps = sum(opt.outcome.steps for opt in running.values())
        for n, metrics in space.step(
            {n: opt.move for n, opt in running.items()}
        ).items():
            running[n].outcome.passes += 1
            running[n].observe(metrics)
        if on_update and previous_steps < sum(
            opt.outcome.steps for opt in running.values()
        ):
            on_update()
