"""Unregularized logistic regression by gradient ascent with a fixed learning rate.

A naive implementation needs one pass over the data for each of thousands of small updates. Because
the updates vary smoothly, a whole window of them can be interpolated from a few. Those few are
solved for jointly, in passes that evaluate all of them at once (collocation at Chebyshev nodes). A
window is accepted only if its estimated error in every weight is below ``_TOLERANCE``; otherwise it
is shortened, down to a single update. The estimate includes an exact update between the nodes. The
optimizer needs only inner products, so it works the same for broadcast and sharded weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebvander
from pyspark.sql import DataFrame

from halfspace.sources.tables import create_local_table
from halfspace.training.blocks import BIAS_KEY, PassRequest, pack
from halfspace.training.minimize import minimize
from halfspace.training.problem import Problem
from halfspace.training.search import PassMetrics, Optimizer, State

_NUM_NODES = 18
_NUM_STIFF_DIRECTIONS = 2
_TOLERANCE = 3e-11
_MAX_CORRECTIONS = _NUM_NODES + 2
_MAX_WINDOW_LENGTH = 4096

_LIKELIHOOD_PROBLEM = Problem("logistic", classes=(1,), class_costs=(1.0,), bias=1.0)


class Schedule(NamedTuple):
    rate: float = 0.00005
    """Learning rate, capped at ``4 / sum(|x|^2)`` to keep training stable on large inputs."""
    tolerance: float = 0.0001
    """Training stops after the first update whose norm is below this value."""
    max_updates: int = 1999


class AscentResult(NamedTuple):
    weights: DataFrame
    """Columns ``idx`` and ``w``; index 0 is the bias feature."""
    n_updates: int
    converged: bool


def run_gradient_ascent(
    instances: DataFrame, schedule: Schedule = Schedule()
) -> AscentResult:
    """Maximize the likelihood of ``label > 0``, starting from zero weights."""
    spark = instances.sparkSession
    train_df = instances.selectExpr(
        "0 AS group", "0 AS fold", "IF(label > 0, 1D, -1D) AS label", "features"
    )
    [(n_entries, sum_squares)] = train_df.selectExpr(
        "sum(size(features) + 1)",
        "sum(aggregate(features.val, 1D, (total, v) -> total + v * v))",
    ).collect()
    if not n_entries:
        return AscentResult(
            create_local_table(spark, [], "idx BIGINT, w DOUBLE"), 0, True
        )
    schedule = schedule._replace(rate=min(schedule.rate, 4 / sum_squares))
    optimizer = WindowedAscent(schedule)
    solution = minimize(pack(train_df, n_entries, constant=True), [optimizer])
    weights = solution.selectExpr(f"IF(key = {BIAS_KEY}, 0, key) AS idx", "w")
    return AscentResult(
        weights, optimizer.outcome.steps, optimizer.outcome.status == "converged"
    )


class _UpdateWindow(NamedTuple):
    """Interpolation matrices for a window of consecutive updates."""

    mixing: np.ndarray
    """Maps the updates at the nodes to every update in the window."""
    elapsed: np.ndarray
    """Maps the updates at the nodes to the cumulative update before each node and test point."""
    checks: np.ndarray
    """Maps the exact updates at those points to interpolation error estimates."""

    @classmethod
    def of(cls, length: int) -> _UpdateWindow:
        if length <= _NUM_NODES:
            return cls(np.eye(length), np.tri(length, k=-1), np.zeros((0, length)))
        positions = (length - 1) * (1 - np.cos(np.linspace(0, np.pi, _NUM_NODES))) / 2
        nodes = np.unique(np.rint(positions).astype(int))
        widest_gap = np.diff(nodes).argmax()
        test_point = (nodes[widest_gap] + nodes[widest_gap + 1]) // 2
        polynomials = chebvander(np.linspace(-1, 1, length), len(nodes) - 1)
        to_coefficients = np.linalg.inv(polynomials[nodes])
        interpolation = _linear_combination(polynomials, to_coefficients)
        integration = (np.cumsum(interpolation, axis=0) - interpolation)[
            [*nodes, test_point]
        ]
        errors = np.array(
            [[*to_coefficients[-1], 0.0], [*interpolation[test_point], -1.0]]
        )
        return cls(
            interpolation,
            integration,
            errors * np.abs(np.cumsum(polynomials[:, -1])).max(),
        )


class _Sweep(NamedTuple):
    """Compare estimated updates with the exact updates at the resulting weights.

    Vectors are expressed as coefficients of the state's ``basis``. After the pass, the basis holds
    the estimates, their residuals, the directions, and their scaled Hessian-vector products.
    """

    rate: float
    elapsed: np.ndarray
    checks: np.ndarray
    advance: np.ndarray
    """The total weight update from a completed window."""
    updates: np.ndarray
    directions: np.ndarray

    @property
    def request(self) -> PassRequest:
        sizes = {"n_directions": len(self.directions), "n_points": len(self.elapsed)}
        return PassRequest(_LIKELIHOOD_PROBLEM, "sweep", **sizes)

    def apply(self, state: State) -> np.ndarray:
        if "basis" not in state:
            shape = _NUM_STIFF_DIRECTIONS, state["w"].size
            state["basis"] = np.random.default_rng(0).standard_normal(shape)
        state["w"] = state["w"] + _linear_combination([self.advance], state["basis"])
        state["updates"] = _linear_combination(self.updates, state["basis"])
        state["directions"] = _linear_combination(self.directions, state["basis"])
        points = state["w"] + _linear_combination(self.elapsed, state["updates"])
        return np.vstack([points, state["directions"]])

    def absorb(self, state: State, result: np.ndarray) -> tuple[np.ndarray, float]:
        updates = state.pop("updates")
        directions = state.pop("directions")
        scaled_gradients, hessian_products = np.split(
            self.rate * result, [len(self.elapsed)]
        )
        residuals = -scaled_gradients[: len(updates)] - updates
        basis = state["basis"] = np.vstack(
            [updates, residuals, directions, hessian_products]
        )
        error = np.abs(_linear_combination(self.checks, scaled_gradients)).max(
            initial=0.0
        )
        return np.einsum("ik,jk->ij", basis, basis).ravel(), error


class WindowedAscent(Optimizer):
    def __init__(self, schedule: Schedule):
        super().__init__(_LIKELIHOOD_PROBLEM)
        self.width = _NUM_NODES + 1 + _NUM_STIFF_DIRECTIONS
        self._schedule, self._verdict = schedule, None
        zeros = np.zeros(_NUM_STIFF_DIRECTIONS)
        self._begin(_NUM_NODES, zeros, zeros, np.eye(_NUM_STIFF_DIRECTIONS))

    def observe(self, metrics: PassMetrics) -> None:
        if self._verdict:
            self.outcome.status = self._verdict
            return
        interpolation, integration, _ = self._stretch
        (length, n_nodes), n_directions = interpolation.shape, len(self.move.directions)
        gram = metrics.sums.reshape(2 * (n_nodes + n_directions), -1)
        offsets = np.cumsum([n_nodes, n_nodes, n_directions])
        estimates, residuals, directions, products = np.split(
            np.eye(len(gram)), offsets
        )
        correction = _compute_damped_correction(
            residuals, directions, products, integration[:n_nodes], gram
        )
        updates, (_, directions) = estimates + correction, _whiten(
            products, products, gram
        )

        weight_deltas = np.vstack([integration, interpolation.sum(axis=0)]) @ correction
        prev_shift = self._shifts[-1]
        shift = _lengths(weight_deltas, gram).max()
        self._shifts.append(shift)
        # Corrections shrink geometrically, so estimate the remaining error as the series' tail.
        error = (
            shift * shift / (prev_shift - shift) if shift < prev_shift / 2 else shift
        )
        if error > _TOLERANCE and len(self._shifts) <= _MAX_CORRECTIONS:
            zeros = np.zeros(len(gram))
            self.move = self.move._replace(
                advance=zeros, updates=updates, directions=directions
            )
        elif (error := max(error, metrics.peak)) > _TOLERANCE and length > 1:
            self._begin(length // 2, np.zeros(len(gram)), updates[0], directions)
        else:
            steps = _linear_combination(interpolation, updates)
            converged_indices = np.flatnonzero(
                _lengths(steps, gram) < self._schedule.tolerance
            )
            if len(converged_indices):
                steps, self._verdict = steps[: converged_indices[0] + 1], "converged"
            self.outcome.steps += len(steps)
            growth_factor = 4 if error < _TOLERANCE / 100 and length > _NUM_NODES else 2
            self._begin(
                growth_factor * length, steps.sum(axis=0), steps[-1], directions
            )

    def _begin(
        self,
        length: int,
        delta: np.ndarray,
        initial_guess: np.ndarray,
        directions: np.ndarray,
    ) -> None:
        """Start a new window. Once training has stopped, it only applies the final update."""
        remaining = self._schedule.max_updates - self.outcome.steps
        if remaining <= 0:
            self._verdict = self._verdict or "step_limit"
        self._stretch = _UpdateWindow.of(
            1 if self._verdict else min(length, remaining, _MAX_WINDOW_LENGTH)
        )
        interpolation, integration, checks = self._stretch
        updates, self._shifts = np.tile(initial_guess, (interpolation.shape[1], 1)), [
            0.0
        ]
        self.move = _Sweep(
            self._schedule.rate, integration, checks, delta, updates, directions
        )


def _compute_damped_correction(
    residuals: np.ndarray,
    directions: np.ndarray,
    hessian_products: np.ndarray,
    integration: np.ndarray,
    gram: np.ndarray,
) -> np.ndarray:
    """Compute the correction that makes the node updates consistent with their gradients.

    Along the few high-curvature directions, each update affects all later ones, so that coupling is
    solved as a linear system. Each pass refines those directions by one step of subspace iteration.
    """
    _, factor = _whiten(hessian_products, directions, gram)
    correction = residuals.copy()
    for curvature, direction in zip(*_whiten(factor, factor, gram)):
        projection = residuals @ gram @ direction
        damped = np.linalg.solve(
            np.eye(len(projection)) + curvature * integration, projection
        )
        correction += np.outer(damped - projection, direction)
    return correction


def _linear_combination(
    coefficients: np.ndarray | list, rows: np.ndarray
) -> np.ndarray:
    return np.einsum("ij,jk->ik", coefficients, rows)


def _lengths(rows: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.sqrt(np.abs(np.einsum("ij,ij->i", _linear_combination(rows, gram), rows)))


def _whiten(
    rows: np.ndarray, other_rows: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the inner product matrix's significant eigenvalues and the whitened ``rows``."""
    eigvals, eigvecs = np.linalg.eigh(rows @ gram @ other_rows.T)
    significant = eigvals > 1e-12 * eigvals.max(initial=0.0)
    return (
        eigvals[significant],
        (eigvecs[:, significant] / np.sqrt(eigvals[significant])).T @ rows,
    )
