"""Limited-memory BFGS (L-BFGS) for all objectives, using one pass over the data per step.

The two-loop recursion runs on the Gram matrix of the history (Chen, Wang and Zhou, 2014), so the
search is vector-free. An L1 penalty is handled orthant-wise (Andrew and Gao, 2007), which leaves
inactive weights at exactly zero. Nonsmooth losses use a decreasing smoothing parameter
(Nesterov, 2005) until the duality gap of the exact objective is small enough.

The initial Hessian estimate is a diagonal plus the outer product of the mean instance. That has the
effect of scaling and centring the features without changing the objective.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from halfspace.training.blocks import PassRequest, Totals
from halfspace.training.losses import NONSMOOTH_LOSSES, estimate_curvature
from halfspace.training.problem import Problem, Step
from halfspace.training.search import (
    NOISE_TOLERANCE,
    PassMetrics,
    Optimizer,
    State,
    dot,
)

_HISTORY_SIZE = 10
_HISTORY_SLOTS = _HISTORY_SIZE + 1
_GRADIENT_ROW = 2 * _HISTORY_SLOTS
_BASIS_ROWS = _GRADIENT_ROW + 1

# Features are scaled by a power of their curvature. The full Jacobi power of -1/2 overweights rare
# features and needs more passes on sparse text-like data.
_SCALING_POWER = -0.45
_SUFFICIENT_DECREASE = 1e-4
_SMOOTHING_DECAY = 0.3
_STEP_GROWTH_FACTOR = 5.0


class _Sums(NamedTuple):
    penalty: float
    gradient_size: float
    n_nonzero: float
    squared_length: float
    slope_before: float
    slope_after: float
    weights_dot_loss_gradient: float
    dual_dot_dual: float
    dual_dot_change: float
    change_dot_change: float
    mean_dot_mean: float
    diagonal_along_mean: float


class _QuasiNewtonMove(NamedTuple):
    """An evaluation of the trial point ``w + step * direction``.

    The state's ``basis`` holds the step history, the corresponding gradient differences and the
    latest gradient, all in scaled coordinates. Its ``dual`` is the loss gradient of the best dual
    point so far.
    """

    request: PassRequest
    slot: int = 0
    """Row of the basis that stores this trial's step."""
    step: float = 0.0
    advance: bool = False
    """Whether the previous trial becomes the current point."""
    mix: np.ndarray | None = None
    """New search direction: basis coefficients, then one mean-instance coefficient per vector."""
    blend: float = 0.0
    """Interpolation weight for moving the dual point toward that of the previous trial."""

    def apply(self, state: State) -> np.ndarray:
        l1 = self.request.problem.l1
        if self.blend:
            state["dual"] = state["dual"] + self.blend * (
                state["loss_gradient"] - state["dual"]
            )
        if self.advance:
            state["w"] = state["trial"]
            state["gradient"] = self._smooth_gradient(state)
        w = state["w"]
        if self.mix is not None:
            direction = np.einsum("r,rvi->vi", self.mix[:_BASIS_ROWS], state["basis"])
            direction = (
                direction + np.outer(self.mix[_BASIS_ROWS:], state["mean"])
            ) * state["scale"]
            if l1:
                direction *= (w != 0) | (
                    direction * _min_norm_subgradient(w, state["gradient"]) < 0
                )
            state["direction"] = direction
        trial = w + self.step * state["direction"] if self.step else w
        state["trial"] = np.where(trial * w < 0, 0.0, trial) if l1 else trial
        return state["trial"]

    def absorb(self, state: State, pass_result: np.ndarray) -> tuple[np.ndarray, float]:
        l1 = self.request.problem.l1
        w = state["w"]
        trial = state["trial"]
        loss_gradient = state["loss_gradient"] = pass_result[: len(w)]
        gradient = self._smooth_gradient(state)
        if self.request.kind == "start":
            diagonal = 1.0 + estimate_curvature(self.request.problem) * pass_result[-1]
            scale = diagonal**_SCALING_POWER
            state.update(
                scale=scale, mean=pass_result[-2] * scale, diagonal=diagonal * scale**2
            )
            state.update(
                basis=np.zeros((_BASIS_ROWS, *w.shape)),
                gram=np.zeros((_BASIS_ROWS, _BASIS_ROWS)),
            )
            state.update(gradient=gradient, dual=np.zeros_like(w))
        subgrad = (
            _min_norm_subgradient(w, state["gradient"]) if l1 else state["gradient"]
        )
        trial_subgrad = _min_norm_subgradient(trial, gradient) if l1 else gradient

        basis = state["basis"]
        gram = state["gram"]
        scale = state["scale"]
        delta_w = trial - w
        updated_rows = [self.slot, _HISTORY_SLOTS + self.slot, _GRADIENT_ROW]
        basis[updated_rows] = (
            delta_w / scale,
            (gradient - state["gradient"]) * scale,
            trial_subgrad * scale,
        )
        # Under an L1 penalty only free variables contribute, and that set changes between steps.
        free_idx = (
            np.flatnonzero((trial != 0) | (trial_subgrad != 0)) if l1 else slice(None)
        )
        basis = basis[..., free_idx]
        mean = state["mean"][free_idx]
        stale_rows = slice(None) if l1 else updated_rows
        gram[stale_rows] = np.einsum("svi,rvi->sr", basis[stale_rows], basis)
        gram[:, stale_rows] = gram[stale_rows].T

        dual = state["dual"]
        delta_dual = loss_gradient - state["dual"]
        sums = _Sums(
            np.abs(trial).sum() if l1 else dot(trial, trial) / 2,
            np.abs(trial_subgrad).sum() if l1 else dot(trial_subgrad, trial_subgrad),
            np.count_nonzero(trial),
            dot(delta_w, delta_w),
            dot(subgrad, delta_w),
            dot(trial_subgrad, delta_w),
            dot(trial, loss_gradient),
            dot(dual, dual),
            dot(dual, delta_dual),
            dot(delta_dual, delta_dual),
            np.sum(mean**2),
            np.sum(mean**2 * state["diagonal"][free_idx]),
        )
        inner_products = np.hstack([gram, np.einsum("rvi,i->rv", basis, mean)])
        return np.append(sums, inner_products), np.abs(loss_gradient).max(initial=0.0)

    def _smooth_gradient(self, state: State) -> np.ndarray:
        if self.request.problem.l1:
            return state["loss_gradient"]
        return state["loss_gradient"] + state["trial"]


class QuasiNewton(Optimizer):
    def __init__(self, problem: Problem):
        super().__init__(problem)
        self.move = _QuasiNewtonMove(
            PassRequest(problem, "start", smoothing=2.0 * problem.label_scale)
        )
        self._value = math.inf
        self._dual_terms = 0.0
        self._slots: list[int] = []

    def observe(self, metrics: PassMetrics) -> None:
        move = self.move
        outcome = self.outcome
        totals = metrics.totals
        sums = _Sums(*metrics.sums[: len(_Sums._fields)].tolist())
        gram = metrics.sums[len(sums) :].reshape(_BASIS_ROWS, -1)
        request = move.request._replace(kind="gradient")
        dual_step = self._raise_bound(metrics, sums)
        smoothed_objective = sums.penalty + totals.smoothed_loss
        reduction = self._value - smoothed_objective
        prev_stats = (outcome.objective, outcome.gradient_norm)

        accepted = not move.step or self._is_progress(reduction, sums)
        if accepted:
            gradient_norm = (
                sums.gradient_size if self.problem.l1 else math.sqrt(sums.gradient_size)
            )
            self._value = smoothed_objective
            self._accept(
                metrics,
                sums.penalty,
                gradient_norm,
                sums.n_nonzero,
                moved=move.step > 0,
            )
            if move.step:
                self._slots = [*self._slots, move.slot][-_HISTORY_SIZE:]
            self.move = self._from_new_point(request, totals, sums, gram)._replace(
                blend=dual_step
            )
        else:
            self._reject()
            self.move = _QuasiNewtonMove(
                request,
                move.slot,
                move.step * _compute_backtrack_factor(reduction, sums),
                blend=dual_step,
            )
        if move.step:
            reductions = prev_stats[0] - sums.penalty - totals.loss, -sums.slope_before
            step_norm = math.sqrt(sums.squared_length)
            outcome.log.append(
                Step(
                    *prev_stats,
                    None,
                    step_norm,
                    *reductions,
                    None,
                    accepted,
                    outcome.gradient_norm,
                )
            )

    def _is_progress(self, reduction: float, sums: _Sums) -> bool:
        """Check the Armijo condition, using the mean slope when round-off hides the reduction."""
        if abs(reduction) <= NOISE_TOLERANCE * self._value:
            reduction = -(sums.slope_before + sums.slope_after) / 2
        return reduction >= -_SUFFICIENT_DECREASE * sums.slope_before > 0

    def _from_new_point(
        self, request: PassRequest, totals: Totals, sums: _Sums, gram: np.ndarray
    ) -> _QuasiNewtonMove:
        """Reduce smoothing if it causes most of the duality gap; otherwise take an L-BFGS step."""
        slot = min(set(range(_HISTORY_SLOTS)) - set(self._slots))
        smoothing_gap = totals.loss - totals.dual_terms - sums.weights_dot_loss_gradient
        if (
            self.problem.loss in NONSMOOTH_LOSSES
            and smoothing_gap > self.outcome.gap / 2 > 0
        ):
            next_request = request._replace(
                smoothing=_SMOOTHING_DECAY * request.smoothing
            )
            return _QuasiNewtonMove(next_request, slot, advance=True)
        step_size = min(_STEP_GROWTH_FACTOR * (self.move.step or 1.0), 1.0)
        return _QuasiNewtonMove(
            request,
            slot,
            step_size,
            advance=True,
            mix=self._direction(totals, sums, gram),
        )

    def _direction(self, totals: Totals, sums: _Sums, gram: np.ndarray) -> np.ndarray:
        curvature_pairs = [
            (s, y)
            for s, y in ((slot, _HISTORY_SLOTS + slot) for slot in self._slots)
            if gram[s, y] > 1e-10 * math.sqrt(gram[s, s] * gram[y, y])
        ]
        coeffs, alphas = np.zeros(gram.shape[1]), {}
        coeffs[_GRADIENT_ROW] = -1.0
        for s, y in reversed(curvature_pairs):
            alphas[s] = gram[s] @ coeffs / gram[s, y]
            coeffs[y] -= alphas[s]
        # Apply the inverse of the initial Hessian estimate using the Sherman-Morrison formula.
        rank_one_weight = (
            estimate_curvature(self.problem) * sums.mean_dot_mean / totals.cost
        )
        correction = rank_one_weight / (
            sums.diagonal_along_mean + rank_one_weight * sums.mean_dot_mean or 1.0
        )
        basis_dot_mean = gram[:, _BASIS_ROWS:]
        coeffs[_BASIS_ROWS:] = -correction * (coeffs[:_BASIS_ROWS] @ basis_dot_mean)
        if curvature_pairs:
            s, y = curvature_pairs[-1]
            centred_yy = gram[y, y] - correction * (
                basis_dot_mean[y] @ basis_dot_mean[y]
            )
            coeffs *= gram[s, y] / max(centred_yy, 1e-12 * gram[y, y])
        elif (predicted_reduction := -(gram[_GRADIENT_ROW] @ coeffs)) > self._value:
            coeffs *= self._value / predicted_reduction
        for s, y in curvature_pairs:
            coeffs[s] += alphas[s] - gram[y] @ coeffs / gram[s, y]
        return coeffs

    def _raise_bound(self, metrics: PassMetrics, sums: _Sums) -> float:
        """Tighten the dual bound with this pass's loss derivatives and return the next ``blend``.

        Under an L1 penalty the derivatives are scaled down to be dual feasible. Otherwise they are
        averaged with the best dual point so far, which damps oscillation between steps.
        """
        dual_step, totals = 0.0, metrics.totals
        if self.problem.l1:
            dual_bound = totals.dual_terms / max(metrics.peak, 1.0)
        else:
            dual_slope = totals.dual_terms - self._dual_terms - sums.dual_dot_change
            if dual_slope > 0:
                dual_step = dual_slope / max(sums.change_dot_change, dual_slope)
                self._dual_terms += dual_step * (totals.dual_terms - self._dual_terms)
            delta_norm_sq = dual_step * (
                2 * sums.dual_dot_change + dual_step * sums.change_dot_change
            )
            dual_bound = self._dual_terms - (sums.dual_dot_dual + delta_norm_sq) / 2
        self.outcome.dual_objective = max(self.outcome.dual_objective, dual_bound)
        return dual_step


def _compute_backtrack_factor(reduction: float, sums: _Sums) -> float:
    """Return the shrink factor for a rejected step, using safeguarded quadratic interpolation."""
    curvature = -reduction - sums.slope_before
    return (
        min(max(-sums.slope_before / (2 * curvature), 0.1), 0.5)
        if curvature > 0
        else 0.5
    )


def _min_norm_subgradient(w: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    return gradient + np.where(w != 0, np.sign(w), -np.clip(gradient, -1.0, 1.0))
