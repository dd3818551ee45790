"""Trust-region Newton method for smooth objectives (Nocedal and Wright, 2006, ch. 4 and 7).

Each step is computed by Steihaug's truncated conjugate gradient (CG) method with a diagonal
preconditioner. A CG iteration costs one pass, because all its inner products are computed together.
The method makes few but large updates and needs no history, which suits jobs that checkpoint after
every update.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from halfspace.training.blocks import PassRequest
from halfspace.training.losses import NONSMOOTH_LOSSES
from halfspace.training.problem import Problem, Step
from halfspace.training.search import (
    NOISE_TOLERANCE,
    PassMetrics,
    Optimizer,
    State,
    dot,
)

_INNER_TOLERANCE = 0.1
_MAX_INNER_STEPS = 250
_ACCEPTANCE_RATIO = 1e-4
_PRECONDITIONER_POWER = -0.75


class _InnerProducts(NamedTuple):
    """Inner products of the step s, residual r, direction d and Hessian-vector product q = H d."""

    ss: float
    sd: float
    dd: float
    dq: float
    rd: float
    rr: float
    rq: float
    qq: float
    scaled_rr: float
    scaled_rq: float
    scaled_qq: float


class _NewtonMove(NamedTuple):
    """A CG update followed by either a Hessian-vector product or a trial point evaluation."""

    request: PassRequest
    advance: bool = False
    """Whether the previous trial becomes the current point."""
    length: float | None = None
    """Step size along the CG direction; None starts a new Newton step."""
    carry: float = 0.0
    """Coefficient of the previous direction in the new one (beta in CG)."""

    def apply(self, state: State) -> np.ndarray:
        if self.request.kind == "start":
            state["trial"] = state["w"]
            return state["w"]
        if self.advance:
            state.update(w=state["trial"], gradient=state["trial_gradient"])
        if self.length is None:
            zeros = np.zeros_like(state["w"])
            state.update(step=zeros, direction=zeros, residual=-state["gradient"])
        else:
            state["step"] = state["step"] + self.length * state["direction"]
            state["residual"] = state["residual"] - self.length * state["image"]
        if self.request.kind == "gradient":
            state["trial"] = state["w"] + state["step"]
            return state["trial"]
        state["direction"] = (
            state["residual"] * state["scale"] + self.carry * state["direction"]
        )
        return np.vstack([state["w"], state["direction"]])

    def absorb(self, state: State, pass_result: np.ndarray) -> tuple[np.ndarray, float]:
        if self.request.kind == "product":
            s = state["step"]
            r = state["residual"]
            d = state["direction"]
            scale = state["scale"]
            q = state["image"] = pass_result + d
            pairs = [(s, s), (s, d), (d, d), (d, q), (r, d), (r, r), (r, q), (q, q)]
            pairs += [(r * scale, r), (r * scale, q), (q * scale, q)]
            return np.array([dot(*pair) for pair in pairs]), 0.0
        if self.request.kind == "start":
            state["scale"] = (1.0 + pass_result[-1]) ** _PRECONDITIONER_POWER
        trial = state["trial"]
        loss_gradient = pass_result[:1]
        gradient = state["trial_gradient"] = loss_gradient + trial
        squared_norms = [
            dot(vector, vector) for vector in (trial, gradient, loss_gradient)
        ]
        mean_slope = (
            dot(state.get("gradient", gradient) + gradient, trial - state["w"]) / 2
        )
        return np.array([*squared_norms, np.count_nonzero(trial), mean_slope]), 0.0


class TrustRegionNewton(Optimizer):
    def __init__(self, problem: Problem):
        if not self.applies_to(problem):
            raise ValueError("Newton steps need a smooth loss and an L2 penalty")
        super().__init__(problem)
        self.move = _NewtonMove(PassRequest(problem, "start"))
        self._radius = 0.0
        self._inner_steps = 0
        self._predicted_drop = 0.0
        self._step_length = 0.0

    @staticmethod
    def applies_to(problem: Problem) -> bool:
        return not problem.l1 and problem.loss not in NONSMOOTH_LOSSES

    def observe(self, metrics: PassMetrics) -> None:
        if self.move.request.kind == "product":
            self.move = self._inner_step(_InnerProducts(*metrics.sums.tolist()))
            return
        weight_norm_sq, gradient_norm_sq, dual_norm_sq, n_nonzero, mean_slope = (
            metrics.sums.tolist()
        )
        trial_stats = (
            metrics,
            weight_norm_sq / 2,
            math.sqrt(gradient_norm_sq),
            n_nonzero,
        )
        dual_bound = metrics.totals.dual_terms - dual_norm_sq / 2
        self.outcome.dual_objective = max(self.outcome.dual_objective, dual_bound)
        if self.move.request.kind == "start":
            self._accept(*trial_stats, moved=False)
            self._radius = self.outcome.next_radius or self.outcome.gradient_norm
        else:
            self._assess(*trial_stats, mean_slope)
        self.outcome.next_radius = self._radius
        self._inner_steps, self._predicted_drop = 0, 0.0
        self.move = _NewtonMove(
            PassRequest(self.problem, "product"), advance=self.best == "trial"
        )

    def _inner_step(self, dots: _InnerProducts) -> _NewtonMove:
        slack = max(self._radius**2 - dots.ss, 0.0)
        step_to_boundary = (math.sqrt(dots.sd**2 + dots.dd * slack) - dots.sd) / dots.dd
        step_size = min(dots.rd / dots.dq, step_to_boundary)
        self._inner_steps += 1
        self._predicted_drop += step_size * (dots.rd - step_size * dots.dq / 2)
        step_norm = math.sqrt(dots.ss + step_size * (2 * dots.sd + step_size * dots.dd))
        self._step_length = min(step_norm, self._radius)

        next_rr = dots.rr - step_size * (2 * dots.rq - step_size * dots.qq)
        converged = next_rr <= (_INNER_TOLERANCE * self.outcome.gradient_norm) ** 2
        if (
            converged
            or step_size == step_to_boundary
            or self._inner_steps >= _MAX_INNER_STEPS
        ):
            return _NewtonMove(PassRequest(self.problem, "gradient"), length=step_size)
        next_scaled_rr = dots.scaled_rr - step_size * (
            2 * dots.scaled_rq - step_size * dots.scaled_qq
        )
        return _NewtonMove(
            self.move.request, length=step_size, carry=next_scaled_rr / dots.scaled_rr
        )

    def _assess(
        self,
        metrics: PassMetrics,
        penalty: float,
        gradient_norm: float,
        n_nonzero: float,
        mean_slope: float,
    ) -> None:
        outcome = self.outcome
        prev_stats = (
            outcome.objective,
            outcome.gradient_norm,
            self._radius,
            self._step_length,
        )
        reduction = outcome.objective - penalty - metrics.totals.loss
        predicted_reduction = self._predicted_drop
        if (
            max(abs(reduction), predicted_reduction)
            <= NOISE_TOLERANCE * outcome.objective
        ):
            # Use the mean slope when round-off hides the reduction, as with very large row norms.
            reduction = -mean_slope
        accepted = reduction > _ACCEPTANCE_RATIO * predicted_reduction
        if accepted:
            self._accept(metrics, penalty, gradient_norm, n_nonzero, moved=True)
        else:
            self._reject()
        outcome.log.append(
            Step(
                *prev_stats,
                reduction,
                predicted_reduction,
                self._inner_steps,
                accepted,
                outcome.gradient_norm,
            )
        )
        if reduction > 0.75 * predicted_reduction:
            self._radius = max(self._radius, 2 * self._step_length)
        elif not reduction >= 0.25 * predicted_reduction:
            self._radius = self._step_length / 4
        stalled = (
            not accepted
            and predicted_reduction <= NOISE_TOLERANCE**2 * outcome.objective
        )
        if outcome.status == "running" and stalled:
            outcome.status = "stalled"
