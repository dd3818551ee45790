"""Optimization problem definitions, stopping criteria and results."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import NamedTuple

NO_FOLD = -1
ALL_FEATURES = 2**63 - 1


class Step(NamedTuple):
    """Log entry for an attempted update. ``objective`` and ``gradient_norm`` are pre-update."""

    objective: float
    gradient_norm: float
    radius: float | None
    step_length: float
    actual_drop: float
    predicted_drop: float
    cg_steps: int | None
    accepted: bool
    gradient_norm_after: float


@dataclass
class Outcome:
    """Training status and metrics at the current weights of one problem."""

    status: str = "running"
    """``converged``, ``step_limit`` or ``stalled`` once training has ended."""
    steps: int = 0
    passes: int = 0
    start_objective: float = math.nan
    start_gradient_norm: float = math.nan
    objective: float = math.inf
    gradient_norm: float = math.inf
    """Euclidean norm, or under an L1 penalty the sum of the optimality violations."""
    dual_objective: float = 0.0
    """A guaranteed lower bound on the optimal objective value."""
    n_support: int = 0
    n_nonzero: int = 0
    next_radius: float | None = None
    """Trust-region radius for the next step, if the optimizer uses one."""
    log: list[Step] = field(default_factory=list)

    @property
    def gap(self) -> float:
        """The duality gap, which bounds suboptimality up to floating-point error."""
        return self.objective * (1 - 1e-13) - self.dual_objective


class StopRule(NamedTuple):
    """Convergence criteria; all that are set must hold."""

    gradient_ratio: float | None = None
    """Maximum gradient norm, relative to the norm at zero weights."""
    gradient_norm: float | None = None
    """Absolute tolerance on the gradient norm."""
    gap_ratio: float | None = None
    """Maximum duality gap, relative to the dual objective."""
    remaining_share: float | None = None
    """Maximum duality gap, relative to the largest possible reduction from zero weights."""

    def is_met(self, outcome: Outcome) -> bool:
        criteria = (
            (self.gradient_ratio, outcome.gradient_norm, outcome.start_gradient_norm),
            (self.gradient_norm, outcome.gradient_norm, 1.0),
            (self.gap_ratio, outcome.gap, outcome.dual_objective),
            (
                self.remaining_share,
                outcome.gap,
                outcome.start_objective - outcome.dual_objective,
            ),
        )
        return all(
            value <= tol * scale for tol, value, scale in criteria if tol is not None
        )


class Problem(NamedTuple):
    """A minimization problem with objective ``penalty(w) + sum(cost * loss(w . x))``.

    Multiple problems share each pass over the data. They may differ in positive class, costs,
    loss, held-out fold or the group of rows they train on.
    """

    loss: str
    stop: StopRule = StopRule()
    l1: bool = False
    classes: tuple[int, ...] = ()
    """The positive label; all labels for the joint loss; empty for regression."""
    class_costs: tuple[float, ...] = ()
    cost: float = 1.0
    """Cost of the rows whose label is not in ``classes``."""
    tube: float = 0.0
    bias: float = 0.0
    """Value of the constant feature; 0 keeps its weight at zero."""
    label_scale: float = 1.0
    held_out: int = NO_FOLD
    group: int = 0
    max_steps: int = 1000
    row_scale: float | None = None
    """Typical row norm. If set, rows with much larger norms are treated as outliers."""
    damping: float = 0.0
    """The cost of an outlier row is divided by its excess norm raised to this power."""
    max_features: int = ALL_FEATURES
    """Features with a higher index are ignored."""
    rounding: float = 0.0
    """Width of the quadratic region of the ``huber`` loss, which is linear beyond it."""

    @property
    def n_vectors(self) -> int:
        return max(len(self.classes), 1)
