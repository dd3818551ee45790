"""Build a model's optimization problems from its training options and class counts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from halfspace.operators.classes import build_binary_problems
from halfspace.options import TrainOptions
from halfspace.solvers import SOLVERS
from halfspace.training.losses import NONSMOOTH_LOSSES
from halfspace.training.problem import ALL_FEATURES, NO_FOLD, Problem, StopRule

HEADER_SCHEMA = """model_name STRING, solver INT, nr_class INT, class_labels ARRAY<INT>,
                   nr_feature BIGINT, bias DOUBLE, cost_c DOUBLE, tube_p DOUBLE"""


class Run(NamedTuple):
    """Training configuration for one model."""

    options: TrainOptions
    name: str = "model"
    classes: tuple[int, ...] | None = None
    """Class labels in model order; defaults to those in the training data."""
    held_out: int = NO_FOLD
    """Rows with this ``fold`` value are excluded from training."""
    group: int = 0
    """Only rows with this ``group`` value are used for training."""
    stop: StopRule | None = None
    """Overrides the stopping rule derived from the options."""
    max_steps: int = 1000
    min_features: int = 0
    damping: float = 0.0
    """Down-weights large-norm rows for a warm start; see ``Problem``."""
    max_features: int = ALL_FEATURES
    rounding: float = 0.0
    """Fixed Huber smoothing width, used instead of the decreasing smoothing schedule."""


class Stratum(NamedTuple):
    """Summary statistics for the instances of one group, fold and class."""

    group: int
    fold: int
    label: int | None
    n_rows: int
    n_entries: int
    max_idx: int
    label_mass: float
    first: tuple | None
    """Sort key of the earliest instance, if classes are ordered by first appearance."""
    n_measured: int = 0
    log_norms: float = 0.0
    """The sum of the logarithms of ``n_measured`` nonzero row norms."""


class Header(NamedTuple):
    model_name: str
    solver: int
    nr_class: int
    class_labels: list[int]
    nr_feature: int
    bias: float
    cost_c: float
    tube_p: float

    @property
    def bias_idx(self) -> int | None:
        return self.nr_feature + 1 if self.bias >= 0 else None


class ModelSpec(NamedTuple):
    header: Header
    n_rows: int
    problems: list[Problem]
    """In the order of the model's weight vectors; empty if there are no rows."""


def build_model_spec(run: Run, strata: Sequence[Stratum]) -> ModelSpec:
    """Build a run's model header and optimization problems from the strata of its group."""
    options = run.options
    solver = SOLVERS[run.options.solver]
    train_strata = [stratum for stratum in strata if stratum.fold != run.held_out]
    class_counts = Counter()
    for stratum in train_strata:
        class_counts[stratum.label] += stratum.n_rows
    n_rows = class_counts.total()
    classes = (
        [] if solver.regression else list(run.classes or _order_classes(train_strata))
    )
    header = Header(
        run.name,
        solver.code,
        2 if solver.regression else len(classes),
        classes,
        min(
            max([run.min_features, *(stratum.max_idx for stratum in strata)]),
            run.max_features,
        ),
        options.bias,
        options.cost_c,
        options.tube_p,
    )

    def build_problem(minority_fraction: float = 1.0, **kwargs: object) -> Problem:
        if solver.loss in NONSMOOTH_LOSSES:
            stop_rule = StopRule(gap_ratio=options.tolerance)
        else:
            stop_rule = StopRule(gradient_ratio=options.tolerance * minority_fraction)
        common_kwargs = {
            "held_out": run.held_out,
            "group": run.group,
            "max_steps": run.max_steps,
        }
        if n_measured := sum(stratum.n_measured for stratum in train_strata):
            row_scale = math.exp(
                sum(stratum.log_norms for stratum in train_strata) / n_measured
            )
            common_kwargs.update(row_scale=row_scale, damping=run.damping)
        common_kwargs.update(max_features=run.max_features, rounding=run.rounding)
        loss = "huber" if run.rounding else solver.loss
        bias = max(options.bias, 0.0)
        return Problem(
            loss, run.stop or stop_rule, solver.l1, bias=bias, **common_kwargs, **kwargs
        )

    if not n_rows:
        problems = []
    elif solver.regression:
        label_scale = (
            sum(stratum.label_mass for stratum in train_strata) / n_rows or 1.0
        )
        problems = [
            build_problem(
                cost=options.cost_c, tube=options.tube_p, label_scale=label_scale
            )
        ]
    elif solver.loss == "joint":
        class_costs = tuple(map(options.class_cost, classes))
        problems = [
            build_problem(classes=tuple(classes), class_costs=class_costs, cost=0.0)
        ]
    else:
        problems = [
            build_problem(
                max(min(class_counts[label], n_rows - class_counts[label]), 1) / n_rows,
                classes=(label,),
                class_costs=(positive_cost,),
                cost=negative_cost,
            )
            for label, positive_cost, negative_cost in build_binary_problems(
                classes, options
            )
        ]
    return ModelSpec(header, n_rows, problems)


def _order_classes(strata: Sequence[Stratum]) -> list[int]:
    if any(stratum.first is None for stratum in strata):
        return sorted({stratum.label for stratum in strata})
    ordered_labels = list(
        dict.fromkeys(s.label for s in sorted(strata, key=lambda s: s.first))
    )
    return [1, -1] if ordered_labels == [-1, 1] else ordered_labels
