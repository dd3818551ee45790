"""Dual solutions of support vector problems, with one Lagrange multiplier per instance."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.functions.vectors import with_bias
from halfspace.models import Models
from halfspace.operators.scoring import Scorer
from halfspace.options import TrainOptions
from halfspace.plans.workspace import materialize
from halfspace.solvers import SOLVERS
from halfspace.sources.tables import create_local_table
from halfspace.training.fit import FitResult, TrainingProgress, fit_many
from halfspace.training.losses import NONSMOOTH_LOSSES
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.problem import StopRule
from halfspace.training.runs import Run

DUAL_SOLVERS = (1, 3, 12, 13)

_ROW_NORM_SQL = "sqrt(aggregate(features.val, 0D, (total, v) -> total + v * v))"
_ROUNDING_FRACTION = 0.8
_MAX_QUASI_NEWTON_STEPS = 100


class RowNormStats(NamedTuple):
    """Maximum, mean and geometric mean of the instances' L2 norms."""

    longest: float
    mean: float
    typical: float


class DualSolution(NamedTuple):
    multipliers: DataFrame
    model: Models
    """The sum of the instances, weighted by their multipliers."""
    report: DataFrame


def build_continuation_runs(run: Run, norm_ratio: float) -> list[Run]:
    """Return any damped warm-start runs needed, followed by ``run`` with no step limit.

    ``norm_ratio`` is the maximum row norm divided by the geometric mean. A row with a very large
    norm blocks every step that crosses its margin. Damping its cost at first lets the optimizer
    approach from the side where the margin is violated and the row contributes to the Hessian.
    """
    n_damped = int(math.log(max(norm_ratio / 8, 1), 3))
    damped_runs = (
        run._replace(damping=2 * n / n_damped, max_steps=100)
        for n in range(n_damped, 0, -1)
    )
    return [*damped_runs, run._replace(max_steps=sys.maxsize)]


def solve_dual(
    instances: DataFrame, key_cols: Sequence[str], cost_c: float = 1.0, eps: float = 0.1
) -> DualSolution:
    """Solve the dual for labels 1 and -1 until its projected gradients differ by at most ``eps``.

    Weights w with primal gradient g give ``alpha = 2 C max(0, 1 - label * w . x)``. No projected
    gradient at that point exceeds ``|g| * |x|`` in magnitude, so training until g is small enough
    solves the dual without storing a multiplier per row between passes. The multipliers DataFrame
    contains ``key_cols``, ``alpha`` and ``is_support``.
    """
    norm_exprs = f"max({_ROW_NORM_SQL})", f"exp(avg(ln({_ROW_NORM_SQL})))"
    [(max_norm, geomean_norm)] = instances.selectExpr(*norm_exprs).take(1)
    stop_rule = StopRule(gradient_norm=eps / 2 / (max_norm or 1.0))
    run = Run(
        TrainOptions(solver=1, cost_c=cost_c, eps=eps), classes=(1, -1), stop=stop_rule
    )
    stages = build_continuation_runs(run, max_norm / geomean_norm if max_norm else 1.0)
    fit_result = _fit_in_stages(instances, [[stage] for stage in stages])

    scored_df = Scorer(fit_result.models).score_all(instances)
    alpha = F.expr(f"2 * {cost_c}D * greatest(1 - label * z[0], 0D) AS alpha")
    weighted_df = materialize(
        scored_df.select(*key_cols, "model_name", "label", "features", alpha)
    )
    weights_df = (
        weighted_df.selectExpr(
            "model_name", "alpha * label AS factor", "inline(features)"
        )
        .groupBy("model_name", F.lit(0).alias("class_pos"), "idx")
        .agg(F.expr("sum(factor * val) AS w"))
    )
    report_df = fit_result.report().selectExpr(
        "model_name",
        "status",
        "objective - pow(gradient_norm, 2) / 2 AS dual_objective",
        "n_support",
    )
    return DualSolution(
        weighted_df.selectExpr(*key_cols, "alpha", "alpha > 0 AS is_support"),
        Models(fit_result.models.headers, weights_df),
        report_df,
    )


def build_dual_stages(
    run: Run, norm_stats: RowNormStats, mean_violation: float
) -> list[Run]:
    """Build smooth primal runs, the last of which gives multipliers within the run's ``eps``.

    An instance's KKT violation is the maximum rate at which a feasible change of its multiplier
    increases the dual objective. Multipliers recovered from weights with gradient g have violations
    of at most ``|g| * |x|``, plus the smoothing width for a nonsmooth loss. The tolerance is
    ``eps`` per instance for classification. For regression it applies to the mean, and is ``eps``
    times the ``mean_violation`` at zero.
    """
    options = run.options
    tolerance = options.eps * (mean_violation or 1.0)
    huber_width = (
        _ROUNDING_FRACTION * tolerance
        if SOLVERS[options.solver].loss in NONSMOOTH_LOSSES
        else 0.0
    )
    row_norm = (norm_stats.mean if options.regression else norm_stats.longest) + max(
        options.bias, 0.0
    )
    stop_rule = StopRule(
        gradient_norm=0.99 * (tolerance - huber_width) / (row_norm or 1.0)
    )
    return build_continuation_runs(
        run._replace(stop=stop_rule, rounding=huber_width),
        norm_stats.longest / norm_stats.typical,
    )


def solve_duals(
    instances: DataFrame, key_cols: Sequence[str], runs: Sequence[Run]
) -> DualSolution:
    """Solve the duals of several classifiers with labels 1 and -1, or of several regressions.

    Returns each instance's signed ``multiplier`` per ``model_name``, the models
    ``sum(multiplier * x)``, and a report of their ``dual_value`` and ``n_support``.
    """
    is_regression = runs[0].options.regression
    norm_exprs = (
        f"max({_ROW_NORM_SQL})",
        f"avg({_ROW_NORM_SQL})",
        f"exp(avg(ln({_ROW_NORM_SQL})))",
    )
    tubes = [run.options.tube_p if is_regression else 0.0 for run in runs]
    violation_exprs = (f"avg(greatest(abs(label) - {tube}D, 0D))" for tube in tubes)
    [(max_norm, mean_norm, geomean_norm, *violations)] = instances.selectExpr(
        *norm_exprs, *violation_exprs
    ).take(1)
    norm_stats = RowNormStats(max_norm or 0.0, mean_norm or 0.0, geomean_norm or 1.0)
    stages_per_run = [
        build_dual_stages(run, norm_stats, violation)
        for run, violation in zip(runs, violations)
    ]
    primal_models = _fit_in_stages(instances, list(zip(*stages_per_run))).models

    run_params = (
        (run.name, tube, stages[-1].rounding, *map(run.options.class_cost, (1, -1)))
        for run, tube, stages in zip(runs, tubes, stages_per_run)
    )
    schema = "model_name STRING, tube DOUBLE, rounding DOUBLE, cost_up DOUBLE, cost_down DOUBLE"
    run_params_df = F.broadcast(
        create_local_table(instances.sparkSession, run_params, schema)
    )
    scored_df = (
        Scorer(primal_models).score_all(instances).join(run_params_df, "model_name")
    )
    weighted_df = materialize(_with_multipliers(scored_df, key_cols, is_regression))
    weights_df = materialize(
        weighted_df.selectExpr("model_name", "multiplier", "inline(features)")
        .groupBy("model_name", F.lit(0).alias("class_pos"), "idx")
        .agg(F.expr("sum(multiplier * val) AS w"))
    )
    report_df = (
        weighted_df.selectExpr("model_name", "term", "multiplier != 0 AS is_support")
        .union(weights_df.selectExpr("model_name", "-w * w / 2", "false"))
        .groupBy("model_name")
        .agg(
            F.expr("sum(term) AS dual_value"),
            F.expr("count_if(is_support) AS n_support"),
        )
    )
    multipliers_df = weighted_df.select("model_name", *key_cols, "multiplier")
    return DualSolution(
        multipliers_df, Models(primal_models.headers, weights_df), report_df
    )


def _fit_in_stages(instances: DataFrame, stages: Sequence[Sequence[Run]]) -> FitResult:
    """Fit with quasi-Newton, then with Newton if it did not converge or there are several stages.

    Quasi-Newton steps are cheaper and usually suffice; Newton handles ill-conditioned problems.
    """
    fit_result = fit_many(
        instances,
        [run._replace(max_steps=_MAX_QUASI_NEWTON_STEPS) for run in stages[0]],
    )
    if len(stages) == 1 and all(
        outcome.status == "converged" for outcome in fit_result.outcomes
    ):
        return fit_result
    for runs in stages:
        progress = TrainingProgress(fit_result.models.weights, fit_result.report())
        fit_result = fit_many(
            instances, runs, method=TrustRegionNewton, resume=progress
        )
    if unconverged := [
        run.name for run in runs if not fit_result.has_converged(run.name)
    ]:
        raise ArithmeticError(
            f"double precision cannot solve the dual of {unconverged} to within eps"
        )
    return fit_result


def _with_multipliers(
    scored_df: DataFrame, key_cols: Sequence[str], is_regression: bool
) -> DataFrame:
    """Compute each row's multiplier from the loss derivative, along with its dual objective term.

    ``features`` is null for rows that are not support vectors.
    """
    sign = "signum(label - z[0])" if is_regression else "label"
    cost = "cost_c" if is_regression else "IF(label > 0, cost_up, cost_down)"
    slack = f"greatest({sign} * (label - z[0]) - tube, 0D)"
    loss_derivative = (
        f"IF(rounding > 0, least(try_divide({slack}, rounding), 1D), 2 * {slack})"
    )
    ridge = f"IF(rounding > 0, 0D, multiplier * multiplier / (4 * {cost}))"
    return scored_df.withColumn(
        "multiplier", F.expr(f"{sign} * {cost} * {loss_derivative} + 0D")
    ).selectExpr(
        "model_name",
        *key_cols,
        "multiplier",
        f"label * multiplier - tube * abs(multiplier) - {ridge} AS term",
        f"IF(multiplier != 0, {with_bias('features', 'nr_feature', 'bias')}, NULL) AS features",
    )
