"""Train models on a DataFrame of instances with ``label`` and ``features`` columns."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.models import Models
from halfspace.operators.classes import CLASS_OF_LABEL, warn_unused_class_weights
from halfspace.options import TrainOptions
from halfspace.plans.workspace import new_scratch_path
from halfspace.solvers import SOLVERS
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import create_local_table
from halfspace.training.blocks import BIAS_KEY, pack
from halfspace.training.losses import NONSMOOTH_LOSSES
from halfspace.training.minimize import minimize
from halfspace.training.problem import Outcome, Problem
from halfspace.training.quasi_newton import QuasiNewton
from halfspace.training.replicated import WEIGHTS_SCHEMA
from halfspace.training.runs import (
    HEADER_SCHEMA,
    ModelSpec,
    Run,
    Stratum,
    build_model_spec,
)
from halfspace.training.search import Optimizer

logger = logging.getLogger(__name__)

# Each class is a separate optimization problem; more than this suggests non-categorical labels.
MAX_CLASSES = 100_000

_LOG_NORM_SQL = "ln(aggregate(features.val, 0D, (total, v) -> total + v * v)) / 2"
_REPORT_TYPES = {
    "status": "STRING",
    "steps": "INT",
    "passes": "INT",
    "start_objective": "DOUBLE",
    "objective": "DOUBLE",
    "dual_objective": "DOUBLE",
    "start_gradient_norm": "DOUBLE",
    "gradient_norm": "DOUBLE",
    "n_support": "BIGINT",
    "n_nonzero": "BIGINT",
}
REPORT_SCHEMA = "model_name STRING, class_pos INT, n_rows BIGINT, " + ", ".join(
    map(" ".join, _REPORT_TYPES.items())
)
_LOG_SCHEMA = """model_name STRING, class_pos INT, step_no INT, objective DOUBLE,
                 gradient_norm DOUBLE, radius DOUBLE, step_length DOUBLE, actual_drop DOUBLE,
                 predicted_drop DOUBLE, cg_steps INT, accepted BOOLEAN,
                 gradient_norm_after DOUBLE"""


class Subproblem(NamedTuple):
    """One of a model's optimization problems, together with its optimizer."""

    model_name: str
    class_pos: int
    n_rows: int
    bias_idx: int | None
    search: Optimizer

    @property
    def max_features(self) -> int:
        return self.search.problem.max_features

    def report_row(self) -> tuple:
        return *self[:3], *(
            getattr(self.search.outcome, name) for name in _REPORT_TYPES
        )


class TrainingProgress(NamedTuple):
    """Checkpoint for resuming interrupted training with the same runs and instances."""

    weights: DataFrame
    report: DataFrame
    """Newton steps resume with the trust-region radius in column ``next_radius``, if present."""


class FitResult:
    """Trained models with their training report and log."""

    def __init__(
        self,
        specs: Sequence[ModelSpec],
        subproblems: Sequence[Subproblem],
        weights: DataFrame,
    ):
        self._spark = weights.sparkSession
        self._parts = subproblems
        self.blueprints = specs
        has_bias = any(spec.header.bias >= 0 for spec in specs)
        idx = f"IF(key = {BIAS_KEY}, bias_idx, key)" if has_bias else "key"
        joined = weights.join(
            _build_vector_layout(self._spark, subproblems), ["problem", "vector"]
        )
        joined = joined.where(f"key <= max_features OR key = {BIAS_KEY}")
        self.models = Models(
            create_local_table(
                self._spark, (spec.header for spec in specs), HEADER_SCHEMA
            ),
            joined.selectExpr("model_name", "class_pos", f"{idx} AS idx", "w").dropna(
                subset="idx"
            ),
        )

    @property
    def outcomes(self) -> list[Outcome]:
        return [sub.search.outcome for sub in self._parts]

    def outcomes_of(self, model_name: str) -> list[Outcome]:
        return [
            sub.search.outcome for sub in self._parts if sub.model_name == model_name
        ]

    def has_converged(self, model_name: str) -> bool:
        return all(
            outcome.status == "converged" for outcome in self.outcomes_of(model_name)
        )

    def report(self) -> DataFrame:
        """Return one row per subproblem: status, objectives, support vector and non-zero counts."""
        return create_local_table(
            self._spark, map(Subproblem.report_row, self._parts), REPORT_SCHEMA
        )

    def log(self) -> DataFrame:
        """Return one row per attempted update."""
        rows = (
            (sub.model_name, sub.class_pos, step_no, *step)
            for sub in self._parts
            for step_no, step in enumerate(sub.search.outcome.log, 1)
        )
        return create_local_table(self._spark, rows, _LOG_SCHEMA)

    def save(self, path: str | None = None, **extra_tables: DataFrame) -> Models:
        """Write the headers, weights, report and log, and return the reloaded models."""
        store = ModelStore(self._spark, path or new_scratch_path(self._spark, "models"))
        saved_models = store.save(
            self.models, report=self.report(), log=self.log(), **extra_tables
        )
        logger.info("saved %d model(s) in %s", len(self.blueprints), store.folder)
        return saved_models


def fit(
    instances: DataFrame,
    options: TrainOptions | str = "",
    *,
    classes: tuple[int, ...] | None = None,
    **kwargs: object,
) -> FitResult:
    """Train a single model. Extra keyword arguments are passed to ``fit_many``."""
    return fit_many(
        instances, [Run(TrainOptions.parse(options), classes=classes)], **kwargs
    )


def fit_many(
    instances: DataFrame,
    runs: Sequence[Run],
    *,
    first_seen_by: Sequence[str] = (),
    by_group: bool = False,
    method: Callable[[Problem], Optimizer] = QuasiNewton,
    sharded: bool = False,
    resume: TrainingProgress | None = None,
    on_update: Callable[[FitResult], None] | None = None,
) -> FitResult:
    """Train classifiers or regression models in shared passes over the labelled instances.

    Classes are ordered by label, or by first appearance when sorted by the ``first_seen_by``
    columns. With ``by_group``, the ``group`` column determines which runs use each row.
    ``sharded`` keeps the weights distributed even if they could be broadcast. ``on_update`` is
    called with the current models after every weight update.
    """
    spark = instances.sparkSession
    if len({run.options.regression for run in runs}) != 1:
        raise ValueError("give at least one run, and either only classifiers or none")
    is_regression = runs[0].options.regression
    classifier_runs = [] if is_regression else runs
    for run in classifier_runs:
        run.options.require_positive_factors()
    train_df = instances.where("label IS NOT NULL").selectExpr(
        f"CAST({'group' if by_group else 0} AS INT) AS group",
        f"CAST({'fold' if any(run.held_out >= 0 for run in runs) else 0} AS INT) AS fold",
        f"CAST({'label' if is_regression else CLASS_OF_LABEL} AS DOUBLE) AS label",
        "features",
        *first_seen_by,
    )
    nonsmooth = any(
        SOLVERS[run.options.solver].loss in NONSMOOTH_LOSSES for run in runs
    )
    log_norm = (
        _LOG_NORM_SQL
        if nonsmooth or method is not QuasiNewton
        else "CAST(NULL AS DOUBLE)"
    )
    with_norms_df = train_df.withColumn("_log_norm", F.expr(log_norm))
    strata = _count_strata(with_norms_df, is_regression, first_seen_by, len(runs))
    specs = [build_model_spec(run, strata[run.group]) for run in runs]
    subproblems = [sub for spec in specs for sub in build_subproblems(spec, method)]
    for run in classifier_runs:
        warn_unused_class_weights(
            [stratum.label for stratum in strata[run.group]], run.options
        )
    if not subproblems:
        return FitResult(
            specs, subproblems, create_local_table(spark, [], WEIGHTS_SCHEMA)
        )

    blocks = pack(
        train_df.drop(*first_seen_by),
        n_entries=sum(
            s.n_entries + s.n_rows for group in strata.values() for s in group
        ),
        constant=any(run.options.bias >= 0 for run in runs),
        n_groups=len(strata),
    )

    def report_progress(current_weights: DataFrame) -> None:
        on_update(FitResult(specs, subproblems, current_weights))

    weights = minimize(
        blocks,
        [sub.search for sub in subproblems],
        sharded=sharded,
        start=_restore_progress(subproblems, resume) if resume else None,
        on_update=report_progress if on_update else None,
    )
    for sub in subproblems:
        _log_outcome(sub)
    return FitResult(specs, subproblems, weights)


def build_subproblems(
    spec: ModelSpec, method: Callable[[Problem], Optimizer]
) -> list[Subproblem]:
    header = spec.header
    return [
        Subproblem(
            header.model_name, class_pos, spec.n_rows, header.bias_idx, method(problem)
        )
        for class_pos, problem in enumerate(spec.problems)
    ]


def _count_strata(
    df: DataFrame, is_regression: bool, first_seen_by: Sequence[str], n_runs: int
) -> dict[int, list[Stratum]]:
    label_expr = "NULL" if is_regression else "label"
    counts = df.groupBy(
        "group", "fold", F.expr(f"CAST({label_expr} AS INT) AS class")
    ).agg(
        F.count("*"),
        F.expr("coalesce(sum(array_size(features.idx)), 0)"),
        F.expr("coalesce(max(array_max(features.idx)), 0)"),
        F.expr("sum(abs(label))"),
        F.min(F.struct(*first_seen_by)) if first_seen_by else F.lit(None),
        F.count("_log_norm"),
        F.expr("coalesce(sum(_log_norm), 0)"),
    )
    # Every group and all but one fold has a run, so the run count bounds the groups and folds.
    rows = counts.take((max_strata := min(MAX_CLASSES * (n_runs + 1), 2**30)) + 1)
    if len(rows) > max_strata:
        raise ValueError(f"a model would have more than {MAX_CLASSES} classes")
    strata = defaultdict(list)
    for row in rows:
        strata[row.group].append(Stratum(*row))
    return strata


def _build_vector_layout(
    spark: SparkSession, subproblems: Sequence[Subproblem]
) -> DataFrame:
    """Build a broadcast lookup table from ``(problem, vector)`` to model and class position."""
    rows = (
        (
            n,
            vector,
            sub.model_name,
            sub.class_pos + vector,
            sub.bias_idx,
            sub.max_features,
        )
        for n, sub in enumerate(subproblems)
        for vector in range(sub.search.problem.n_vectors)
    )
    schema = """problem BIGINT, vector BIGINT, model_name STRING, class_pos INT, bias_idx BIGINT,
                max_features BIGINT"""
    return F.broadcast(create_local_table(spark, rows, schema))


def _restore_progress(
    subproblems: Sequence[Subproblem], progress: TrainingProgress
) -> DataFrame:
    """Restore optimizer state and return the saved weights for a warm start.

    Stopping criteria remain relative to the initial state at zero weights.
    """
    saved = {
        (row.model_name, row.class_pos): row
        for row in progress.report.take(len(subproblems) + 1)
    }
    if {key: row.n_rows for key, row in saved.items()} != {
        p[:2]: p.n_rows for p in subproblems
    }:
        raise ValueError("the saved progress was made on other instances")
    for sub in subproblems:
        outcome, row = sub.search.outcome, saved[sub[:2]]
        outcome.start_objective = row.start_objective
        outcome.start_gradient_norm = row.start_gradient_norm
        outcome.next_radius = row.asDict().get("next_radius")
    layout = _build_vector_layout(progress.weights.sparkSession, subproblems)
    return progress.weights.join(layout, ["model_name", "class_pos"]).selectExpr(
        "problem", "vector", f"IF(idx = bias_idx, {BIAS_KEY}, idx) AS key", "w"
    )


def _log_outcome(subproblem: Subproblem) -> None:
    outcome = subproblem.search.outcome
    name = f"{subproblem.model_name}[{subproblem.class_pos}]"
    if outcome.status == "step_limit":
        logger.warning("%s: stopped by the limit of %d steps", name, outcome.steps)
    elif outcome.status == "stalled":
        logger.warning("%s: progress stalled after %d steps", name, outcome.steps)
    logger.info(
        "%s: %d instances, %d steps, objective %g, dual objective %g, gradient norm %g, "
        "%d support vectors, %d non-zero weights",
        name,
        subproblem.n_rows,
        outcome.steps,
        outcome.objective,
        outcome.dual_objective,
        outcome.gradient_norm,
        outcome.n_support,
        outcome.n_nonzero,
    )
