"""Retrain the models in a store on current examples."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfspace.models import Models
from halfspace.operators.audit import compute_objectives
from halfspace.operators.instances import select_labelled
from halfspace.options import TrainOptions
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import create_local_table
from halfspace.training.fit import fit_many
from halfspace.training.minimize import VECTORS_PER_PASS
from halfspace.training.problem import StopRule
from halfspace.training.runs import Run

logger = logging.getLogger(__name__)

# Label column to train on, keyed by the model's task.
_LABEL_COLUMNS = {
    "binary": "binary_label",
    "multiclass": "class_label",
    "regression": "response",
}
_REPORT_SCHEMA = (
    "model_name STRING, outcome STRING, objective_before DOUBLE, objective_after DOUBLE"
)
_MAX_STEPS = 10_000


def refit_store(store: ModelStore, examples: DataFrame, excess: float = 0.02) -> Models:
    """Retrain each model until its relative optimality gap is provably at most ``excess``.

    Headers are preserved, so a model ignores features beyond its ``nr_feature`` and examples of
    unknown classes. Models with the same examples share passes over the data and are saved together,
    with a ``refit`` table of their objectives and outcomes: ``retrained``; ``kept`` if the old
    weights are still better, in which case only weights of unobserved features are dropped; or
    ``unfinished`` if training did not converge, which leaves the model unchanged.

    Models with unknown hyperparameters, such as those newly imported from files, are skipped with a
    warning. Returns the store's models after the refit.
    """
    models = store.load()
    has_hyperparams = "cost_c IS NOT NULL AND tube_p IS NOT NULL"
    if n_skipped := models.headers.where(f"NOT ({has_hyperparams})").count():
        logger.warning(
            "%d model(s) are not refitted: their settings are unknown", n_skipped
        )
    models = models.where(has_hyperparams)
    pending = models.headers.orderBy("task", "model_name").toLocalIterator()
    while batch := list(islice(pending, VECTORS_PER_PASS)):
        header_groups = defaultdict(list)
        for header in batch:
            header_groups[
                _LABEL_COLUMNS[header.task], frozenset(header.class_labels)
            ].append(header)
        for (label_col, classes), headers in header_groups.items():
            group_examples = (
                examples.where(F.col(label_col).isin(*classes)) if classes else examples
            )
            runs = [_build_run(header, excess) for header in headers]
            _refit(
                store,
                models.named([run.name for run in runs]),
                runs,
                group_examples,
                label_col,
            )
    return store.load()


def _build_run(header: Row, excess: float) -> Run:
    return Run(
        TrainOptions(header.solver, header.cost_c, header.tube_p, header.bias),
        header.model_name,
        tuple(header.class_labels),
        stop=StopRule(gap_ratio=excess),
        max_steps=_MAX_STEPS,
        min_features=header.nr_feature,
        max_features=header.nr_feature,
    )


def _refit(
    store: ModelStore,
    old_models: Models,
    runs: Sequence[Run],
    examples: DataFrame,
    label_col: str,
) -> None:
    instances = select_labelled(examples, label_col)
    old_objectives = dict(
        compute_objectives(examples, old_models)
        .select(old_models.key, "objective")
        .take(len(runs))
    )
    fit_result = fit_many(instances, runs)
    names_by_outcome, report = defaultdict(list), []
    for name, old_objective in old_objectives.items():
        outcome = "retrained"
        new_objective = sum(result.objective for result in fit_result.outcomes_of(name))
        if not fit_result.has_converged(name):
            outcome = "unfinished"
            new_objective = old_objective
        elif old_objective < new_objective:
            outcome, new_objective = "kept", old_objective
        names_by_outcome[outcome].append(name)
        report.append((name, outcome, old_objective, new_objective))
        logger.info("%s: %s, objective from %g to at most %g", *report[-1])

    weights = fit_result.models.named(names_by_outcome["retrained"]).weights.where(
        "w != 0"
    )
    if names_by_outcome["kept"]:
        weights = weights.unionByName(
            _filter_observed_weights(
                old_models.named(names_by_outcome["kept"]), instances
            )
        )
    converged_headers = old_models.named(
        names_by_outcome["retrained"] + names_by_outcome["kept"]
    ).headers
    store.save(
        Models(converged_headers, weights),
        refit=create_local_table(examples.sparkSession, report, _REPORT_SCHEMA),
    )


def _filter_observed_weights(models: Models, instances: DataFrame) -> DataFrame:
    observed_features = instances.selectExpr("inline(features)").where("val != 0")
    return (
        models.weights_with("nr_feature", "bias")
        .join(
            observed_features.selectExpr("idx", "true AS used").distinct(),
            "idx",
            "left",
        )
        .where("IF(idx > nr_feature, bias > 0, used)")
        .select(*models.weights.columns)
    )
