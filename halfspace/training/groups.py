"""Train an independent model per group of instances, for any number of groups of any size."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfspace.functions.vectors import to_list_array
from halfspace.models import Models
from halfspace.operators.classes import CLASS_OF_LABEL
from halfspace.options import TrainOptions
from halfspace.plans.joins import split_by_size
from halfspace.plans.workspace import materialize
from halfspace.settings import shuffle_partitions
from halfspace.solvers import SOLVERS
from halfspace.sources.tables import arrow_schema
from halfspace.training.blocks import BIAS_KEY, Block
from halfspace.training.fit import REPORT_SCHEMA, fit_many, build_subproblems
from halfspace.training.losses import NONSMOOTH_LOSSES
from halfspace.training.quasi_newton import QuasiNewton
from halfspace.training.replicated import ReplicatedSpace, evaluate_blocks
from halfspace.training.runs import HEADER_SCHEMA, Run, Stratum, build_model_spec
from halfspace.training.search import run_optimizers

logger = logging.getLogger(__name__)

_TRAINED_MODEL_SCHEMA = f"""header STRUCT<{HEADER_SCHEMA}>, report ARRAY<STRUCT<{REPORT_SCHEMA}>>,
               weights ARRAY<STRUCT<class_pos INT, idx BIGINT, w DOUBLE>>"""


class GroupModels(NamedTuple):
    models: Models
    """Each model is named after its group key."""
    report: DataFrame


def fit_per_group(
    instances: DataFrame,
    group_col: str,
    options: TrainOptions | str = "",
    classes: tuple[int, ...] | None = None,
) -> GroupModels:
    """Train one model for each non-null value of ``group_col``.

    Groups within the task size limit are shuffled once and trained in parallel, each within a
    single task. Larger groups stay distributed and share passes over the data.
    """
    run = Run(TrainOptions.parse(options), classes=classes)
    run.options.require_positive_factors()
    train_df = instances.dropna(subset=[group_col, "label"]).selectExpr(
        f"CAST({group_col} AS STRING) AS model_name",
        f"CAST({'label' if run.options.regression else CLASS_OF_LABEL} AS DOUBLE) AS label",
        "features",
    )
    size = "sum(coalesce(array_size(features.idx), 0) + 1)"
    small_df, large_batches = split_by_size(
        train_df, "model_name", size, spread_by=["features"]
    )
    schema = arrow_schema(_TRAINED_MODEL_SCHEMA)
    models_df = materialize(
        small_df.selectExpr("*", "0 AS group", "0 AS fold")
        .repartition(shuffle_partitions(train_df.sparkSession), "model_name")
        .groupBy("model_name")
        .applyInArrow(
            lambda group: _fit_in_task(group, run, schema), _TRAINED_MODEL_SCHEMA
        )
    )
    headers = models_df.select("header.*")
    weights = models_df.selectExpr("header.model_name", "inline(weights)")
    report = models_df.selectExpr("inline(report)")
    if n_unconverged := report.where("status != 'converged'").count():
        logger.warning(
            "%d minimizations in small groups ended without converging", n_unconverged
        )
    for names, batch_df in large_batches:
        runs = [
            run._replace(name=name, group=group) for group, name in enumerate(names)
        ]
        result = fit_many(batch_df, runs, by_group=True)
        headers = headers.unionByName(result.models.headers)
        weights = weights.unionByName(result.models.weights)
        report = report.unionByName(result.report())
    return GroupModels(Models(headers, weights), report)


def _fit_in_task(table: pa.Table, run: Run, schema: pa.Schema) -> pa.Table:
    block = Block.of(table, constant=run.options.bias >= 0)
    max_idx = int(block.keys[: len(block.keys) - block.constant].max(initial=0))
    row_classes = (
        np.zeros_like(block.labels) if run.options.regression else block.labels
    )
    labels, class_indices, counts = np.unique(
        row_classes, return_inverse=True, return_counts=True
    )
    abs_label_sums = np.bincount(class_indices, np.abs(block.labels))
    strata = [
        Stratum(0, 0, int(label), int(count), 0, max_idx, abs_label_sum, None)
        for label, count, abs_label_sum in zip(labels, counts, abs_label_sums)
    ]
    if SOLVERS[run.options.solver].loss in NONSMOOTH_LOSSES:
        norms = block.norms()
        log_norms = np.log(norms[norms > 0])
        strata[0] = strata[0]._replace(
            n_measured=len(log_norms), log_norms=log_norms.sum()
        )
    spec = build_model_spec(run._replace(name=table["model_name"][0].as_py()), strata)
    subproblems = build_subproblems(spec, QuasiNewton)
    optimizers = {sub.class_pos: sub.search for sub in subproblems}
    keys = {0: block.keys}
    run_pass = partial(evaluate_blocks, [block], keys)
    space = ReplicatedSpace(dict(enumerate(spec.problems)), keys, run_pass)
    run_optimizers(space, optimizers)

    solution = space.weights({n: opt.best for n, opt in optimizers.items()})
    problem, vector, idx, w = (column.to_numpy() for column in solution.columns)
    if block.constant:
        idx = np.where(idx == BIAS_KEY, spec.header.bias_idx, idx)
    weights = pa.StructArray.from_arrays(
        [(problem + vector).astype(np.int32), idx, w], ["class_pos", "idx", "w"]
    )
    report = [sub.report_row() for sub in subproblems]
    columns = [[tuple(spec.header)], [report], to_list_array(weights, [len(weights)])]
    return pa.table(columns, schema=schema)
