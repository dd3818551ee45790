"""Process a queue of training requests ``(run_id, option_text)`` against one table of examples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.operators.evaluation import QUALITY_SCHEMA, Quality, measures, moments
from halfspace.operators.instances import select_labelled
from halfspace.operators.splits import assign_folds
from halfspace.options import OptionError, TrainOptions
from halfspace.plans.workspace import materialize, new_scratch_path
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import (
    Route,
    arrow_schema,
    arrow_table,
    create_local_table,
    write_routed,
)
from halfspace.training.fit import FitResult, fit_many
from halfspace.training.minimize import VECTORS_PER_PASS
from halfspace.training.multipliers import DUAL_SOLVERS, solve_duals
from halfspace.training.problem import StopRule
from halfspace.training.runs import Run
from halfspace.training.validation import predict_out_of_fold

_CHECKED_REQUEST_SCHEMA = """run_id BIGINT, verdict STRING, solver INT, cost_c DOUBLE, tube_p DOUBLE, bias DOUBLE,
              eps DOUBLE, folds INT, weight_labels ARRAY<INT>, weight_factors ARRAY<DOUBLE>"""
_SUMMARY_SCHEMA = """run_id BIGINT, solver INT, eps DOUBLE, n_rows BIGINT, start_objective DOUBLE,
              objective DOUBLE"""
_MULTIPLIERS_SCHEMA = """run_id BIGINT, row_id BIGINT, multiplier DOUBLE, dual_value DOUBLE,
                  n_support BIGINT"""
_CV_METRICS_SCHEMA = f"run_id BIGINT, folds INT, {QUALITY_SCHEMA}"
_HAS_INVALID_CLASS_WEIGHT = "exists(weight_factors, factor -> factor <= 0)"
_REJECTION_REASON = f"""CASE WHEN verdict != 'ok' THEN verdict
                    WHEN folds IS NOT NULL THEN 'cross-validation stores no model'
                    WHEN {_HAS_INVALID_CLASS_WEIGHT} THEN 'class factor <= 0' END"""
_OPTIONS_JSON = (
    "to_json(struct(solver, cost_c, tube_p, bias, eps, weight_labels, weight_factors))"
)

# Label column to train on, keyed by whether the request uses a regression solver.
LABEL_COLUMNS = {False: "binary_label", True: "response"}


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, returning its ``verdict`` and, if ``ok``, its options with defaults."""
    schema = arrow_schema(_CHECKED_REQUEST_SCHEMA)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (row["run_id"], *_parse_request_options(row["option_text"]))
                for row in batch.to_pylist()
            )
            yield from arrow_table(rows, schema).to_batches()

    return requests.select("run_id", "option_text").mapInArrow(
        validate_batches, _CHECKED_REQUEST_SCHEMA
    )


def accept_requests(requests: DataFrame, work_path: str | None = None) -> DataFrame:
    """Return requests that can produce a model, with their ``solver`` and normalized ``options``.

    Rejected requests are written to ``<work_path>/refused`` with their error.
    """
    validated = requests.join(check_requests(requests), "run_id")
    validated = validated.withColumn("error", F.expr(_REJECTION_REASON))
    routes = [
        Route("accepted", "error IS NULL", ["run_id", "option_text"]),
        Route("refused", "error IS NOT NULL", ["run_id", "option_text", "error"]),
    ]
    work_path = work_path or new_scratch_path(requests.sparkSession, "queue")
    accepted, _ = write_routed(validated, routes, work_path)
    with_options = accepted.join(check_requests(accepted), "run_id")
    return with_options.selectExpr(
        *accepted.columns, "solver", f"{_OPTIONS_JSON} AS options"
    )


def run_requests(
    requests: DataFrame,
    examples: DataFrame,
    output_path: str,
    work_path: str | None = None,
) -> DataFrame:
    """Train and store one model per valid request, named by its ``run_id``.

    Classifiers train on ``binary_label`` and regression models on ``response``; runs with the same
    label share passes over the data. A run stops once its optimality gap is provably at most ``eps``
    times the total possible improvement over zero weights. Rejected requests are written to
    ``<work_path>/refused`` with their error.
    """
    spark = requests.sparkSession
    summary = create_local_table(spark, [], _SUMMARY_SCHEMA)
    for label_col, runs in _batch_runs(accept_requests(requests, work_path)):
        fit_result = fit_many(select_labelled(examples, label_col), runs)
        fit_result.save(output_path)
        summary = summary.union(
            create_local_table(
                spark, _summarize_runs(runs, fit_result), _SUMMARY_SCHEMA
            )
        )
    return summary


def solve_dual_requests(
    requests: DataFrame, examples: DataFrame, output_path: str
) -> DataFrame:
    """Solve valid dual-solver requests and return one ``multiplier`` per run and labelled example.

    Each run's ``dual_value`` and ``n_support``, and the model stored under its ``run_id``, are all
    derived from these multipliers.
    """
    spark = requests.sparkSession
    store = ModelStore(spark, output_path)
    result = create_local_table(spark, [], _MULTIPLIERS_SCHEMA)
    accepted = accept_requests(requests).where(F.col("solver").isin(*DUAL_SOLVERS))
    for label_col, runs in _batch_runs(accepted):
        solution = solve_duals(
            select_labelled(examples, label_col, keep=["row_id"]), ["row_id"], runs
        )
        store.save(solution.model, report=solution.report)
        run_report = F.broadcast(store.latest_table("report"))
        multipliers = solution.multipliers.join(run_report, "model_name")
        result = result.union(
            multipliers.selectExpr("CAST(model_name AS BIGINT)", *result.columns[1:])
        )
    return result


def cross_validate_requests(requests: DataFrame, examples: DataFrame) -> DataFrame:
    """Cross-validate valid requests that set ``-v`` and return one row of metrics per request.

    Requests with the same label and fold count use the same folds and share passes over the data.
    """
    spark = requests.sparkSession
    cv_requests = check_requests(requests).where(
        f"folds IS NOT NULL AND NOT {_HAS_INVALID_CLASS_WEIGHT}"
    )
    option_texts = requests.join(cv_requests, "run_id").select("run_id", "option_text")
    pending = (
        (run_id, TrainOptions.parse(text))
        for run_id, text in option_texts.toLocalIterator()
    )
    summary = create_local_table(spark, [], _CV_METRICS_SCHEMA)
    while batch := list(islice(pending, VECTORS_PER_PASS)):
        run_groups = defaultdict(dict)
        for run_id, options in batch:
            run_groups[options.regression, options.folds][run_id] = options
        for (is_regression, folds), runs in run_groups.items():
            instances = select_labelled(
                examples, LABEL_COLUMNS[is_regression], keep=["row_id"]
            )
            with_folds, n_folds = assign_folds(instances, ["row_id"], folds)
            predictions = predict_out_of_fold(
                with_folds, n_folds, list(runs.values()), (1, -1)
            )
            with settings.override_conf(spark, settings.SMALL_ARROW_BATCH_CONF):
                totals = materialize(moments(predictions, ["candidate"]))
            metrics = measures(totals, ["candidate"], str(is_regression))
            run_id = F.lit(list(runs)).cast("array<bigint>")[F.col("candidate")]
            summary = summary.union(
                metrics.select(run_id, F.lit(n_folds), *Quality._fields)
            )
    return summary


def _parse_request_options(option_text: str | None) -> tuple:
    try:
        options = TrainOptions.parse(option_text)
    except OptionError as error:
        return (error.verdict,)
    return (
        "ok",
        options.solver,
        options.cost_c,
        options.tube_p,
        options.bias,
        options.eps,
        options.folds,
        [label for label, _ in options.class_factors],
        [weight for _, weight in options.class_factors],
    )


def _batch_runs(accepted: DataFrame) -> Iterator[tuple[str, list[Run]]]:
    """Yield ``(label_col, runs)`` batches whose runs can share passes over the data."""
    pending = (
        _build_run(row.run_id, row.option_text) for row in accepted.toLocalIterator()
    )
    while runs := list(islice(pending, VECTORS_PER_PASS)):
        for is_regression, label_col in LABEL_COLUMNS.items():
            if matching_runs := [
                run for run in runs if run.options.regression == is_regression
            ]:
                yield label_col, matching_runs


def _build_run(run_id: int, option_text: str | None) -> Run:
    options = TrainOptions.parse(option_text)
    return Run(
        options,
        str(run_id),
        classes=(1, -1),
        stop=StopRule(remaining_share=options.eps),
    )


def _summarize_runs(runs: list[Run], fit_result: FitResult) -> Iterator[tuple]:
    for run, model_spec in zip(runs, fit_result.blueprints):
        outcomes = fit_result.outcomes_of(run.name)
        yield (
            int(run.name),
            run.options.solver,
            run.options.eps,
            model_spec.n_rows,
            sum(outcome.start_objective for outcome in outcomes),
            sum(outcome.objective for outcome in outcomes),
        )
