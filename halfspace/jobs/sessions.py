"""Run queued Newton training requests as a single resumable job."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfspace.jobs.queue import LABEL_COLUMNS, accept_requests
from halfspace.operators.instances import select_labelled
from halfspace.options import OptionError, TrainOptions
from halfspace.plans.workspace import materialize
from halfspace.solvers import SOLVERS
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import create_local_table
from halfspace.training.fit import FitResult, TrainingProgress, fit_many
from halfspace.training.minimize import VECTORS_PER_PASS
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.problem import Outcome
from halfspace.training.runs import Run

MAX_STEPS = 1000

_PRIMAL_SOLVERS = (0, 2, 11)
_STEP_SCHEMA = """run_id BIGINT, step_no INT, session_no INT, objective DOUBLE, gradient_norm DOUBLE,
           radius DOUBLE, step_length DOUBLE"""
_STATE_SCHEMA = "n_rows BIGINT, start_objective DOUBLE, start_gradient_norm DOUBLE, next_radius DOUBLE"
_STATE_COLUMNS = [column.split()[0] for column in _STATE_SCHEMA.split(",")]
_LOG_SCHEMA = f"{_STEP_SCHEMA}, {_STATE_SCHEMA}, saved_options STRING"
_EMPTY_INPUT_OUTCOME = Outcome(
    "converged", start_objective=0.0, start_gradient_norm=0.0
)


def run_session(
    requests: DataFrame,
    examples: DataFrame,
    progress_path: str,
    output_path: str,
    max_updates: int = MAX_STEPS,
) -> DataFrame:
    """Train each valid request for solver 0, 2 or 11 for at most ``max_updates`` steps.

    Every accepted step checkpoints the run's weights, trust region and log row to
    ``progress_path`` so that a later session can resume. Resuming with different options raises
    ``OptionError``. A model is saved to the store at ``output_path`` only once its run converges;
    a run that stalls or reaches ``MAX_STEPS`` stops with a warning. Returns the log of all
    sessions, where step 0 is the initial state.
    """
    spark = requests.sparkSession
    progress_store = ModelStore(spark, progress_path)
    output_store = ModelStore(spark, output_path)

    def load_log() -> DataFrame:
        return (
            progress_store.history("log")
            if progress_store.versions()
            else create_local_table(spark, [], _LOG_SCHEMA)
        )

    log = load_log()
    [(session_no,)] = log.selectExpr("coalesce(max(session_no), 0) + 1").take(1)
    is_last = F.expr("step_no = max(step_no) OVER (PARTITION BY run_id)")
    latest_steps = log.withColumn("is_last", is_last).where("is_last")
    accepted = accept_requests(requests).where(F.col("solver").isin(*_PRIMAL_SOLVERS))
    queued = materialize(accepted.join(latest_steps, "run_id", "left"))
    if mismatch := queued.where("options != saved_options").first():
        raise OptionError(
            "other options", f"run {mismatch.run_id} has progress in {progress_path}"
        )

    pending = queued.orderBy("run_id").toLocalIterator()
    while chunk := list(islice(pending, VECTORS_PER_PASS)):
        request_groups = defaultdict(list)
        for request in chunk:
            request_groups[
                SOLVERS[request.solver].regression, request.step_no is None
            ].append(request)
        for (is_regression, is_new), batch in request_groups.items():
            checkpoint_writer = _CheckpointWriter(progress_store, session_no, batch)
            runs = [_build_run(request, max_updates) for request in batch]
            result = fit_many(
                select_labelled(examples, LABEL_COLUMNS[is_regression]),
                runs,
                method=TrustRegionNewton,
                resume=None if is_new else _restore_progress(progress_store, batch),
                on_update=checkpoint_writer.record,
            )
            checkpoint_writer.record(result)
            if converged_names := [
                run.name for run in runs if result.has_converged(run.name)
            ]:
                output_store.save(result.models.named(converged_names))
    return load_log().drop(*_STATE_COLUMNS, "saved_options")


class _CheckpointWriter:
    """Checkpoints the runs that have advanced since their last save, with their new log rows."""

    def __init__(self, store: ModelStore, session_no: int, requests: Sequence[Row]):
        self._store = store
        self._session_no = session_no
        self._requests = requests
        self._saved = {request.run_id: request.step_no for request in requests}

    def record(self, result: FitResult) -> None:
        rows = []
        for request, blueprint in zip(self._requests, result.blueprints):
            [outcome] = result.outcomes_of(str(request.run_id)) or [
                _EMPTY_INPUT_OUTCOME
            ]
            initial_metrics = outcome.start_objective, outcome.start_gradient_norm
            state = (
                blueprint.n_rows,
                *initial_metrics,
                outcome.next_radius,
                request.options,
            )
            for step_no, *metrics in self._new_steps(request, outcome):
                rows.append(
                    (request.run_id, step_no, self._session_no, *metrics, *state)
                )
                self._saved[request.run_id] = step_no
        if rows:
            updated = result.models.named([str(row[0]) for row in rows])
            self._store.save(
                updated,
                log=create_local_table(updated.headers.sparkSession, rows, _LOG_SCHEMA),
            )

    def _new_steps(self, request: Row, outcome: Outcome) -> Iterator[tuple]:
        saved_step = self._saved[request.run_id]
        step_no = (request.step_no or 0) + outcome.steps
        if saved_step is None:
            yield 0, outcome.start_objective, outcome.start_gradient_norm, None, None
        if step_no > (saved_step or 0):
            step = outcome.log[-1]
            yield step_no, outcome.objective, outcome.gradient_norm, step.radius, step.step_length


def _build_run(request: Row, max_updates: int) -> Run:
    step_limit = min(max_updates, MAX_STEPS - (request.step_no or 0))
    options = TrainOptions.parse(request.option_text)
    return Run(options, str(request.run_id), classes=(1, -1), max_steps=step_limit)


def _restore_progress(store: ModelStore, requests: Sequence[Row]) -> TrainingProgress:
    weights = store.load().weights
    rows = (
        (str(row.run_id), 0, *(row[name] for name in _STATE_COLUMNS))
        for row in requests
    )
    schema = f"model_name STRING, class_pos INT, {_STATE_SCHEMA}"
    return TrainingProgress(
        weights, create_local_table(weights.sparkSession, rows, schema)
    )
