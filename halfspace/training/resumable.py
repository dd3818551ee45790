"""Training that survives the loss of the whole application."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.models import Models
from halfspace.options import TrainOptions
from halfspace.sources.model_store import ModelStore
from halfspace.training.fit import FitResult, TrainingProgress, fit_many
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.problem import Problem
from halfspace.training.quasi_newton import QuasiNewton
from halfspace.training.runs import Run
from halfspace.training.search import Optimizer


class TrainingAttempt(NamedTuple):
    resumed_from: Models | None
    """The saved weights that this attempt started with."""
    published: Models | None
    """The final model, if this attempt finished it."""


def fit_resumable(
    instances: DataFrame,
    options: TrainOptions | str,
    progress_path: str,
    output_path: str,
    *,
    classes: tuple[int, ...] | None = None,
    max_updates: int = 1000,
) -> TrainingAttempt:
    """Continue from the last complete save in ``progress_path``, saving after every update.

    The model appears in ``output_path`` only when training has finished. An attempt that runs out
    of ``max_updates``, like one that is killed, leaves just its progress behind.
    """
    run = Run(TrainOptions.parse(options), classes=classes, max_steps=max_updates)
    signature = repr((run.options, classes))
    store = ModelStore(instances.sparkSession, progress_path)
    saved = progress = None
    if store.versions():
        report = store.latest_table("report")
        if not report.where(F.col("signature") != signature).isEmpty():
            raise ValueError(
                f"the progress in {progress_path} was made with other options"
            )
        saved = store.load(store.versions()[-1])
        progress = TrainingProgress(saved.weights, report)

    def save(current: FitResult) -> None:
        signed = current.report().withColumn("signature", F.lit(signature))
        store.save(current.models, report=signed)

    fitted = fit_many(
        instances, [run], method=_choose_optimizer, resume=progress, on_update=save
    )
    interrupted = any(outcome.status == "step_limit" for outcome in fitted.outcomes)
    return TrainingAttempt(saved, None if interrupted else fitted.save(output_path))


def _choose_optimizer(problem: Problem) -> Optimizer:
    return (
        TrustRegionNewton if TrustRegionNewton.applies_to(problem) else QuasiNewton
    )(problem)
