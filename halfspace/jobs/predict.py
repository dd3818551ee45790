"""Run batch prediction on sparse text files using a model file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.formatting import format_numbers
from halfspace.models import Models
from halfspace.operators.evaluation import Quality, overall_quality
from halfspace.operators.scoring import Scorer, with_predictions, with_probabilities
from halfspace.plans.ranking import number_rows, number_within
from halfspace.plans.workspace import new_scratch_path
from halfspace.solvers import SOLVERS
from halfspace.sources.model_text import ModelFileError, read_model
from halfspace.sources.sparse_text import (
    build_line_routes,
    parse_lines,
    log_rejected_lines,
)
from halfspace.sources.tables import create_local_table, write_routed, write_table
from halfspace.sources.text_files import (
    LINE_KEY,
    list_file_names,
    read_lines,
    write_text_file,
    write_text_files,
)

logger = logging.getLogger(__name__)


class PredictionResult(NamedTuple):
    predictions: DataFrame
    """One row per valid line, with ``label``, ``predicted`` and optionally ``probabilities``."""
    quarantine: DataFrame
    class_labels: list[int]
    quality: Quality


def predict_files(
    spark: SparkSession,
    test_path: str,
    model_path: str,
    output_path: str,
    *,
    probabilities: bool = False,
    one_file: bool = False,
    work_path: str | None = None,
) -> PredictionResult:
    """Validate the model file, then run ``predict_lines`` on the files at ``test_path``."""
    model = read_model(spark, model_path)
    lines = read_lines(spark, test_path)
    file_names = list_file_names(spark, test_path)
    return predict_lines(
        lines,
        model,
        output_path,
        probabilities=probabilities,
        one_file=one_file,
        work_path=work_path,
        names=file_names,
    )


def predict_lines(
    lines: DataFrame,
    model: Models,
    output_path: str,
    *,
    probabilities: bool = False,
    one_file: bool = False,
    work_path: str | None = None,
    names: DataFrame | None = None,
) -> PredictionResult:
    """Write one prediction per valid line, to output files named after the input files.

    With ``probabilities``, each file has a header line of ``labels`` and the class labels, and each
    prediction is followed by the probabilities in that order. The ``predictions``, ``quarantine``
    and ``quality`` tables are written under ``work_path``. Pass all file names as ``names`` if some
    files are empty. With ``one_file``, ``output_path`` is a single file, ordered by input file name
    and line number.
    """
    spark = lines.sparkSession
    [header] = model.headers.take(2)
    solver = SOLVERS[header.solver]
    if probabilities and solver.loss != "logistic":
        raise ModelFileError(f"a {solver.name} model gives no probabilities")

    scored = with_predictions(Scorer(model).score_all(parse_lines(lines)))
    columns = [*LINE_KEY, "label", "predicted"]
    output_values = F.array("predicted")
    if probabilities:
        scored = with_probabilities(scored)
        output_values = F.concat(output_values, "probabilities")
        columns.append("probabilities")
    valid_route, quarantine_route = build_line_routes(lines.columns)
    routes = [
        valid_route._replace(name="predictions", columns=columns),
        quarantine_route,
    ]
    work_path = work_path or new_scratch_path(spark, "predict")
    predictions, quarantine = write_routed(scored, routes, work_path)
    log_rejected_lines(quarantine, work_path)

    if one_file:
        names = create_local_table(spark, [("",)], "file_name STRING")
        numbered, _ = number_rows(predictions, LINE_KEY, "before")
        numbered = numbered.withColumns(
            {"file_name": F.lit(""), "position": F.col("before") + 1}
        )
    else:
        numbered = number_within(predictions, ["file_name"], "line_no", "position")
    output_lines = numbered.select(
        "file_name",
        F.expr(f"position + {int(probabilities)} AS line_no"),
        F.rtrim(format_numbers(output_values, "%g ")).alias("line_text"),
    )
    if names is None:
        names = (
            predictions.select("file_name")
            .union(quarantine.select("file_name"))
            .distinct()
        )
    if probabilities:
        header_line = F.lit(" ".join(["labels", *map(str, header.class_labels)]))
        output_lines = output_lines.union(names.select("*", F.lit(1), header_line))
    if one_file:
        write_text_file(output_lines, output_path)
    else:
        write_text_files(output_lines, output_path, names=names)

    metrics = overall_quality(predictions)
    write_table(metrics.as_table(spark), f"{work_path}/quality")
    logger.info("%s", metrics.describe(solver.regression))
    return PredictionResult(predictions, quarantine, header.class_labels, metrics)
