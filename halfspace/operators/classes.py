"""Class statistics, class ordering and one-vs-rest decomposition into binary problems."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.options import TrainOptions
from halfspace.plans.joins import join_lookup
from halfspace.plans.ranking import number_rows, add_running_totals
from halfspace.plans.workspace import materialize
from halfspace.sources.tables import create_local_table

logger = logging.getLogger(__name__)

# The class is the label truncated toward zero and clamped to the int32 range a model can store.
CLASS_OF_LABEL = f"CAST(least(greatest(label, {-(2**31)}D), {2**31 - 1}D) AS INT)"


class BinaryProblem(NamedTuple):
    positive: int
    positive_cost: float
    negative_cost: float


def build_binary_problems(
    classes: Sequence[int], options: TrainOptions
) -> list[BinaryProblem]:
    """Build a one-vs-rest problem per class, or a single problem if there are two classes.

    In one-vs-rest problems, only the positive class's weight applies. With two classes, both
    class weights apply.
    """
    if len(classes) == 2:
        return [BinaryProblem(classes[0], *map(options.class_cost, classes))]
    return [
        BinaryProblem(label, options.class_cost(label), options.cost_c)
        for label in classes
    ]


def warn_unused_class_weights(classes: Sequence[int], options: TrainOptions) -> None:
    for label in sorted({label for label, _ in options.class_factors} - set(classes)):
        logger.warning(
            "class factor for label %d is ignored: no instance has that label", label
        )


def describe_classes(
    df: DataFrame, label_col: str, order_col: str, eps: float = 0.01
) -> DataFrame:
    """Return each class's size, sorted and first-seen positions, and stopping tolerance.

    If the only classes are 1 and -1, the first-seen order starts with 1 so that positive decision
    values predict 1. ``class_start`` is the total row count of the preceding classes in that order.
    """
    by_class = df.dropna(subset=[label_col]).groupBy(label_col)
    classes = materialize(
        by_class.agg(F.count("*").alias("n_rows"), F.min(order_col).alias("first"))
    )
    is_signed_binary = {row[label_col] for row in classes.take(3)} == {-1, 1}
    first_seen_order = [F.desc(label_col)] if is_signed_binary else ["first", label_col]
    classes, _ = number_rows(classes, [label_col], "sorted_pos")
    classes, (_, total_rows) = add_running_totals(
        classes, first_seen_order, first_seen_pos="1", class_start="n_rows"
    )
    return classes.selectExpr(
        label_col,
        "n_rows",
        "CAST(sorted_pos AS INT)",
        "CAST(first_seen_pos AS INT)",
        "class_start",
        f"{eps}D * greatest(least(n_rows, {total_rows} - n_rows), 1) / {total_rows} AS stop_tolerance",
    )


def group_by_class(df: DataFrame, label_col: str, key: str) -> DataFrame:
    """Return each labelled row's ``class_pos`` and ``grouped_pos`` in a stable sort by class."""
    labelled = df.select(key, label_col).dropna(subset=[label_col])
    class_positions, _ = number_rows(
        labelled.select(label_col).distinct(), [label_col], "class_pos"
    )
    grouped, _ = number_rows(labelled, [label_col, key], "grouped_pos")
    return join_lookup(
        grouped, class_positions, [label_col], spread_by=[key]
    ).selectExpr(key, label_col, "CAST(class_pos AS INT)", "grouped_pos")


def build_binary_targets(
    df: DataFrame, label_col: str, key: str, options: TrainOptions
) -> DataFrame:
    """Compute the target ``y`` and ``row_cost`` for each labelled row and binary problem.

    See ``build_binary_problems`` for how the problems are defined.
    """
    labelled = df.select(key, label_col).dropna(subset=[label_col])
    classes = materialize(
        labelled.selectExpr(f"CAST({label_col} AS INT) AS positive_label").distinct()
    )
    weighted_labels = sorted({label for label, _ in options.class_factors})
    matched_classes = classes.where(
        F.col("positive_label").isin(weighted_labels)
    ).collect()
    warn_unused_class_weights([row[0] for row in matched_classes], options)
    if len(sample_labels := sorted(row[0] for row in classes.take(3))) <= 2:
        schema = "positive_label INT, positive_cost DOUBLE, negative_cost DOUBLE"
        problems = create_local_table(
            df.sparkSession, build_binary_problems(sample_labels, options), schema
        )
    else:
        default_cost = F.lit(float(options.cost_c))
        class_costs = (
            F.when(F.col("positive_label") == c, options.class_cost(c))
            for c in weighted_labels
        )
        costs = {
            "positive_cost": F.coalesce(*class_costs, default_cost),
            "negative_cost": default_cost,
        }
        problems = classes.withColumns(costs)
    # Cross join by hashing the rows into buckets and replicating the problems to every bucket.
    n_buckets = settings.shuffle_partitions(df.sparkSession)
    bucketed = labelled.withColumn("_share", F.pmod(F.hash(key), n_buckets))
    replicated = problems.withColumn(
        "_share", F.expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    joined = join_lookup(bucketed, replicated, ["_share"], spread_by=[key])
    return joined.selectExpr(
        "positive_label",
        key,
        f"IF({label_col} = positive_label, 1, -1) AS y",
        f"IF({label_col} = positive_label, positive_cost, negative_cost) AS row_cost",
    )
