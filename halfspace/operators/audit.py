"""Evaluate stored models on current data: objectives, derivatives, optimality and margins.

Every function scans the examples once for all models. Per-feature sums use map-side aggregation,
so only partial results are shuffled. Each model header provides ``cost_c``, ``tube_p`` and the
``task``, which identifies the label column the model was trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.functions.losses import LOSS_SECOND_DERIVATIVE, LOSS, LOSS_DERIVATIVE
from halfspace.functions.prediction import IS_REGRESSION, N_VECTORS
from halfspace.functions.vectors import make_entry
from halfspace.models import Models
from halfspace.operators.catalog import compute_weight_norms
from halfspace.operators.scoring import Scorer, with_predictions
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.solvers import solver_condition

TASK_LABEL = """CASE task WHEN 'binary' THEN binary_label
                          WHEN 'multiclass' THEN class_label
                          ELSE response END"""

_IS_L1 = solver_condition(l1=True)
_IS_SMOOTH = " OR ".join(
    solver_condition(loss=loss, l1=False)
    for loss in ("logistic", "squared_hinge", "squared_tube")
)
_PENALTY = f"IF({_IS_L1}, norm1, sq_norm / 2)"


def rank_models(examples: DataFrame, models: Models) -> DataFrame:
    """Each model's error rate or mean squared error, and its rank among those of its task."""
    error = f"IF({IS_REGRESSION}, pow(predicted - label, 2), CAST(predicted != label AS DOUBLE))"
    metrics = (
        with_predictions(_score_examples(examples, models))
        .groupBy(models.key, "task")
        .agg(F.count("*").alias("n_rows"), F.expr(f"avg({error}) AS mean_error"))
    )
    rank = f"row_number() OVER (PARTITION BY task ORDER BY mean_error, {models.key})"
    return metrics.withColumn("task_rank", F.expr(rank))


def compute_margins(examples: DataFrame, models: Models) -> DataFrame:
    """Compute the ``margin`` and ``misclassified`` flag for each example and binary model."""
    scored = _score_examples(examples, models.where("task = 'binary'"))
    return with_predictions(scored).selectExpr(
        models.key,
        "row_id",
        "IF(label = class_labels[0], z[0], -z[0]) + 0D AS margin",
        "predicted != label AS misclassified",
    )


def compute_margin_quantiles(
    examples: DataFrame, models: Models, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the margins, with a rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        compute_margins(examples, models)
        .groupBy(models.key)
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("margin", fractions, 10_000).alias("q"),
        )
    )
    points = F.inline(F.arrays_zip(F.lit(list(percentiles)), "q")).alias(
        "pct", "margin"
    )
    return quantiles.select("*", points).select(models.key, "pct", "n_rows", "margin")


def compute_objectives(examples: DataFrame, models: Models) -> DataFrame:
    """Compute each model's training objective as ``penalty`` plus ``loss``."""
    losses = (
        _explode_by_vector(_score_examples(examples, models))
        .groupBy(models.key)
        .agg(
            F.expr("count_if(class_pos = 0) AS n_rows"), F.expr(f"sum({LOSS}) AS total")
        )
    )
    return (
        compute_weight_norms(models)
        .join(losses, models.key, "left")
        .selectExpr(
            models.key,
            "coalesce(n_rows, 0) AS n_rows",
            f"{_PENALTY} AS penalty",
            "cost_c * coalesce(total, 0D) AS loss",
        )
        .withColumn("objective", F.expr("penalty + loss"))
    )


def compute_gradients(examples: DataFrame, models: Models) -> DataFrame:
    """Compute the objective's ``gradient`` per weight, for models with a smooth objective."""
    models = models.where(_IS_SMOOTH)
    sums = _sum_by_feature(
        _explode_by_vector(_score_examples(examples, models)),
        models.key,
        LOSS_DERIVATIVE,
    )
    return _add_to_weights(models, sums, "gradient")


def compute_hessian_products(
    examples: DataFrame, models: Models, directions: DataFrame
) -> DataFrame:
    """Compute each smooth objective's Hessian-vector ``product``, shaped like the weights."""
    models = models.where(_IS_SMOOTH)
    direction_models = Models(models.headers, directions, models.key)
    # Append the directions as extra weight vectors so that one scan computes both dot products.
    extra_vectors = direction_models.weights_with("solver", "nr_class").selectExpr(
        models.key, f"class_pos + {N_VECTORS} AS class_pos", "idx", "w"
    )
    stacked = Models(
        models.headers, models.weights.unionByName(extra_vectors), models.key
    )
    scored = _with_task_label(Scorer(stacked, f"2 * {N_VECTORS}").score_all(examples))
    terms = _explode_by_vector(scored).where(f"class_pos < {N_VECTORS}")
    sums = _sum_by_feature(
        terms, models.key, f"{LOSS_SECOND_DERIVATIVE} * z[class_pos + {N_VECTORS}]"
    )
    return _add_to_weights(direction_models, sums, "product")


def compute_l1_violations(examples: DataFrame, models: Models) -> DataFrame:
    """Compute the optimality violation of each coordinate of the L1-regularized models.

    A coordinate is included if it has a non-zero weight, occurs in the examples or is the bias.
    """
    models = models.where(_IS_L1)
    weight_keys = [models.key, "class_pos", "idx"]
    terms = _explode_by_vector(_score_examples(examples, models))
    biases = models.headers.where("bias >= 0").selectExpr(
        models.key,
        f"explode(sequence(0, {N_VECTORS} - 1)) AS class_pos",
        "nr_feature + 1 AS idx",
    )
    return (
        _sum_by_feature(terms, models.key, LOSS_DERIVATIVE, keep_zeros=True)
        .unionByName(models.weights_with().where("w != 0"), allowMissingColumns=True)
        .unionByName(biases, allowMissingColumns=True)
        .groupBy(*weight_keys)
        .agg(
            F.expr("coalesce(sum(total), 0D) AS g"), F.expr("coalesce(sum(w), 0D) AS w")
        )
        .selectExpr(
            *weight_keys,
            "g AS loss_gradient",
            "IF(w = 0, greatest(abs(g) - 1, 0D), abs(g + sign(w))) AS violation",
        )
    )


def compute_duality_gaps(examples: DataFrame, models: Models) -> DataFrame:
    """Bound each L2-regularized model's suboptimality by its duality gap, without retraining.

    The loss derivatives at the stored weights give a feasible dual point. By the Fenchel-Young
    equality, each example adds ``loss - derivative * score`` to the dual value for any loss.
    """
    models = models.where(f"NOT {_IS_L1}")
    terms = with_pushdown_barrier(
        _explode_by_vector(_score_examples(examples, models)), loss=f"cost_c * {LOSS}"
    )
    # The logistic loss derivative is mathematically non-zero, even where it underflows.
    is_support_vector = f"factor != 0 OR {solver_condition(loss='logistic')}"
    per_feature = (
        _explode_features(terms, LOSS_DERIVATIVE, keep_zeros=True)
        .where("idx = 0 OR factor != 0")
        .groupBy(models.key, "class_pos", "idx")
        .agg(
            F.expr("sum(factor * x) AS total"),
            F.expr("sum(IF(idx = 0, loss, 0D)) AS loss"),
            F.expr("sum(IF(idx = 0, loss - factor * score, 0D)) AS dual"),
            F.expr(f"count_if(idx = 0 AND ({is_support_vector})) AS n_support"),
        )
    )
    totals = per_feature.groupBy(models.key).agg(
        F.expr("sum(loss) AS loss"),
        F.expr("sum(dual) - sum(total * total) / 2 AS dual"),
        F.expr("sum(n_support) AS n_support"),
    )
    primal = f"{_PENALTY} + coalesce(loss, 0D)"
    dual = "coalesce(dual, 0D)"
    return (
        compute_weight_norms(models)
        .join(totals, models.key, "left")
        .selectExpr(
            models.key,
            f"{primal} AS primal_value",
            f"{dual} AS dual_value",
            f"greatest({primal} - {dual}, 0D) AS gap",
            "coalesce(n_support, 0) AS n_support",
        )
    )


def _score_examples(examples: DataFrame, models: Models) -> DataFrame:
    return _with_task_label(Scorer(models).score_all(examples))


def _with_task_label(scored: DataFrame) -> DataFrame:
    return scored.withColumn("label", F.expr(TASK_LABEL)).where("label IS NOT NULL")


def _explode_by_vector(scored: DataFrame) -> DataFrame:
    """Explode to one row per example and weight vector, with ``score`` and target ``y``.

    Examples whose class is not among the model's labels are dropped.
    """
    is_known_class = f"IF({IS_REGRESSION}, true, array_contains(class_labels, try_cast(label AS INT)))"
    target = (
        f"IF({IS_REGRESSION}, label, IF(label = get(class_labels, class_pos), 1D, -1D))"
    )
    exploded = scored.where(is_known_class).selectExpr(
        "*", "posexplode(z) AS (class_pos, score)"
    )
    return exploded.withColumn("y", F.expr(target))


def _explode_features(
    terms: DataFrame, factor_expr: str, keep_zeros: bool
) -> DataFrame:
    """Explode features up to ``nr_feature`` into values ``x``, always adding the bias at index 0."""
    weighted = with_pushdown_barrier(terms, factor=f"cost_c * {factor_expr}")
    return (
        (weighted if keep_zeros else weighted.where("factor != 0"))
        .selectExpr("*", f"inline(concat(array({make_entry(0, 1)}), features))")
        .where("idx <= nr_feature")
        .withColumn("x", F.expr("IF(idx = 0, greatest(bias, 0D), val)"))
    )


def _sum_by_feature(
    terms: DataFrame, key: str, factor_expr: str, keep_zeros: bool = False
) -> DataFrame:
    """Sum ``cost_c * factor_expr * x`` into ``total`` per model, weight vector and feature."""
    return (
        _explode_features(terms, factor_expr, keep_zeros)
        .where("idx > 0 OR bias >= 0")
        .groupBy(key, "class_pos", F.expr("IF(idx = 0, nr_feature + 1, idx) AS idx"))
        .agg(F.expr("sum(factor * x) AS total"))
    )


def _add_to_weights(models: Models, sums: DataFrame, output_col: str) -> DataFrame:
    weight_keys = [models.key, "class_pos", "idx"]
    joined = models.dense_weights().join(sums, weight_keys, "left")
    return joined.selectExpr(*weight_keys, f"w + coalesce(total, 0D) AS {output_col}")
