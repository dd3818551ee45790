"""Queries for model training, validation and hyperparameter tuning."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.prediction import sigmoid
from halfspace.jobs import queue, train
from halfspace.models import Models
from halfspace.operators import cells, instances
from halfspace.operators.catalog import get_labelled_weights
from halfspace.operators.evaluation import overall_quality
from halfspace.operators.scoring import Scorer, with_predictions
from halfspace.options import TrainOptions
from halfspace.plans.workspace import materialize, new_scratch_path
from halfspace.queries.inputs import (
    BINARY_LABELS,
    restore_example_files,
    load_labelled_examples,
    load_train_requests_and_examples,
)
from halfspace.queries.preparation import CLASS_WEIGHTING
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import load_table, table_path, write_table
from halfspace.sources.text_files import LINE_KEY
from halfspace.training.fit import fit, fit_many
from halfspace.training.groups import fit_per_group
from halfspace.training.multipliers import solve_dual
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.resumable import fit_resumable
from halfspace.training.runs import Run
from halfspace.training.validation import cross_validate, select_cost

logger = logging.getLogger(__name__)

_WEIGHT_COLUMNS = ("CAST(idx AS INT)", "w")
_HOLDOUT_COLUMNS = (
    "row_id",
    "CAST(label AS INT) AS binary_label",
    "z[0] AS decision_value",
    "CAST(predicted AS INT)",
)


def train_from_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a squared-hinge classifier on text files and save it as a model file."""
    model_path = f"{new_scratch_path(spark, 'model-file')}/trained.model"
    fitted = train.train_to_file(
        spark, "-s 2", restore_example_files(spark, sf_dir), model_path
    )
    return _select_weights_by_class(fitted.models, "class_pos", "class_label")


def train_from_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train one logistic model with a bias on all files in a folder and save it as tables."""
    shards_path = restore_example_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "models")
    result = train.train_to_tables(spark, "-s 0 -B 1", shards_path, output_path)
    return _select_weights_by_class(result.model, "class_pos", "class_label")


def gradient_ascent_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train unregularized logistic regression by gradient ascent with a fixed learning rate."""
    weights, n_updates, converged = train.ascend_files(
        spark, table_path(sf_dir, "example_lines")
    )
    return weights.selectExpr(
        *_WEIGHT_COLUMNS, f"{n_updates} AS n_updates", f"{converged} AS converged"
    )


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train L2-regularized logistic regression with a bias term."""
    return _train_weight_vector(spark, sf_dir, "binary_label", "-s 0 -B 1")


def train_squared_hinge_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a squared-hinge classifier with a class weight of 5 for positive instances."""
    return _train_weight_vector(
        spark, sf_dir, "binary_label", "-s 2 -c 10 -w1 5 -w-1 1"
    )


def train_hinge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a hinge-loss support vector classifier to within 1% of the optimal objective."""
    return _train_weight_vector(spark, sf_dir, "binary_label", "-s 3 -B 1")


def train_l1_squared_hinge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a sparse, L1-regularized squared-hinge classifier."""
    return _train_weight_vector(spark, sf_dir, "binary_label", "-s 5")


def train_l1_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train sparse, L1-regularized logistic regression with a bias term."""
    return _train_weight_vector(spark, sf_dir, "binary_label", "-s 6 -B 1")


def train_squared_tube_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train support vector regression with the squared epsilon-insensitive loss."""
    return _train_weight_vector(spark, sf_dir, "response", "-s 11 -B 1")


def train_absolute_tube_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train outlier-robust support vector regression to within 2% of the optimal objective."""
    return _train_weight_vector(spark, sf_dir, "response", "-s 13 -B 1")


def train_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train ridge regression; the reported gradient norm is the normal equations' residual."""
    options = "-s 11 -p 0 -B 1 -e 1e-6"
    return _train_weight_vector(
        spark, sf_dir, "response", options, method=TrustRegionNewton
    )


def train_joint_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a joint (Crammer-Singer) multiclass SVM to within 2% of the optimal objective."""
    fitted = fit(load_labelled_examples(spark, sf_dir, "class_label"), "-s 4")
    return _select_weights_by_class(fitted.save(), "class_label")


def train_one_vs_rest_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train class-weighted one-vs-rest logistic models in shared passes over the data."""
    fitted = fit(
        load_labelled_examples(spark, sf_dir, "class_label"), f"-s 0 {CLASS_WEIGHTING}"
    )
    return _select_weights_by_class(fitted.save(), "class_label")


def support_vectors_dual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve the squared-hinge dual problem and return each instance's Lagrange multiplier."""
    solution = solve_dual(
        load_labelled_examples(spark, sf_dir, "binary_label"), ["row_id"]
    )
    ModelStore(spark, new_scratch_path(spark, "models")).save(
        solution.model, report=solution.report
    )
    return solution.multipliers


def train_wide_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train logistic regression on the wide feature set without collecting the weights."""
    wide_instances = materialize(_load_wide_instances(spark, sf_dir))
    saved_model = fit(
        wide_instances, "-s 0", classes=BINARY_LABELS, sharded=True
    ).save()
    return saved_model.weights.selectExpr("idx AS feature_id", "w")


def train_dense_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a one-vs-rest squared-hinge classifier on dense embeddings."""
    vectors = instances.from_arrays(
        load_table(spark, sf_dir, "embeddings"), "embedding"
    )
    result = train.train_and_store(
        instances.select_labelled(vectors, "label"), "-s 2 -B 1"
    )
    return _select_weights_by_class(result.model, "class_label AS label")


def train_score_flat_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict returned line items from their numeric columns; index 0 is the bias term."""
    feature_exprs = [
        "l_quantity / 50",
        "l_discount * 10",
        "l_tax * 12.5",
        "l_extendedprice / 100000",
    ]
    line_items = load_table(spark, sf_dir, "lineitem", spread=True).where(
        "l_returnflag IS NOT NULL"
    )
    keys = ["l_orderkey", "l_linenumber"]
    examples = instances.select_labelled(
        instances.from_table(line_items, feature_exprs),
        "IF(l_returnflag = 'R', 1, -1)",
        keep=keys,
    )
    run = Run(
        TrainOptions(solver=0, bias=1.0),
        classes=BINARY_LABELS,
        min_features=len(feature_exprs),
    )
    model = fit_many(examples, [run]).save()

    scored = with_predictions(Scorer(model).score_all(examples))
    probability_sql = f"{sigmoid('z[0]')} AS probability"
    predictions = scored.selectExpr(*keys, "label", "predicted", probability_sql)
    metrics = overall_quality(
        write_table(predictions, new_scratch_path(spark, "predictions"))
    )
    logger.info("%s", metrics.describe(regression=False))
    return model.dense_weights().select(
        F.expr(f"CAST(IF(idx > {len(feature_exprs)}, 0, idx) AS INT) AS idx"),
        "w",
        F.expr(f"{metrics.n_rows}L AS n_rows"),
        F.expr(f"try_divide(100D * {metrics.n_correct}, {metrics.n_rows}) AS accuracy"),
    )


def train_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an independent logistic classifier for each source site (``origin``)."""
    fitted = fit_per_group(
        load_labelled_examples(spark, sf_dir, "binary_label"),
        "origin",
        "-s 0",
        BINARY_LABELS,
    )
    store = ModelStore(spark, new_scratch_path(spark, "models"), key="origin")
    return store.save(fitted.models, report=fitted.report).weights.selectExpr(
        "origin", *_WEIGHT_COLUMNS
    )


def train_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop training after two updates, then resume from the checkpoint and finish."""
    examples = load_labelled_examples(spark, sf_dir, "binary_label")
    folder = new_scratch_path(spark, "resumable")
    fit_args = (examples, "-s 0 -e 0.0001", f"{folder}/progress", f"{folder}/model")
    fit_resumable(*fit_args, classes=BINARY_LABELS, max_updates=2)
    checkpoint, final_model = fit_resumable(*fit_args, classes=BINARY_LABELS)
    checkpoint_weights = (
        checkpoint.weights if checkpoint else final_model.weights.limit(0)
    )
    joined_weights = final_model.weights.join(
        checkpoint_weights.selectExpr("idx", "w AS w_at_stop"), "idx", "left"
    )
    return joined_weights.selectExpr(
        "CAST(idx AS INT)", "coalesce(w_at_stop, 0D) AS w_at_stop", "w"
    )


def newton_training_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train logistic regression with the trust-region Newton method and return the log."""
    examples = load_labelled_examples(spark, sf_dir, "binary_label")
    fitted = fit(examples, "-s 0", classes=BINARY_LABELS, method=TrustRegionNewton)
    fitted.save()
    return fitted.log().drop("model_name", "class_pos")


def l1_sparsity_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train L1 logistic models for four values of C; weaker penalties select more features."""
    costs = (0.03125, 0.125, 0.5, 2.0)
    runs = [
        Run(TrainOptions(solver=6, cost_c=cost), str(cost), BINARY_LABELS)
        for cost in costs
    ]
    saved_models = fit_many(
        load_labelled_examples(spark, sf_dir, "binary_label"), runs
    ).save()
    return saved_models.weights_with("cost_c").selectExpr("cost_c", *_WEIGHT_COLUMNS)


def train_test_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the first 200/270 of the instances and predict on the holdout set."""
    examples = load_labelled_examples(spark, sf_dir, "binary_label")
    options = "-s 2 -c 4 -e 0.0003"
    holdout = train.train_and_test(
        examples, ["row_id"], Fraction(200, 270), options, BINARY_LABELS
    )
    return holdout.predictions.selectExpr(*_HOLDOUT_COLUMNS)


def train_test_wide_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the first 75% of the wide instances and predict on the remaining 25%."""
    wide_instances = materialize(_load_wide_instances(spark, sf_dir))
    holdout = train.train_and_test(
        wide_instances, ["row_id"], Fraction(3, 4), "-s 0 -e 0.001", BINARY_LABELS
    )
    return holdout.predictions.selectExpr(*_HOLDOUT_COLUMNS)


def cross_validate_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a squared-hinge classifier's out-of-fold prediction for each line (five folds)."""
    path = table_path(sf_dir, "example_lines")
    validation = train.cross_validate_files(spark, "-s 2 -v 5 -e 0.001", path)
    return validation.predictions.selectExpr(
        *LINE_KEY, "fold", "label AS true_label", "predicted"
    )


def cross_validate_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold predictions for support vector regression (five folds)."""
    examples = load_labelled_examples(spark, sf_dir, "response")
    validation = cross_validate(examples, ["row_id"], "-s 11 -v 5 -e 0.0002")
    return validation.predictions.selectExpr(
        "row_id", "fold", "label AS response", "predicted"
    )


def select_cost_by_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search C for logistic regression and save the model trained with the best value."""
    examples = load_labelled_examples(spark, sf_dir, "binary_label")
    examples_with_fold = examples.withColumn(
        "fold", F.expr("CAST(pmod(row_id, 5) AS INT)")
    )
    costs = (0.0625, 0.25, 1.0, 4.0, 16.0)
    selection = select_cost(
        examples_with_fold, "-s 0 -v 5 -e 0.001", costs, BINARY_LABELS
    )
    selection.final.save(accuracy_by_fold=selection.by_fold)
    return selection.by_cost


def check_train_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the option strings of queued requests before training starts."""
    return queue.check_requests(load_table(spark, sf_dir, "train_requests"))


def run_train_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model for each queued request with valid options."""
    return queue.run_requests(
        *load_train_requests_and_examples(spark, sf_dir),
        new_scratch_path(spark, "models"),
    )


def cross_validate_train_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold metrics for each queued request that specifies cross-validation."""
    return queue.cross_validate_requests(
        *load_train_requests_and_examples(spark, sf_dir)
    )


def _load_wide_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels = load_labelled_examples(spark, sf_dir, "binary_label").select(
        "row_id", "label"
    )
    return cells.assemble(load_table(spark, sf_dir, "feature_cells"), labels)


def _train_weight_vector(
    spark: SparkSession,
    sf_dir: str,
    label_column: str,
    options: str,
    **fit_kwargs: object,
) -> DataFrame:
    saved_model = fit(
        load_labelled_examples(spark, sf_dir, label_column),
        options,
        classes=BINARY_LABELS,
        **fit_kwargs,
    ).save()
    return saved_model.weights.selectExpr(*_WEIGHT_COLUMNS)


def _select_weights_by_class(model: Models, *class_columns: str) -> DataFrame:
    return get_labelled_weights(model).selectExpr(*class_columns, *_WEIGHT_COLUMNS)
