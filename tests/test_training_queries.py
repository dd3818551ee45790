"""Check training query results against optimality conditions recomputed locally."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from halfspace.jobs.queue import cross_validate_requests
from halfspace.queries import training
from halfspace.queries.inputs import load_labelled_examples
from tests.brute_force import Data, Objective, read_rows, to_signed_labels

TABLES = ["hand-made"]


@pytest.mark.parametrize(
    ("query", "label", "solver", "bias", "costs", "tube", "eps"),
    [
        (training.train_logistic, "binary_label", 0, 1, (1, 1), 0, 0.01),
        (
            training.train_squared_hinge_weighted,
            "binary_label",
            2,
            -1,
            (50, 10),
            0,
            0.01,
        ),
        (training.train_l1_squared_hinge, "binary_label", 5, -1, (1, 1), 0, 0.01),
        (training.train_l1_logistic, "binary_label", 6, 1, (1, 1), 0, 0.01),
        (training.train_squared_tube_regression, "response", 11, 1, (1, 1), 0.1, 0.001),
        (training.train_ridge, "response", 11, 1, (1, 1), 0, 1e-6),
    ],
)
def test_gradient_is_within_tolerance(
    spark, tables, query, label, solver, bias, costs, tube, eps
):
    data = Data.from_examples(tables, label, bias)
    objective = Objective(
        data, data.labels, solver, np.where(data.labels > 0, *costs), tube
    )
    objective.assert_stationary(data.vector(query(spark, tables).collect()), eps)


@pytest.mark.parametrize(
    ("query", "label", "solver", "excess"),
    [
        (training.train_hinge, "binary_label", 3, 0.01),
        (training.train_absolute_tube_regression, "response", 13, 0.02),
    ],
)
def test_objective_is_near_the_minimum(spark, tables, query, label, solver, excess):
    data = Data.from_examples(tables, label, bias=1)
    objective = Objective(data, data.labels, solver, tube=0.1)
    objective_value = objective.value(data.vector(query(spark, tables).collect()))
    assert objective_value <= (1 + excess) * objective.minimum()


def test_joint_multiclass_objective_is_near_the_minimum(spark, tables):
    data = Data.from_examples(tables, "class_label")
    classes, class_indices = np.unique(data.labels, return_inverse=True)
    vectors = _group_weight_vectors(
        training.train_joint_multiclass(spark, tables), "class_label"
    )
    assert sorted(vectors) == classes.tolist()
    objective = Objective(data, class_indices, 4)
    objective_value = objective.value(
        np.stack([data.vector(vectors[label]) for label in classes])
    )
    assert objective_value <= 1.02 * objective.minimum()


def test_class_weights_apply_only_to_the_positive_class(spark, tables):
    data = Data.from_examples(tables, "class_label")
    vectors = _group_weight_vectors(
        training.train_one_vs_rest_weighted(spark, tables), "class_label"
    )
    assert set(vectors) == set(data.labels)
    for label, rows in vectors.items():
        y = to_signed_labels(data.labels == label)
        class_weight = {1: 2, 2: 5, 3: 2}.get(label, 1)
        objective = Objective(data, y, 0, np.where(y > 0, 10 * class_weight, 10))
        objective.assert_stationary(data.vector(rows), 0.01)


@pytest.mark.parametrize(
    ("query", "solver", "bias", "order"),
    [
        (training.train_from_text_files, 2, -1, list),
        (training.train_from_shards, 0, 1, sorted),
    ],
)
def test_text_file_training_fits_one_vector_per_class(
    spark, tables, query, solver, bias, order
):
    data = Data.from_lines(tables, bias)
    classes = np.trunc(data.labels)
    vectors = _group_weight_vectors(query(spark, tables), "class_pos", "class_label")
    assert sorted(vectors) == list(enumerate(order(dict.fromkeys(classes))))
    for (_, label), rows in vectors.items():
        Objective(data, to_signed_labels(classes == label), solver).assert_stationary(
            data.vector(rows), 0.01
        )


def test_gradient_ascent_matches_sequential_reference(spark, tables):
    data = Data.from_lines(tables, bias=1)
    y = to_signed_labels(data.labels > 0)
    step_size = min(0.00005, 4 / (data.values @ data.values))
    w = np.zeros(len(data.keys))
    update_norms = [math.inf]
    while len(update_norms) < 2000 and update_norms[-1] >= 0.0001:
        update = step_size * data.back(y / (1 + np.exp(y * data.times(w))))
        w += update
        update_norms.append(np.linalg.norm(update))
    rows = sorted(training.gradient_ascent_logistic(spark, tables).collect())
    assert [row.idx for row in rows] == [0, *data.keys[:-1]]
    assert np.abs([row.w for row in rows] - np.roll(w, 1)).max() < 2e-10
    assert {row[2:] for row in rows} == {
        (len(update_norms) - 1, update_norms[-1] < 0.0001)
    }


def test_multipliers_solve_the_dual(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    rows = sorted(training.support_vectors_dual(spark, tables).collect())
    assert [row.row_id for row in rows] == data.ids
    assert all(row.alpha >= 0 and row.is_support == (row.alpha > 0) for row in rows)
    alpha = np.array([row.alpha for row in rows])
    gradient = data.labels * data.times(data.back(alpha * data.labels)) - 1 + alpha / 2
    assert np.ptp([0, *np.where(alpha > 0, gradient, np.minimum(gradient, 0))]) <= 0.1


def test_wide_model_fits_one_weight_per_feature_id(spark, tables):
    data = _load_wide_data(tables)
    w = data.vector(training.train_wide_logistic(spark, tables).collect(), "feature_id")
    Objective(data, data.labels, 0).assert_stationary(w, 0.01)


def test_dense_vectors_are_padded_and_filtered(spark, tables):
    valid_rows = (
        (row["vec_id"], row["label"], list(enumerate(row["embedding"], 1)))
        for row in read_rows(tables, "embeddings")
        if row["label"] is not None and _all_finite(row["embedding"])
    )
    data = Data(valid_rows, bias=1)
    vectors = _group_weight_vectors(
        training.train_dense_multiclass(spark, tables), "label"
    )
    assert set(vectors) == set(data.labels)
    for label, rows in vectors.items():
        Objective(data, to_signed_labels(data.labels == label), 2).assert_stationary(
            data.vector(rows), 0.01
        )


def test_flat_table_is_trained_and_scored(spark, tables):
    scales = {
        "l_quantity": 1 / 50,
        "l_discount": 10,
        "l_tax": 12.5,
        "l_extendedprice": 1e-5,
    }
    data = Data(
        (
            0,
            row["l_returnflag"] == "R",
            list(enumerate([1, *(row[c] * scales[c] for c in scales)])),
        )
        for row in read_rows(tables, "lineitem")
        if row["l_returnflag"] is not None
        and _all_finite([row[column] for column in scales])
    )
    rows = training.train_score_flat_table(spark, tables).collect()
    y = to_signed_labels(data.labels > 0)
    w = data.vector(rows)
    Objective(data, y, 0).assert_stationary(w, 0.01)
    [(n_rows, accuracy)] = {row[2:] for row in rows}
    assert n_rows == len(y)
    assert accuracy == pytest.approx(
        100 * np.mean(to_signed_labels(data.times(w) > 0) == y)
    )


def test_each_origin_is_trained_on_its_own_rows(spark, tables):
    vectors = _group_weight_vectors(training.train_per_origin(spark, tables), "origin")
    origins = {
        r["origin"] for r in read_rows(tables, "examples") if r["binary_label"]
    } - {None}
    assert set(vectors) <= origins
    for origin in origins:
        data = Data.from_examples(tables, "binary_label", origin=origin)
        Objective(data, data.labels, 0).assert_stationary(
            data.vector(vectors[origin]), 0.01
        )


def test_resumed_training_improves_on_saved_weights(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    rows = training.train_resume_after_stop(spark, tables).collect()
    objective = Objective(data, data.labels, 0)
    saved_w = data.vector(rows, value="w_at_stop")
    final_w = data.vector(rows)
    objective.assert_stationary(final_w, 0.0001)
    assert (
        objective.value(final_w)
        < objective.value(saved_w)
        < objective.value(0 * saved_w)
    )


def test_newton_log_is_consistent(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    log = sorted(training.newton_training_log(spark, tables).collect())
    n_rows = len(data.ids)
    initial_norm = np.linalg.norm(data.back(data.labels)) / 2
    assert log[0][1:4] == pytest.approx(
        (n_rows * math.log(2), initial_norm, initial_norm)
    )
    assert [step.step_no for step in log] == list(range(1, len(log) + 1))
    for step in log:
        assert 0 < step.step_length <= step.radius and step.cg_steps >= 1
        assert step.accepted == (step.actual_drop > 0.0001 * step.predicted_drop)
    for step, next_step in zip(log, log[1:]):
        assert next_step.gradient_norm == step.gradient_norm_after
        reduction = step.actual_drop if step.accepted else 0
        assert next_step.objective == pytest.approx(step.objective - reduction)
    tolerance = 0.01 * min(Counter(data.labels).values()) / n_rows * initial_norm
    assert log[-1].gradient_norm_after <= tolerance < log[-1].gradient_norm


def test_sparsity_path_converges_for_every_cost(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    vectors = _group_weight_vectors(training.l1_sparsity_path(spark, tables), "cost_c")
    assert sorted(vectors) == [0.03125, 0.125, 0.5, 2]
    for cost, rows in vectors.items():
        Objective(data, data.labels, 6, cost).assert_stationary(data.vector(rows), 0.01)


def test_holdout_predictions_match_the_exact_minimizer(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    n_train = 200 * len(data.ids) // 270
    exact_w = Objective(
        data, data.labels, 2, 4.0 * (np.arange(len(data.ids)) < n_train)
    ).minimizer()
    rows = sorted(training.train_test_holdout(spark, tables).collect())
    assert [row[:2] for row in rows] == list(zip(data.ids, data.labels))[n_train:]
    assert all(row.predicted == (1 if row.decision_value > 0 else -1) for row in rows)
    n_mismatches = np.sum(
        [row.predicted for row in rows]
        != to_signed_labels(data.times(exact_w)[n_train:] > 0)
    )
    assert n_mismatches <= max(0.005 * len(rows), 1)


def test_wide_holdout_instances_are_scored_by_feature_id(spark, tables):
    data = _load_wide_data(tables)
    n_train = 3 * len(data.ids) // 4
    exact_w = Objective(
        data, data.labels, 0, np.arange(len(data.ids)) < n_train
    ).minimizer()
    rows = sorted(training.train_test_wide_holdout(spark, tables).collect())
    assert [row[:2] for row in rows] == list(zip(data.ids, data.labels))[n_train:]
    assert [row.decision_value for row in rows] == pytest.approx(
        data.times(exact_w)[n_train:], abs=0.05
    )


def test_cross_validated_classes_match_the_exact_minimizers(spark, tables):
    data = Data.from_lines(tables)
    rows = sorted(training.cross_validate_text_files(spark, tables).collect())
    assert [(row[:2], row.true_label) for row in rows] == list(
        zip(data.ids, data.labels)
    )
    folds = _assign_balanced_folds(rows)
    classes = np.trunc(data.labels)
    n_mismatches = 0
    for fold in range(5):
        train_classes = np.unique(classes[folds != fold])
        minimizers = [
            Objective(
                data, to_signed_labels(classes == c), 2, folds != fold
            ).minimizer()
            for c in train_classes
        ]
        expected = train_classes[np.argmax([data.times(w) for w in minimizers], axis=0)]
        has_nonzero_score = np.any([data.times(w) != 0 for w in minimizers], axis=0)
        is_mismatch = expected != [row.predicted for row in rows]
        n_mismatches += np.sum(is_mismatch & has_nonzero_score & (folds == fold))
    assert n_mismatches <= max(0.005 * len(rows), 1)


def test_cross_validated_responses_match_the_exact_minimizers(spark, tables):
    data = Data.from_examples(tables, "response")
    rows = sorted(training.cross_validate_regression(spark, tables).collect())
    assert [(row.row_id, row.response) for row in rows] == list(
        zip(data.ids, data.labels)
    )
    folds = _assign_balanced_folds(rows)
    expected = sum(
        data.times(Objective(data, data.labels, 11, folds != fold, 0.1).minimizer())
        * (folds == fold)
        for fold in range(5)
    )
    error = np.linalg.norm(expected - [row.predicted for row in rows])
    assert error <= 0.015 * np.linalg.norm(data.labels)


def test_cost_selection_accuracy_matches_the_exact_minimizers(spark, tables):
    data = Data.from_examples(tables, "binary_label")
    rows = sorted(training.select_cost_by_cross_validation(spark, tables).collect())
    folds = np.array(data.ids) % 5
    n_rows = len(data.ids)
    assert [row[:2] for row in rows] == [
        (cost, n_rows) for cost in (0.0625, 0.25, 1, 4, 16)
    ]
    for row in rows:
        expected = 0
        for fold in range(5):
            exact_w = Objective(
                data, data.labels, 0, row.cost_c * (folds != fold)
            ).minimizer()
            expected += np.sum(
                (to_signed_labels(data.times(exact_w) > 0) == data.labels)
                & (folds == fold)
            )
        assert abs(row.n_correct - expected) <= max(0.002 * n_rows, 1)
        assert row.accuracy == pytest.approx(100 * row.n_correct / n_rows)
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.n_correct)
    ]


def test_queued_runs_converge_within_tolerance(spark, tables):
    requests = {
        row.run_id: row
        for row in training.check_train_options(spark, tables).collect()
        if row.verdict == "ok"
        and row.folds is None
        and min(row.weight_factors, default=1) > 0
    }
    runs = training.run_train_requests(spark, tables).collect()
    assert sorted(run.run_id for run in runs) == sorted(requests)
    for run in runs:
        request = requests[run.run_id]
        is_regression = request.solver > 10
        label_column = "response" if is_regression else "binary_label"
        data = Data.from_examples(tables, label_column, request.bias)
        costs = np.full(len(data.ids), request.cost_c)
        for label, class_weight in zip(request.weight_labels, request.weight_factors):
            costs[data.labels == label] *= 1 if is_regression else class_weight
        y = data.labels
        initial_w = np.zeros(len(data.keys))
        if request.solver == 4:
            y = (y < 0).astype(int)
            initial_w = np.stack([initial_w, initial_w])
        objective = Objective(data, y, request.solver, costs, request.tube_p)
        initial = objective.value(initial_w)
        minimum = objective.minimum()
        assert run[1:5] == (request.solver, request.eps, len(y), pytest.approx(initial))
        assert (
            -1e-6 * initial
            <= run.objective - minimum
            <= run.eps * (initial - minimum) + 1e-9
        )


def _load_wide_data(data_dir: str) -> Data:
    features_by_row = defaultdict(Counter)
    for row in read_rows(data_dir, "feature_cells"):
        features_by_row[row["row_id"]][row["feature_id"]] += row["val"] or 0.0
    labelled = Data.from_examples(data_dir, "binary_label")
    return Data(
        (
            row_id,
            label,
            [entry for entry in features_by_row[row_id].items() if entry[1]],
        )
        for row_id, label in zip(labelled.ids, labelled.labels)
    )


def _group_weight_vectors(weights_df, *key_columns: str) -> dict:
    vectors = defaultdict(list)
    for row in weights_df.collect():
        key = tuple(row[column] for column in key_columns)
        vectors[key if len(key) > 1 else key[0]].append(row)
    return vectors


def _assign_balanced_folds(rows: list) -> np.ndarray:
    folds = np.array([row.fold for row in rows])
    assert folds.max() == 4 and np.ptp(np.bincount(folds)) <= 1
    return folds


def _all_finite(values: list | None) -> bool:
    return values is not None and all(
        x is not None and math.isfinite(x) for x in values
    )
