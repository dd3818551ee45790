"""Tests for audits against hand-computed values, and for query side outputs."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict

import pytest

from halfspace.models import Models
from halfspace.operators import audit
from halfspace.queries import audits, matrices, preparation, scoring, training
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import SCHEMAS, create_local_table
from tests.brute_force import read_rows

# Three single-feature examples: (binary label, class label, response, feature value).
EXAMPLES = [(1, 1, 2.0, 1.0), (-1, 2, 0.0, 2.0), (1, 3, 2.0, 4.0)]


@pytest.fixture
def logged_folder(caplog):
    """Return a function that finds a query's output directory in the log, as a user would."""
    caplog.set_level(logging.INFO, "halfspace.plans.workspace")
    return lambda purpose: next(
        r.args[1] for r in caplog.records if r.args[:1] == (purpose,)
    )


def make_audit_inputs(
    spark, task: str, solver: int, classes: list[int], weights: list[float]
) -> tuple:
    """Build the examples DataFrame and a model with C = 2 and SVR epsilon = 0.25."""
    rows = (
        (n, None, *row[:3], [{"idx": 1, "val": row[3]}])
        for n, row in enumerate(EXAMPLES)
    )
    header = 1, "m", task, solver, len(classes) or 2, classes, 1, -1.0, 2.0, 0.25
    weight_rows = [(1, class_pos, 1, w) for class_pos, w in enumerate(weights)]
    return create_local_table(spark, rows, SCHEMAS["examples"]), Models(
        create_local_table(spark, [header], SCHEMAS["models"]),
        create_local_table(spark, weight_rows, SCHEMAS["model_weights"]),
        "model_id",
    )


def test_squared_hinge_objective_and_derivatives(spark):
    # At w = 0.5 the hinge losses are 0.5, 2 and 0 before squaring.
    examples_df, model = make_audit_inputs(spark, "binary", 2, [1, -1], [0.5])
    assert audit.compute_objectives(examples_df, model).collect() == [
        (1, 3, 0.125, 8.5, 8.625)
    ]
    assert audit.compute_gradients(examples_df, model).first().gradient == 0.5 + 4 * (
        -0.5 + 4
    )
    assert (
        audit.compute_hessian_products(examples_df, model, model.weights)
        .first()
        .product
        == 0.5 * 21
    )


@pytest.mark.parametrize(
    ("model", "primal", "dual", "n_support"),
    [
        # The dual coefficients are 2, -2 and 0, which imply a weight of -2.
        (("binary", 3, [1, -1], [0.5]), 0.125 + 2 * 2.5, 4 - 2, 2),
        # Residuals 1.5, -1 and 0 give the same dual coefficients.
        (("regression", 13, [], [0.5]), 0.125 + 2 * 2.0, 4 - 1 - 2, 2),
        # The top-scoring incorrect classes are 2, 1 and 1; the dual implies weights -10, 2 and 8.
        (("multiclass", 4, [1, 2, 3], [0.5, 0.25, 0.0]), 0.15625 + 2 * 5.25, 6 - 84, 6),
    ],
)
def test_duality_gaps(spark, model, primal, dual, n_support):
    [row] = audit.compute_duality_gaps(*make_audit_inputs(spark, *model)).collect()
    assert row == (1, primal, dual, primal - dual, n_support)


def test_l1_violation_report_contains_sum_and_max(spark, odd_tables, logged_folder):
    violations = defaultdict(list)
    for row in audits.l1_optimality_violations(spark, odd_tables).collect():
        violations[row.model_id, row.class_pos].append(row.violation)
    report = spark.read.parquet(f"{logged_folder('l1-violations')}/report").collect()
    expected = {
        key: pytest.approx((sum(values), max(values)))
        for key, values in violations.items()
    }
    assert expected and {row[:2]: row[2:] for row in report} == expected


def test_orphaned_feature_cells_are_reported(spark, odd_tables, logged_folder):
    example_ids = {row["row_id"] for row in read_rows(odd_tables, "examples")}
    cell_row_ids = (row["row_id"] for row in read_rows(odd_tables, "feature_cells"))
    expected = Counter(row_id for row_id in cell_row_ids if row_id not in example_ids)
    preparation.columns_to_examples(spark, odd_tables)
    report = spark.read.parquet(logged_folder("unknown-instances")).collect()
    assert expected and dict(report) == expected


def test_rejected_probability_requests_are_reported(spark, odd_tables, logged_folder):
    solvers = {
        row["model_id"]: row["solver"] for row in read_rows(odd_tables, "models")
    }
    expected = {
        row["request_id"]: (
            "not_logistic" if row["model_id"] in solvers else "unknown_model"
        )
        for row in read_rows(odd_tables, "score_requests")
        if solvers.get(row["model_id"]) not in (0, 6, 7)
    }
    scoring.predict_request_probabilities(spark, odd_tables)
    rejected = spark.read.parquet(f"{logged_folder('probabilities')}/refused").collect()
    assert sorted((row.request_id, row.reason) for row in rejected) == sorted(
        expected.items()
    )


def test_accuracy_by_fold_is_stored_with_selected_model(
    spark, odd_tables, logged_folder
):
    examples = read_rows(odd_tables, "examples")
    fold_sizes = Counter(row["row_id"] % 5 for row in examples if row["binary_label"])
    by_cost = training.select_cost_by_cross_validation(spark, odd_tables).collect()
    by_fold = (
        ModelStore(spark, logged_folder("models"))
        .latest_table("accuracy_by_fold")
        .collect()
    )
    assert all(
        row.accuracy == pytest.approx(100 * row.n_correct / row.n_rows)
        for row in by_fold
    )
    for total in by_cost:
        fold_rows = [row for row in by_fold if row.cost_c == total.cost_c]
        assert {row.fold: row.n_rows for row in fold_rows} == fold_sizes
        assert sum(row.n_correct for row in fold_rows) == total.n_correct


def test_self_check_reports_skipped_systems(spark, odd_tables, logged_folder):
    input_ids = {row["system_id"] for row in read_rows(odd_tables, "matrix_entries")}
    checked_ids = {
        row.system_id for row in matrices.solver_self_check(spark, odd_tables).collect()
    }
    skipped = dict(
        spark.read.parquet(f"{logged_folder('self-check')}/skipped").collect()
    )
    assert skipped and set(skipped) == input_ids - checked_ids
    assert set(skipped.values()) <= {"rejected", "failed"}
