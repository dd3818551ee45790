"""Tests that training results are unaffected by weight distribution strategy or interruptions."""

from __future__ import annotations

import numpy as np
import pytest

from halfspace import settings
from halfspace.options import OptionError, TrainOptions
from halfspace.queries.inputs import load_labelled_examples
from halfspace.sources.model_store import ModelStore
from halfspace.training import minimize
from halfspace.training.ascent import Schedule, run_gradient_ascent
from halfspace.training.fit import fit, fit_many
from halfspace.training.groups import fit_per_group
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.resumable import fit_resumable
from halfspace.training.runs import Run
from tests.brute_force import Data, Objective
from tests.comparison import assert_same_rows

NO_BROADCAST = {settings.BROADCAST_BYTES: 0, settings.TASK_ENTRIES: 200}


@pytest.fixture
def binary(spark, odd_tables):
    return load_labelled_examples(spark, odd_tables, "binary_label")


def test_sharded_training_matches_broadcast_training(spark, odd_tables):
    examples_df = load_labelled_examples(spark, odd_tables, "class_label")
    examples_df = examples_df.selectExpr("*", "pmod(row_id, 2) AS fold")
    runs = [
        Run(TrainOptions.parse(text), text, held_out=fold, max_steps=steps)
        for text, fold, steps in (
            ("-s 6 -B 2", -1, 4),
            ("-s 4 -w3 2", 1, 4),
            ("-s 3 -B 1", 0, 2),
        )
    ]
    broadcast = fit_many(examples_df, runs)
    with settings.override_conf(spark, NO_BROADCAST):
        sharded = fit_many(examples_df, runs)
    assert_same_rows(sharded.models.weights, broadcast.models.weights)
    assert_same_rows(sharded.report(), broadcast.report())


def test_newton_solver_supports_sharded_weights(binary):
    runs = [Run(TrainOptions(bias=1), max_steps=1)]
    results = [
        fit_many(binary, runs, method=TrustRegionNewton, sharded=s)
        for s in (False, True)
    ]
    assert_same_rows(results[0].log(), results[1].log())


def test_batching_and_tree_aggregation_do_not_change_models(
    spark, odd_tables, monkeypatch
):
    examples_df = load_labelled_examples(spark, odd_tables, "class_label")
    runs = [Run(TrainOptions(solver=2, bias=1), max_steps=3)]
    expected_df = fit_many(examples_df, runs).models.weights
    monkeypatch.setattr(minimize, "VECTORS_PER_PASS", 2)
    with settings.override_conf(
        spark, {settings.BROADCAST_BYTES: 256, settings.TASK_ENTRIES: 20}
    ):
        assert_same_rows(
            fit_many(examples_df.repartition(12), runs).models.weights, expected_df
        )


@pytest.mark.parametrize("sharded", [False, True])
def test_training_tolerates_executor_loss_after_every_step(
    binary, lose_executors, sharded
):
    runs = [Run(TrainOptions(), max_steps=5)]
    recovered = fit_many(binary, runs, sharded=sharded, on_update=lose_executors)
    assert_same_rows(recovered.models.weights, fit_many(binary, runs).models.weights)


def test_dual_solver_on_duplicated_rows_matches_primal_with_doubled_cost(binary):
    dual_weights = fit(binary.union(binary), "-s 1 -e 1e-7").models.weights
    assert_same_rows(
        dual_weights, fit(binary, "-s 2 -c 2 -e 1e-8").models.weights, tolerance=1e-5
    )


def test_large_group_training_matches_task_local_training(spark, odd_tables):
    examples_df = load_labelled_examples(spark, odd_tables, "class_label")
    task_local = fit_per_group(examples_df, "origin", "-s 2 -B 1")
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 50}):
        mixed = fit_per_group(examples_df, "origin", "-s 2 -B 1")
    assert_same_rows(mixed.models.headers, task_local.models.headers)
    assert_same_rows(mixed.models.weights, task_local.models.weights, tolerance=1e-7)


def test_per_group_training_supports_sharded_weights(spark, binary):
    task_local = fit_per_group(binary, "origin", "-e 0.5", (1, -1)).models.weights
    with settings.override_conf(
        spark, {settings.BROADCAST_BYTES: 0, settings.TASK_ENTRIES: 60}
    ):
        sharded = fit_per_group(binary, "origin", "-e 0.5", (1, -1)).models.weights
    assert_same_rows(sharded, task_local)


def test_positive_class_is_one_even_when_minus_one_appears_first(binary):
    result = fit(
        binary.selectExpr("*", "label AS place"), "-e 0.5", first_seen_by=["place"]
    )
    assert result.models.headers.first().class_labels == [1, -1]


def test_warns_on_step_limit_and_unused_class_weights(binary, caplog):
    fit_many(binary, [Run(TrainOptions.parse("-s 3 -w9 2"), max_steps=1)])
    assert "label 9 is ignored" in caplog.text
    assert "stopped by the limit of 1 steps" in caplog.text


def test_class_weights_must_be_positive(binary):
    with pytest.raises(OptionError):
        fit(binary, "-w1 -1")


def test_resume_from_checkpoint_requires_same_options_and_data(
    spark, odd_tables, binary, tmp_path
):
    paths = (str(tmp_path / "progress"), str(tmp_path / "model"))
    options = "-B 1 -e 0.001"
    assert fit_resumable(binary, options, *paths, max_updates=1) == (None, None)
    assert not (tmp_path / "model").exists()
    with pytest.raises(ValueError, match="other options"):
        fit_resumable(binary, f"{options} -c 2", *paths)
    with pytest.raises(ValueError, match="other instances"):
        fit_resumable(binary.where("row_id > 0"), options, *paths)

    (tmp_path / "progress" / "_scratch-of-a-killed-save").mkdir()
    with settings.override_conf(spark, NO_BROADCAST):
        fit_resumable(binary, options, *paths, max_updates=1)
    resumed_from, published = fit_resumable(binary, options, *paths)
    data = Data.from_examples(odd_tables, "binary_label", 1)
    store = ModelStore(spark, paths[0])
    objective = Objective(data, -data.labels, 0)
    checkpoints = [
        data.vector(store.load(version).weights.collect())
        for version in store.versions()
    ]
    assert np.all(np.diff([objective.value(w) for w in checkpoints]) < 0)
    assert (
        data.vector(resumed_from.weights.collect()).tolist() == checkpoints[1].tolist()
    )
    objective.assert_stationary(data.vector(published.weights.collect()), 0.001)


@pytest.mark.parametrize(
    "schedule", [Schedule(rate=1.0, max_updates=3), Schedule(max_updates=50)]
)
def test_sharded_gradient_ascent_matches_broadcast(spark, binary, schedule):
    broadcast = run_gradient_ascent(binary, schedule)
    with settings.override_conf(spark, NO_BROADCAST):
        sharded = run_gradient_ascent(binary, schedule)
    assert sharded[1:] == broadcast[1:] == (schedule.max_updates, False)
    assert_same_rows(sharded.weights, broadcast.weights)


def test_gradient_ascent_stops_at_first_update_below_tolerance(odd_tables, binary):
    data = Data.from_examples(odd_tables, "binary_label", bias=1)
    rate = 4 / (data.values @ data.values)
    w = np.zeros(len(data.keys))
    update_norms = []
    while not update_norms or update_norms[-1] >= 0.01:
        update = rate * data.back(
            data.labels / (1 + np.exp(data.labels * data.times(w)))
        )
        w += update
        update_norms.append(np.linalg.norm(update))
    weights, *convergence_info = run_gradient_ascent(
        binary, Schedule(rate=1.0, tolerance=0.01)
    )
    assert convergence_info == [len(update_norms), True]
    assert [row.w for row in sorted(weights.collect())] == pytest.approx(
        np.roll(w, 1), abs=2e-10
    )
