"""Tests for the optimizers on random problems, including badly scaled and degenerate ones."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfspace.options import TrainOptions
from halfspace.training.blocks import Block
from halfspace.training.multipliers import (
    RowNormStats,
    build_dual_stages,
    build_continuation_runs,
)
from halfspace.training.newton import TrustRegionNewton
from halfspace.training.problem import StopRule
from halfspace.training.quasi_newton import QuasiNewton
from halfspace.training.replicated import (
    ReplicatedSpace,
    evaluate_blocks,
    to_weight_rows,
)
from halfspace.training.runs import Run, Stratum, build_model_spec
from halfspace.training.search import run_optimizers
from tests.brute_force import Data, Objective, read_rows


def make_random_data(seed: int, regression: bool) -> Data:
    rng = np.random.default_rng(seed)
    n_rows = rng.choice([1, 3, 20, 150])
    n_features = rng.choice([1, 4, 30])
    scales = 10.0 ** (rng.uniform(-1, 1, n_features) * rng.choice([0, 1]))
    x = (rng.normal(size=(n_rows, n_features)) + rng.choice([0, 2])) * scales
    x *= rng.random(x.shape) < rng.choice([0.2, 1])
    y = x @ (rng.normal(size=n_features) / scales)
    y += rng.normal(size=n_rows) * rng.choice([0, 1])
    labels = y * rng.choice([0.01, 1, 100]) if regression else np.where(y > 0, 1, -1)
    rows = ([(j + 1, v) for j, v in enumerate(row) if v or not j] for row in x)
    return Data(zip(range(n_rows), labels, rows))


def run_search(data: Data, run: Run, optimizer_cls, w0=None):
    labels, counts = np.unique(data.labels, return_counts=True)
    strata = [
        Stratum(0, 0, y, n, 0, 1, abs(y) * n, None) for y, n in zip(labels, counts)
    ]
    lengths = np.bincount(data.rows)
    folds = np.zeros(len(data.labels))
    keys = {0: data.keys}
    block = Block(
        0, False, data.keys, data.columns, data.values, lengths, data.labels, folds
    )
    log_norms = np.log(block.norms()[block.norms() > 0])
    strata[0] = strata[0]._replace(n_measured=len(log_norms), log_norms=log_norms.sum())
    [problem] = build_model_spec(run, strata).problems
    warm_start = None if w0 is None else to_weight_rows(0, data.keys, w0[None])
    space = ReplicatedSpace(
        {0: problem}, keys, partial(evaluate_blocks, [block], keys), warm_start
    )
    optimizer = optimizer_cls(problem)
    run_optimizers(space, {0: optimizer})
    return optimizer.outcome, space.weights({0: optimizer.best})["w"].to_numpy()


@pytest.mark.parametrize("solver", [0, 2, 3, 4, 5, 6, 11, 13])
@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    cost=st.sampled_from([0.01, 1.0, 10.0]),
    stop=st.sampled_from([None, StopRule(remaining_share=0.01)]),
)
def test_quasi_newton_converges_and_reports_valid_bounds(solver, seed, cost, stop):
    data = make_random_data(seed, solver > 10)
    run = Run(TrainOptions(solver, cost), classes=(1, -1), stop=stop)
    outcome, w = run_search(data, run, QuasiNewton)
    y = (data.labels < 0).astype(int) if solver == 4 else data.labels
    primal = Objective(data, y, solver, cost, 0.1).value(
        w.reshape(2, -1) if solver == 4 else w
    )
    assert outcome.status == "converged"
    assert outcome.objective == pytest.approx(primal)
    assert outcome.dual_objective <= primal * (1 + 1e-9)


@pytest.mark.parametrize("solver", [0, 2, 11])
@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), cost=st.sampled_from([0.01, 1.0, 100.0]))
def test_newton_steps_stay_within_trust_region(solver, seed, cost):
    data = make_random_data(seed, solver > 10)
    run = Run(TrainOptions(solver, cost, eps=1e-4), classes=(1, -1))
    outcome, w = run_search(data, run, TrustRegionNewton)
    Objective(data, data.labels, solver, cost, 0.1).assert_stationary(w, 1e-4)
    assert all(step.step_length <= step.radius for step in outcome.log)
    for step, next_step in zip(outcome.log, outcome.log[1:]):
        assert step.accepted or next_step.radius <= step.radius / 2
        assert step.accepted or next_step.objective == step.objective


def load_unscaled_data(label_col: str, bias: float) -> Data:
    """Load the labeled examples, deliberately scaling every hundredth row's features by 1000."""
    examples = read_rows(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "examples"
    )
    rows = []
    for n, row in enumerate(row for row in examples if row[label_col] is not None):
        entries = [
            (f["idx"], f["val"] * (1 if n % 100 else 1000)) for f in row["features"]
        ]
        rows.append((row["row_id"], row[label_col], entries or [(1, 0.0)]))
    return Data(rows, bias)


@pytest.mark.parametrize(
    "solver, label, excess",
    [(3, "binary_label", 0.01), (4, "class_label", 0.02), (13, "response", 0.02)],
)
def test_nonsmooth_losses_meet_duality_gap_bound_on_unscaled_rows(
    solver, label, excess
):
    data = load_unscaled_data(label, 1.0)
    run = Run(TrainOptions(solver), classes=(1, -1) if solver == 3 else None)
    outcome, w = run_search(data, run, QuasiNewton)
    y = np.unique(data.labels, return_inverse=True)[1] if solver == 4 else data.labels
    w = w.reshape(-1, len(data.keys)) if solver == 4 else w
    assert outcome.status == "converged"
    assert (
        Objective(data, y, solver, 1.0, 0.1).value(w)
        <= (1 + excess) * outcome.dual_objective
    )


def test_ridge_solves_normal_equations_on_unscaled_rows():
    data = load_unscaled_data("response", 1.0)
    _, w = run_search(
        data, Run(TrainOptions(11, tube_p=0.0, eps=1e-6)), TrustRegionNewton
    )
    Objective(data, data.labels, 11).assert_stationary(w, 1e-6)


def test_continuation_solves_dual_on_unscaled_rows():
    data = load_unscaled_data("binary_label", -1.0)
    w = None
    passes = 0
    norms = np.sqrt(np.bincount(data.rows, data.values**2))
    run = Run(
        TrainOptions(1),
        classes=(1, -1),
        stop=StopRule(gradient_norm=0.05 / norms.max()),
    )
    for stage in build_continuation_runs(run, norms.max() / np.median(norms)):
        capped_stage = stage._replace(max_steps=min(stage.max_steps, 200))
        outcome, w = run_search(data, capped_stage, TrustRegionNewton, w)
        passes += outcome.passes
    alpha = 2 * np.maximum(1 - data.labels * data.times(w), 0)
    gradients = data.labels * data.times(data.back(alpha * data.labels)) - 1 + alpha / 2
    assert outcome.status == "converged" and passes < 5000
    assert np.ptp(np.where(alpha > 0, gradients, np.minimum(gradients, 0))) <= 0.1


def test_smoothed_hinge_recovers_dual_variables_on_unscaled_rows():
    data = load_unscaled_data("binary_label", -1.0)
    w = None
    cost = 0.25
    norms = np.sqrt(np.bincount(data.rows, data.values**2))
    norm_stats = RowNormStats(norms.max(), norms.mean(), np.median(norms))
    for stage in build_dual_stages(
        Run(TrainOptions(3, cost), classes=(1, -1)), norm_stats, 1.0
    ):
        outcome, w = run_search(
            data, stage._replace(max_steps=100), TrustRegionNewton, w
        )
    alpha = cost * np.clip((1 - data.labels * data.times(w)) / stage.rounding, 0, 1)
    dual_gradient = 1 - data.labels * data.times(data.back(alpha * data.labels))
    assert outcome.status == "converged"
    assert (
        max(dual_gradient[alpha < cost].max(), -dual_gradient[alpha > 0].min()) <= 0.1
    )


@pytest.mark.parametrize("precision", [np.float16, np.float32, np.float64])
def test_block_arrow_round_trip_is_lossless(precision):
    rng, n = np.random.default_rng(0), 70_000
    values = rng.normal(size=n).astype(precision).astype(float)
    entries = pa.StructArray.from_arrays(
        [rng.permutation(n) << 40, values], ["idx", "val"]
    )
    features = pa.ListArray.from_arrays([0, 0, 1, n], entries)
    columns = {
        "group": [3] * 3,
        "fold": [-2, 0, 200],
        "label": [0.1, 9e99, 1],
        "features": features,
    }
    block = Block.of(pa.table(columns), constant=True)
    [restored] = Block.from_arrow(block.to_arrow())
    assert all(map(np.array_equal, restored, block))


@pytest.mark.parametrize("method", [QuasiNewton, TrustRegionNewton])
def test_unreachable_tolerance_returns_stalled_status(method):
    run = Run(TrainOptions(eps=1e-300), classes=(1, -1))
    outcome, _ = run_search(make_random_data(7, False), run, method)
    assert outcome.status == "stalled"
    assert outcome.gradient_norm < 1e-6 * outcome.start_gradient_norm
