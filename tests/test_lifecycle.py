"""Tests for refits, rollouts, file handoffs and queued training against single-node references."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from halfspace.jobs.refit import refit_store
from halfspace.jobs.rollout import roll_out
from halfspace.jobs.sessions import run_session
from halfspace.options import OptionError
from halfspace.queries import model_files, training
from halfspace.queries.inputs import load_stored_models
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import SCHEMAS, load_table, create_local_table
from tests.brute_force import Data, read_rows
from tests.comparison import assert_same_rows, run_sql

TABLES = ["hand-made"]


def test_refit_with_looser_tolerance_keeps_better_weights(spark, odd_tables, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    examples_df = load_table(spark, odd_tables, "examples")
    models = load_stored_models(spark, odd_tables).where(
        "solver = 0 AND task = 'binary'"
    )
    store.save(models.keyed_by("model_name"))
    precise_weights = refit_store(store, examples_df, excess=1e-6).weights.toArrow()
    assert_same_rows(
        refit_store(store, examples_df, excess=0.5).weights, precise_weights
    )
    assert {row.outcome for row in store.latest_table("refit").collect()} == {"kept"}


def test_rollout_predicts_with_new_model_files_and_can_be_rerun(
    spark, tables, tmp_path
):
    models = {
        model["model_id"]: model | {"w": {}} for model in read_rows(tables, "models")
    }
    for row in read_rows(tables, "model_weights"):
        models[row["model_id"]]["w"][row["class_pos"], row["idx"]] = row["w"]
    file_statuses = run_sql(model_files.CHECK_MODEL_FILES_SQL, tables).to_pylist()
    valid_files = {
        file["file_name"] for file in file_statuses if file["status"] == "ok"
    }
    lines = sorted(read_rows(tables, "model_lines"), key=lambda line: line["line_no"])
    new_models = {
        key: _parse_model(
            [r["line_text"] for r in lines if r["file_name"] == model["model_name"]]
        )
        for key, model in models.items()
        if model["model_name"] in valid_files
    }
    requests = {row["request_id"]: row for row in read_rows(tables, "score_requests")}
    input_dfs = [
        load_table(spark, tables, name) for name in ("model_lines", "score_requests")
    ]
    rollout_args = load_stored_models(spark, tables), *input_dfs, str(tmp_path)

    predictions = sorted(roll_out(*rollout_args).collect())
    rejected = spark.read.parquet(f"{tmp_path}/refused").collect()
    assert sorted(row.request_id for row in predictions + rejected) == sorted(requests)
    assert not {row.model_id for row in rejected} & set(models)
    assert any(row.replaced for row in predictions)
    for row in predictions:
        old, features = models[row.model_id], requests[row.request_id]["features"] or []
        expected = [
            _predict(model, features)
            for model in (old, new_models.get(row.model_id, old))
        ]
        assert row.replaced == (row.model_id in new_models)
        assert [row.old_predicted, row.predicted] == pytest.approx(expected, abs=1e-9)

    store = ModelStore(spark, f"{tmp_path}/models")
    assert store.latest_table("quarantine").count() == len(file_statuses) - len(
        valid_files
    )
    stored_tasks = store.load().headers.select("model_id", "task").dropna().collect()
    assert dict(stored_tasks) == {key: model["task"] for key, model in models.items()}
    assert sorted(
        roll_out(*rollout_args).collect()
    ) == predictions and store.versions() == [1, 2]


def test_interrupted_session_publishes_nothing_and_resumes_identically(
    spark, odd_tables, tmp_path
):
    def run_training(options: str, name: str, **kwargs: int):
        requests_df = create_local_table(
            spark, [(1, options)], SCHEMAS["train_requests"]
        )
        examples_df = load_table(spark, odd_tables, "examples")
        paths = f"{tmp_path}/{name}/progress", f"{tmp_path}/{name}/models"
        return run_session(requests_df, examples_df, *paths, **kwargs).drop(
            "session_no"
        )

    store = ModelStore(spark, f"{tmp_path}/stopped/models")
    assert (
        run_training("-s 0", "stopped", max_updates=1).count() == 2
        and not store.versions()
    )
    with pytest.raises(OptionError, match="other options"):
        run_training("-s 0 -c 2", "stopped")
    assert_same_rows(
        run_training("-q -c 1", "stopped"),
        run_training("-s 0", "whole"),
        tolerance=1e-7,
    )
    assert [row.model_name for row in store.load().headers.collect()] == ["1"]


def _group_by_column(rows: list, column: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[column]].append(row)
    return groups


def _requests(spark, data_dir: str, solvers: tuple[int, ...]) -> list[tuple]:
    """Return the requests expected to run, each with its training data and per-instance costs."""
    requests = []
    for row in training.check_train_options(spark, data_dir).collect():
        if (
            row.solver in solvers
            and row.folds is None
            and min(row.weight_factors, default=1) > 0
        ):
            label_col = "response" if row.solver > 10 else "binary_label"
            data = Data.from_examples(data_dir, label_col, row.bias)
            costs = np.full(len(data.ids), row.cost_c)
            for label, class_weight in zip(row.weight_labels, row.weight_factors):
                costs[data.labels == label] *= 1 if row.solver > 10 else class_weight
            requests.append((row, data, costs))
    return requests


def _align_features_to_model(
    model: dict, features: list[dict]
) -> list[tuple[int, float]]:
    nr_feature = model["nr_feature"]
    bias = model["bias"]
    entries = [
        (entry["idx"], entry["val"]) for entry in features if entry["idx"] <= nr_feature
    ]
    return entries + [(nr_feature + 1, bias)] * (bias >= 0)


def _predict(model: dict, features: list[dict]) -> float:
    x = _align_features_to_model(model, features)
    classes = model["class_labels"]
    z = [
        sum(model["w"].get((k, idx), 0) * v for idx, v in x)
        for k in range(len(classes) or 1)
    ]
    if len(classes) == 2:
        return classes[0 if z[0] > 0 else 1]
    return classes[np.argmax(z)] if classes else z[0]


def _parse_model(lines: list[str]) -> dict:
    tokenized_lines = [line.split() for line in lines if line.split()]
    marker_idx = tokenized_lines.index(["w"])
    header = {name: values for name, *values in tokenized_lines[:marker_idx]}
    weight_rows = enumerate(tokenized_lines[marker_idx + 1 :], 1)
    return {
        "class_labels": [int(label) for label in header.get("label", [])],
        "nr_feature": int(header["nr_feature"][0]),
        "bias": float(header["bias"][0]),
        "w": {
            (k, idx): float(w) for idx, row in weight_rows for k, w in enumerate(row)
        },
    }
