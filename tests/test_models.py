"""Tests for model files, model records, the model store and scoring."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.jobs import exchange
from halfspace.models import Models
from halfspace.operators import scoring
from halfspace.operators.catalog import find_differing_models
from halfspace.operators.scoring import Scorer, with_predictions, with_probabilities
from halfspace.queries.inputs import load_stored_models
from halfspace.queries.model_files import save_model_files
from halfspace.solvers import SOLVERS
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import load_table, create_local_table
from tests.brute_force import read_rows


def make_models(
    spark, weights: dict[str, list[tuple]], labels=(1, -1), width=3, bias=-1.0
) -> Models:
    headers = [(name, 0, len(labels), labels, width, bias) for name in weights]
    header_schema = """model_name STRING, solver INT, nr_class INT, class_labels ARRAY<INT>,
                       nr_feature INT, bias DOUBLE"""
    rows = [
        (name, *weight)
        for name, model_weights in weights.items()
        for weight in model_weights
    ]
    return Models(
        create_local_table(spark, headers, header_schema),
        create_local_table(
            spark, rows, "model_name STRING, class_pos INT, idx INT, w DOUBLE"
        ),
    )


def make_instances_df(spark, *features: list[tuple]):
    schema = "n INT, features ARRAY<STRUCT<idx: INT, val: DOUBLE>>"
    return create_local_table(spark, enumerate(features), schema)


def test_model_files_contain_dense_weights(spark, tables):
    weights = {
        tuple(row.values())[:3]: row["w"] for row in read_rows(tables, "model_weights")
    }
    expected = []
    for model in read_rows(tables, "models"):
        class_positions = range(
            1 if model["nr_class"] == 2 and model["solver"] != 4 else model["nr_class"]
        )
        lines = [
            f"solver_type {SOLVERS[model['solver']].name}",
            f"nr_class {model['nr_class']}",
        ]
        if model["class_labels"]:
            lines.append("label " + " ".join(map(str, model["class_labels"])))
        lines += [
            f"nr_feature {model['nr_feature']}",
            f"bias {model['bias']:.16g}",
            "w",
        ]
        for idx in range(1, model["nr_feature"] + 1 + (model["bias"] >= 0)):
            row = (
                weights.get((model["model_id"], k, idx), 0) + 0 for k in class_positions
            )
            lines.append("".join(f"{w:.16g} " for w in row))
        expected += [(model["model_name"], *line) for line in enumerate(lines, 1)]
    assert sorted(save_model_files(spark, tables).collect()) == sorted(expected)


def test_save_upserts_headers_and_weights_atomically(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(
        make_models(spark, {"a": [(0, 1, 1.0), (0, 3, 3.0)], "b": [(0, 2, 2.0)]})
    )
    store.save(make_models(spark, {"a": [(0, 1, 9.0)], "c": []}, width=1))
    update = make_models(spark, {"b": [(0, 1, 5.0)]}, width=7)
    failing_df = update.weights.repartition(1).withColumn(
        "w", F.expr("raise_error('lost')")
    )
    with pytest.raises(PySparkException):
        store.save(Models(update.headers, failing_df))

    merged = store.load()
    assert dict(merged.headers.select("model_name", "nr_feature").collect()) == dict(
        a=1, b=3, c=1
    )
    assert sorted(merged.weights.collect()) == [("a", 0, 1, 9.0), ("b", 0, 2, 2.0)]


def test_model_import_is_idempotent(spark, odd_tables, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    lines_df = load_table(spark, odd_tables, "model_lines")
    first_import = exchange.import_files(lines_df, store)
    exchange.import_files(lines_df, store)
    assert find_differing_models(first_import, store.load()).isEmpty()
    assert (
        dict(store.latest_table("quarantine").collect())["lower case"]
        == "unknown_solver"
    )


def test_probabilities_are_numerically_stable_for_extreme_decision_values(spark):
    model = make_models(
        spark, {"m": [(0, 1, -1.0), (1, 1, -1.0), (2, 1, -2.0)]}, labels=(5, 4, 3)
    )
    scored_df = Scorer(model).score_all(
        make_instances_df(spark, [(1, 5000.0)], [(1, -5000.0)])
    )
    rows = with_probabilities(with_predictions(scored_df)).orderBy("n").collect()
    assert [row.predicted for row in rows] == [5, 3]
    assert [row.probabilities for row in rows] == [
        [0.5, 0.5, 0.0],
        pytest.approx([1 / 3] * 3),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 10_000])
def test_non_positive_hashed_indices_do_not_collide_with_bias(spark, broadcast_bytes):
    model = make_models(
        spark, {"m": [(0, -2, 1.0), (0, 0, 10.0), (0, 4, 100.0)]}, bias=2.0
    )
    instances_df = make_instances_df(
        spark, [(-2, 3.0), (0, 1.0), (3, 1.0), (4, 1.0)], []
    )
    with settings.override_conf(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        scored_df = Scorer(model).score_all(instances_df)
        assert Scorer(model.where("false")).score_all(instances_df).isEmpty()
    assert [row.z for row in scored_df.orderBy("n").collect()] == [[213], [200]]


def test_score_all_handles_model_count_above_list_limit(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MOST_LISTED_MODELS", 2)
    models = make_models(
        spark, {name: [(0, 1, float(n))] for n, name in enumerate("abc")}
    )
    instances_df = spark.sql(
        "SELECT array(named_struct('idx', 1, 'val', 3D)) AS features"
    )
    scored_df = Scorer(models).score_all(instances_df).select("model_name", "z")
    assert sorted(scored_df.collect()) == [("a", [0.0]), ("b", [3.0]), ("c", [6.0])]
