"""End-to-end tests for the CLI commands. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from halfspace.cli import main
from halfspace.jobs.queue import run_requests
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import load_table, create_local_table
from tests.odd_tables import GRID_FILES

FIRST_BATCH = ["-1 1:-1 3:0.5", "+1 1:1", "oops", "-1 1:-2", "+1 1:2 2:1"]
SECOND_BATCH = ["+1 1:0.5", "-1 1:-0.5 3:1"]


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path / name``."""
    (tmp_path / "data" / "more").mkdir(parents=True)
    for name, lines in (
        ("first", FIRST_BATCH),
        ("more/second", SECOND_BATCH),
        ("useless", ["?"]),
    ):
        (tmp_path / "data" / name).write_text("\n".join(lines) + "\n")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_train_then_predict(spark, run, tmp_path, caplog):
    (tmp_path / "model").write_text("an older file")
    assert run("train -s 0 -c 4 -B 1 -w-1 1 @data @model --work @work") == 0
    model_lines = (tmp_path / "model").read_text().splitlines()
    assert model_lines[
        :6
    ] == "solver_type L2R_LR|nr_class 2|label 1 -1|nr_feature 3|bias 1|w".split("|")
    quarantine_df = spark.read.parquet(str(tmp_path / "work" / "quarantine"))
    errors = sorted(quarantine_df.select("file_name", "line_no", "reason").collect())
    assert errors == [("first", 3, "bad_label"), ("useless", 1, "bad_label")]

    assert run("predict @data @model @plain") == 0
    assert "accuracy 100% (6/6)" in caplog.text
    outputs = [
        (tmp_path / "plain" / n).read_text()
        for n in ("first", "more/second", "useless")
    ]
    assert outputs == ["-1\n1\n-1\n1\n", "1\n-1\n", ""]

    assert run("predict -b 1 @data/more/second @model @odds") == 0
    w = [float(line) for line in model_lines[6:]]
    p = 1 / (1 + np.exp(-0.5 * w[0] - w[3]))
    lines = (tmp_path / "odds" / "second").read_text().splitlines()
    assert lines[:2] == ["labels 1 -1", f"1 {p:g} {1 - p:g}"]


def test_predict_writes_single_output_file(run, tmp_path):
    header = "solver_type L2R_LR\nnr_class 2\nlabel 1 -1\nnr_feature 1\nbias -1\nw\n"
    (tmp_path / "model").write_text(header + "1\n")
    assert run("predict --one-file @data @model @out") == 0
    assert (tmp_path / "out").read_text().split() == ["-1", "1", "-1", "1", "1", "-1"]
    assert run("predict --one-file -b 1 @data/useless @model @out") == 0
    assert (tmp_path / "out").read_text() == "labels 1 -1\n"


def test_commands_fail_fast_on_invalid_options_and_models(run, tmp_path):
    header = "solver_type L2R_L2LOSS_SVR\nnr_class 2\nnr_feature 1\nbias -1\nw\n"
    (tmp_path / "cut").write_text(header)
    (tmp_path / "tube").write_text(header + "1\n")
    assert run("train -c 0 @missing @out") == 1
    assert run("train @missing @out") == 1
    assert run("predict @data @missing @out") == 1
    assert run("predict @data @cut @out") == 1
    assert run("predict -b 1 @data @tube @out") == 1
    assert not (tmp_path / "out").exists()


def test_regression_model_round_trips_through_model_store(spark, run, tmp_path, capsys):
    assert run("train -s 11 -v 2 -q @data") == 0
    assert "mean squared error" in capsys.readouterr().out
    assert run("train -s 12 @data @store --tables") == 0
    assert run("export-models @store @files") == 0
    assert "label" not in (tmp_path / "files" / "model").read_text()
    assert run("import-models @files @copy") == 0
    assert ModelStore(spark, str(tmp_path / "copy")).load().headers.first().solver == 12


def test_gradient_ascent_writes_weights(spark, run, tmp_path):
    assert run("ascend @data @weights") == 0
    weights = dict(spark.read.parquet(str(tmp_path / "weights")).collect())
    assert sorted(weights) == [0, 1, 2, 3]
    assert weights[1] > 0 > weights[3]


def test_ingest_accepts_glob_and_does_not_overwrite_tables(spark, run, tmp_path):
    assert run("ingest @data/{first,more} @tables --dialect lenient") == 0
    assert run("ingest @data/first @tables") == 1
    counts_df = (
        spark.read.parquet(str(tmp_path / "tables" / "instances"))
        .groupBy("file_name")
        .count()
    )
    assert dict(counts_df.collect()) == {"first": 4, "more/second": 2}


def test_lines_without_features_produce_valid_model(run, tmp_path):
    (tmp_path / "bare").write_text("7\n7\n2\n")
    assert run("train -B 1 @bare @model") == 0
    assert run("predict @bare @model @out") == 0
    assert (tmp_path / "out" / "bare").read_text() == "7\n" * 3


def test_split_preserves_all_lines_in_order(run, tmp_path):
    assert run("split @data @shards --shards 10") == 0
    shards = [(tmp_path / "shards" / f"{n:02d}").read_text() for n in range(10)]
    assert shards == [f"{line}\n" for line in [*FIRST_BATCH, *SECOND_BATCH, "?"]] + [
        "",
        "",
    ]


def test_solve_reads_gram_output(spark, run, tmp_path):
    (tmp_path / "data" / "7.txt").write_text("1 2\n\n0 1\n")
    vectors_df = create_local_table(
        spark, [(7, 1, 3.0), (7, 2, 7.0)], "system_id LONG, i LONG, b DOUBLE"
    )
    vectors_df.write.parquet(str(tmp_path / "vectors"))
    assert run("gram @data @gram") == 0
    text = (tmp_path / "gram" / "matrices" / "7.txt").read_text()
    assert text == "1.000000 2.000000 \n2.000000 5.000000 \n"
    assert spark.read.parquet(str(tmp_path / "gram" / "quarantine")).count() == 3

    assert run("solve @gram/matrices @vectors @solved") == 0
    solutions = sorted(
        spark.read.parquet(str(tmp_path / "solved" / "solutions")).collect()
    )
    assert [row.solution for row in solutions] == pytest.approx([1, 1])
    assert spark.read.parquet(str(tmp_path / "solved" / "report")).first()[:3] == (
        7,
        "solved",
        2,
    )


def test_load_grid_converts_files_to_tables(spark, run, tmp_path):
    for kind in ("sys", "ses"):
        text = GRID_FILES[1, kind].replace("|", "\n")
        (tmp_path / "data" / f"north.v2.{kind}").write_text(text, encoding="utf-8")
    assert run("load-grid @data @grid") == 0
    branches_df = spark.read.parquet(str(tmp_path / "grid" / "branches")).orderBy(
        "line_no"
    )
    endpoints = branches_df.select("case_id", "from_pos", "to_pos").collect()
    assert endpoints == [
        ("north.v2", 3, 4),
        ("north.v2", 3, None),
        ("north.v2", None, 1),
    ]


def test_rejected_requests_are_recorded_and_reruns_upsert_models(
    spark, odd_tables, tmp_path
):
    examples_df = load_table(spark, odd_tables, "examples")
    store_path = str(tmp_path / "store")
    for attempt, rows in enumerate(
        [[(1, "-c 2"), (2, "-c 3"), (3, "-p -1")], [(1, "-c 5")]]
    ):
        requests_df = create_local_table(
            spark, rows, "run_id BIGINT, option_text STRING"
        )
        run_requests(requests_df, examples_df, store_path, str(tmp_path / str(attempt)))
    headers_df = ModelStore(spark, store_path).load().headers
    assert dict(headers_df.select("model_name", "cost_c").collect()) == {"1": 5, "2": 3}
    assert spark.read.parquet(str(tmp_path / "0" / "refused")).collect() == [
        (3, "-p -1", "p < 0")
    ]
