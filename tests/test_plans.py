"""Tests for plan helper correctness and the scalability of physical plans."""

from __future__ import annotations

import re
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.plans.joins import Salting, fits_broadcast, join_lookup
from halfspace.plans.ranking import number_rows, number_within, add_running_totals
from halfspace.plans.workspace import LoopState, new_scratch_path
from halfspace.queries import audits, preparation, scoring, text_data
from halfspace.sources.grid_text import GridCases
from halfspace.sources.tables import load_table
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 400 END AS key"
    return spark.range(-500, 2500).selectExpr("id", key_expr)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, low_limits, how):
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "CAST(id AS INT) AS key", "-id AS value"
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_splits_hot_key(skewed, low_limits):
    salting = Salting(skewed, ["key"])
    bucket_counts_df = salting.split(skewed, ["id"]).groupBy(*salting.join_keys).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 30


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings.override_conf(spark, {settings.BROADCAST_BYTES: 10_000}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(2).selectExpr("repeat('x', 9000) AS text")
        )


def test_row_numbers_and_totals_are_global_after_executor_loss(
    spark, skewed, lose_executors
):
    ordered_ids = [row.id for row in skewed.orderBy("key", "id").collect()]
    with settings.override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, row_count = number_rows(skewed, ["key", "id"], "n")
        totals_df, _ = add_running_totals(skewed, ["key", "id"], before="id")
    lose_executors()
    assert row_count == len(ordered_ids)
    assert sorted(numbered_df.select("n", "id").collect()) == list(
        enumerate(ordered_ids)
    )
    expected = dict(zip(ordered_ids, accumulate(ordered_ids, initial=0)))
    assert dict(totals_df.select("id", "before").collect()) == expected


def test_number_within_matches_row_number_across_chunks(skewed):
    non_null_df = skewed.dropna()
    expected = non_null_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS n"
    )
    assert_same_rows(number_within(non_null_df, ["key"], "id", "n", chunk=64), expected)


def test_loop_state_uses_checkpoint_dir_and_cleans_up(spark, tmp_path):
    with settings.override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with settings.override_conf(spark, {"spark.checkpoint.dir": tmp_path}):
            assert Path(new_scratch_path(spark, "x")).is_relative_to(tmp_path)
            with LoopState(spark) as loop:
                state_df = spark.range(3)
                for _ in range(3):
                    state_df = loop.advance(state_df.selectExpr("id + 1 AS id"))
                    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
                assert sorted(row.id for row in state_df.collect()) == [3, 4, 5]
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_scoring_all_examples_avoids_shuffle(spark, odd_tables, plan_of):
    with settings.override_conf(spark, {settings.SPREAD_BYTES: 0}):
        plan = plan_of(audits.margin_violators(spark, odd_tables))
    assert not re.search(r"\bExchange ", plan)
    assert plan.count("ArrowEvalPython") == 1
    assert "origin" not in plan


def test_filters_are_pushed_down_and_requests_are_scored_once(
    spark, odd_tables, plan_of
):
    plan = plan_of(scoring.evaluate_models(spark, odd_tables))
    assert "IsNotNull(true_label)" in plan
    assert plan.count("ArrowEvalPython") == 1
    assert (
        plan_of(scoring.decision_values(spark, odd_tables)).count("ArrowEvalPython")
        == 1
    )


def test_lines_are_parsed_once_without_python_udfs(spark, odd_tables, plan_of):
    plan = plan_of(text_data.text_file_report(spark, odd_tables))
    assert plan.count("RLIKE(line_text") == 1
    assert "Python" not in plan


def test_global_row_numbering_avoids_single_partition(spark, odd_tables, plan_of):
    assert "SinglePartition" not in plan_of(
        preparation.transpose_examples(spark, odd_tables)
    )


def test_grid_lines_are_classified_once_and_tokenized_per_table(
    spark, odd_tables, plan_of
):
    cases = GridCases(load_table(spark, odd_tables, "grid_lines").distinct())
    builders = (
        cases.summary,
        cases.buses,
        cases.plants,
        cases.branches,
        cases.measurements,
    )
    plans = [plan_of(build_table()) for build_table in builders]
    tokenize_pattern = r"regexp_extract_all\(line_text#\d+, '"
    assert [len(re.findall(tokenize_pattern, plan)) for plan in plans] == [
        0,
        1,
        1,
        1,
        1,
    ]
    assert not any("ends#" in plan for plan in plans)
