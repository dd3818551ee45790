"""Driver collect size and Python worker memory stay bounded as the training data grows."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.jobs.queue import cross_validate_requests
from halfspace.operators.scoring import Scorer
from halfspace.options import TrainOptions
from halfspace.plans.workspace import CachedLoopState
from halfspace.training.ascent import Schedule, run_gradient_ascent
from halfspace.training.blocks import Block, pack
from halfspace.training.fit import fit_many
from halfspace.training.runs import Run
from tests.comparison import assert_same_rows

ROW_LENGTH = 10


def instances(spark, n_rows, n_features):
    """Build rows of ``ROW_LENGTH`` consecutive features covering indices 1 to ``n_features``."""
    entry = f"named_struct('idx', int(id * {ROW_LENGTH} % {n_features} + k), 'val', sin(id + k))"
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 1D, -1D) AS label",
        f"transform(sequence(1, {ROW_LENGTH}), k -> {entry}) AS features",
    )


def make_wide_instances_df(spark, n_rows):
    """Build a single-partition DataFrame with 1,000 features per row."""
    entry = "named_struct('idx', k, 'val', IF(id % 3 = k % 3, 0.01D, 0D))"
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 1D, -1D) AS label",
        f"transform(sequence(1, 1000), k -> {entry}) AS features",
    )


def limit_scoring(spark, monkeypatch, batch_bytes, working_bytes):
    """Make scoring UDFs fail if their batch size or peak memory exceeds the given limits.

    Return an accumulator that counts the scored rows.
    """
    arrow_udf = F.arrow_udf
    n_rows = spark.sparkContext.accumulator(0)

    def limited_arrow_udf(func, return_type):
        def run_with_limits(*columns: pa.Array) -> pa.Array:
            tracemalloc.start()
            result = func(*columns)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            input_bytes = sum(column.nbytes for column in columns)
            if input_bytes > batch_bytes or peak_bytes > working_bytes:
                raise MemoryError(
                    f"{peak_bytes} bytes for a batch of {input_bytes} bytes"
                )
            n_rows.add(len(result))
            return result

        return arrow_udf(run_with_limits, return_type)

    monkeypatch.setattr(F, "arrow_udf", limited_arrow_udf)
    return n_rows


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the number of bytes collected to the driver in each training pass."""
    sizes, df_class = [], type(spark.range(0))
    to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        if table.column_names == ["answers"]:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes


@pytest.fixture
def block_sizes(monkeypatch):
    """Record the number of entries in each training block."""
    sizes = []

    def spy_pack(*args, **kwargs):
        blocks_df = pack(*args, **kwargs)
        sizes.extend(
            len(block.values) for block in Block.from_arrow(blocks_df.toArrow())
        )
        return blocks_df

    monkeypatch.setattr("halfspace.training.fit.pack", spy_pack)
    return sizes


def test_long_training_collects_one_aggregate_per_pass(spark, collected):
    df = instances(spark, 800, 1000)
    schedule = Schedule(max_updates=200)
    byte_limit = 700_000
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 2200}):
        baseline = run_gradient_ascent(df, schedule)
        n_passes = len(collected)
        with settings.override_conf(spark, {settings.BROADCAST_BYTES: byte_limit}):
            aggregated = run_gradient_ascent(df, schedule)
    assert sum(collected[n_passes:]) <= byte_limit + sum(collected[:n_passes]) / 3
    assert sorted(aggregated.weights.collect()) == sorted(baseline.weights.collect())


def test_max_features_limits_collected_bytes(spark, collected):
    df = instances(spark, 2000, 20_000)
    run = Run(TrainOptions(bias=1), max_steps=2)
    weights_df = fit_many(df, [run._replace(max_features=50)]).models.weights
    assert max(collected) < 20_000
    truncated_df = df.selectExpr(
        "label", "filter(features, f -> f.idx <= 50) AS features"
    )
    assert_same_rows(weights_df, fit_many(truncated_df, [run]).models.weights)


def test_large_partition_is_split_into_bounded_blocks(spark):
    ones = "transform(sequence(1, 1000), k -> named_struct('idx', k, 'val', 1D)) AS features"
    n_rows = 400 * min(spark.sparkContext.defaultParallelism, 16)
    df = spark.range(n_rows).selectExpr("0 AS group", "0 AS fold", "1D AS label", ones)
    packed_table = pack(df, n_rows * 1001, constant=True).toArrow()
    sizes = [len(block.values) for block in Block.from_arrow(packed_table)]
    assert sum(sizes) == n_rows * 1001
    assert max(sizes) <= 250_000


def test_small_blocks_preserve_row_boundaries_and_groups(spark):
    lengths = [0, 3, 40, 1, 9, 0, 2, 11, 4, 4] * 3
    rows = [
        (n % 2, 0, float(n), [(k, 1.0) for k in range(m)])
        for n, m in enumerate(lengths)
    ]
    schema = (
        "group INT, fold INT, label DOUBLE, features ARRAY<STRUCT<idx INT, val DOUBLE>>"
    )
    df = spark.createDataFrame([*rows, (0, 0, 30.0, None)], schema)
    with settings.override_conf(spark, {settings.BLOCK_ENTRIES: 10}):
        blocks = list(
            Block.from_arrow(pack(df, 253, constant=True, n_groups=2).toArrow())
        )
    assert all(len(block.values) <= 10 or len(block.labels) == 1 for block in blocks)
    actual = [(n, b.group, m - 1) for b in blocks for n, m in zip(b.labels, b.lengths)]
    assert sorted(actual) == [(n, n % 2, m) for n, m in enumerate([*lengths, 0])]


def test_python_workers_receive_bounded_arrow_batches(spark, monkeypatch):
    df_class = type(spark.range(0))
    n_batches = spark.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def limited_map_in_arrow(input_df, func, schema):
        def check_batch_size(batch):
            n_batches.add(1)
            if batch.nbytes > 1_300_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_in_arrow(
            input_df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", limited_map_in_arrow)
    df = instances(spark, 200_000, 20_000).selectExpr("*", "int(row_id % 2) AS fold")
    runs = [
        Run(TrainOptions(), str(fold), held_out=fold, max_steps=1) for fold in range(2)
    ]
    with settings.override_conf(spark, {settings.BLOCK_ENTRIES: 10_000}):
        fit_many(df, runs)
    assert n_batches.value


def test_queued_cross_validation_respects_task_entry_limit(spark, block_sizes):
    examples_df = instances(spark, 800, 100).withColumnRenamed("label", "binary_label")
    requests_df = spark.createDataFrame(
        [(1, "-s 0 -v 2")], "run_id BIGINT, option_text STRING"
    )
    with settings.override_conf(spark, {settings.TASK_ENTRIES: 100}):
        metrics_df = cross_validate_requests(requests_df, examples_df)
    assert max(block_sizes) <= 100
    assert_same_rows(metrics_df, cross_validate_requests(requests_df, examples_df))


def test_shard_size_stays_bounded_with_many_features(spark, monkeypatch):
    sizes, advance = [], CachedLoopState.advance

    def spy_advance(loop_state, state_df):
        shards_df = advance(loop_state, state_df)
        sizes.extend(
            size for (size,) in shards_df.selectExpr("length(content)").collect()
        )
        return shards_df

    monkeypatch.setattr(CachedLoopState, "advance", spy_advance)
    df = instances(spark, 2000, 20_000)
    runs = [Run(TrainOptions(eps=1e-9), max_steps=4)]
    with settings.override_conf(spark, {settings.BLOCK_ENTRIES: 4000}):
        sharded = fit_many(df, runs, sharded=True)
    assert max(sizes) < 200_000
    assert_same_rows(sharded.models.weights, fit_many(df, runs).models.weights)


def test_queued_cross_validation_scores_wide_rows_in_small_batches(spark, monkeypatch):
    n_scored = limit_scoring(
        spark, monkeypatch, batch_bytes=1_300_000, working_bytes=5_000_000
    )
    examples_df = make_wide_instances_df(spark, 2000).withColumnRenamed(
        "label", "binary_label"
    )
    requests_df = spark.createDataFrame(
        [(7, "-s 0 -v 2")], "run_id BIGINT, option_text STRING"
    )
    [metrics] = cross_validate_requests(requests_df, examples_df).collect()
    assert metrics[:6] == (7, 2, 2000, 2000, 100.0, 0.0)
    assert n_scored.value == 2000


@pytest.mark.parametrize("method", ["score", "score_all"])
def test_large_batch_is_scored_in_blocks(spark, monkeypatch, method):
    run = Run(TrainOptions(), "only", classes=(1, -1))
    scorer = Scorer(fit_many(make_wide_instances_df(spark, 6), [run]).models)
    limit_scoring(spark, monkeypatch, batch_bytes=30_000_000, working_bytes=12_000_000)
    df = make_wide_instances_df(spark, 2000).withColumn("model_name", F.lit("only"))
    assert getattr(scorer, method)(df).where("z[0] * label > 0").count() == 2000


@pytest.mark.parametrize("method", ["score", "score_all"])
def test_block_size_does_not_affect_scores(spark, method):
    runs = [Run(TrainOptions(bias=n), str(n), max_steps=2) for n in range(2)]
    models = fit_many(instances(spark, 50, 40), runs).models
    lengths = [0, 3, 40, 1, 9, None, 10, 11, 4, 4, 0] * 3
    vectors = [
        None if m is None else [(k + 1, k / 7) for k in range(m)] for m in lengths
    ]
    rows = [
        (n, ["0", "1", "unknown", None][n % 4], vector)
        for n, vector in enumerate(vectors)
    ]
    schema = (
        "row_id INT, model_name STRING, features ARRAY<STRUCT<idx INT, val DOUBLE>>"
    )
    df = spark.createDataFrame(rows, schema).coalesce(1)

    def collect_scores():
        return getattr(Scorer(models), method)(df).select("row_id", "z").collect()

    with settings.override_conf(spark, {settings.BLOCK_ENTRIES: 10}):
        small_block_scores = collect_scores()
    assert {row.row_id for row in small_block_scores} == set(range(len(rows)))
    assert sorted(small_block_scores) == sorted(collect_scores())
