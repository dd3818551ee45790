"""Sharded training for models whose weights do not fit on one machine.

The optimizer's vectors are hash-partitioned by feature into shards and stored as a table. In each
pass, every shard sends each block one message with only the weights that the block uses, and
receives one with their partial sums. Both sides know the feature order, so no keys are shuffled.
Instances and shards stay in their cached partitions, and only scalars are collected to the driver.
Messages are summed in a fixed order, so a lost shard is recomputed exactly from the last
checkpoint. Blocks and shards are small, and each task processes several of them sequentially.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.functions.vectors import to_list_array
from halfspace.plans.workspace import CachedLoopState, LoopState, materialize
from halfspace.training.blocks import Block, Totals
from halfspace.training.problem import Problem
from halfspace.training.replicated import (
    WEIGHTS_SCHEMA,
    build_initial_states,
    to_weight_rows,
)
from halfspace.training.search import Move, PassMetrics

_SHARD_STATE_SCHEMA = (
    "content BINARY, problems ARRAY<BIGINT>, readings ARRAY<ARRAY<DOUBLE>>"
)
_SHARD_SCHEMA = f"shard BIGINT, {_SHARD_STATE_SCHEMA}"
_MESSAGE_SCHEMA = "shard BIGINT, block BIGINT, numbers ARRAY<DOUBLE>"

# The optimizer stores about 30 vectors, so a shard holds fewer weights than a block has entries.
_ENTRIES_PER_WEIGHT = 8
_MIN_SHARD_LOAD = 200_000
_GROUP_SHIFT = 40
_PASSES_PER_CHECKPOINT = 4
_N_TOTALS = len(Totals._fields)

# Each shard is one large row, and by default Parquet buffers all of a task's rows on read or write.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
}


class ShardedSpace:
    def __init__(
        self,
        blocks: DataFrame,
        problems: Mapping[int, Problem],
        vectors_per_group: Mapping[int, int],
        start: DataFrame | None = None,
    ):
        spark = blocks.sparkSession
        with ExitStack() as resources:
            # Shards reference blocks by id, so the generated ids must not be recomputed.
            blocks_with_ids = blocks.where(
                F.col("group").isin(*vectors_per_group)
            ).withColumn("block", F.monotonically_increasing_id())
            checkpointed = resources.enter_context(LoopState(spark)).advance(
                blocks_with_ids
            )
            self._n_shards, n_blocks = _plan_shards(checkpointed, vectors_per_group)
            self._n_tasks = _compute_task_count(spark, sum(self._n_shards.values()))
            repartitioned = checkpointed.repartition(
                _compute_task_count(spark, n_blocks), "block"
            )
            self._blocks = repartitioned.sortWithinPartitions("block")
            resources.callback(self._blocks.persist().unpersist)
            initial_shards = self._first_shards(problems, start)
            self._shards = resources.enter_context(LoopState(spark)).advance(
                initial_shards
            )
            self._loop = resources.enter_context(
                CachedLoopState(spark, _PASSES_PER_CHECKPOINT)
            )
            self._resources = resources.pop_all()

    def __enter__(self) -> ShardedSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._resources.close()

    def step(self, moves: Mapping[int, Move]) -> dict[int, PassMetrics]:
        n_shards = self._n_shards

        @F.arrow_udf(f"STRUCT<{_SHARD_STATE_SCHEMA}>")
        def update_shards(contents: pa.Array, messages: pa.Array) -> pa.Array:
            rows = (_update_shard(*shard, moves) for shard in zip(contents, messages))
            return (
                pa.concat_tables(rows)
                .drop_columns("shard")
                .to_struct_array()
                .combine_chunks()
            )

        probes = self._shards.select("content").mapInArrow(
            lambda batches: _send_probes(batches, moves), _MESSAGE_SCHEMA
        )
        partial_sums = (
            self._blocks.groupBy("block")
            .cogroup(probes.groupBy("block"))
            .applyInArrow(
                lambda block, messages: _compute_partial_sums(
                    block, messages, moves, n_shards
                ),
                _MESSAGE_SCHEMA,
            )
            .repartition(self._n_tasks, "shard")
            .groupBy("shard")
            .agg(F.expr("collect_list(struct(block, numbers)) AS inbox"))
        )
        # Unlike a grouped map, a join and a projection preserve the shards' partitioning.
        shards = (
            self._shards.repartition(self._n_tasks, "shard")
            .join(partial_sums.hint("merge"), "shard", "left")
            .select("shard", update_shards("content", "inbox").alias("state"))
            .select("shard", "state.*")
        )
        with settings.override_conf(
            shards.sparkSession, settings.AQE_DISABLED_CONF | _LARGE_ROW_PARQUET_OPTIONS
        ):
            self._shards = self._loop.advance(shards)
            return self._readings()

    def weights(self, vector_names: Mapping[int, str]) -> DataFrame:
        """Return the named state vector of each problem as weight rows."""

        def export_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _deserialize_shards(batches):
                for n, state in shard["states"].items():
                    yield from to_weight_rows(
                        n, shard["keys"], state[vector_names[n]]
                    ).to_batches()

        with settings.override_conf(
            self._shards.sparkSession, _LARGE_ROW_PARQUET_OPTIONS
        ):
            return materialize(
                self._shards.select("content").mapInArrow(
                    export_weights, WEIGHTS_SCHEMA
                )
            )

    def _first_shards(
        self, problems: Mapping[int, Problem], start: DataFrame | None
    ) -> DataFrame:
        n_shards = self._n_shards

        def route_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, group, keys in zip(
                    batch["block"], batch["group"], batch["keys"]
                ):
                    routes = _route_keys_to_shards(
                        group.as_py(), keys.values.to_numpy(), n_shards
                    )
                    yield pa.record_batch(
                        {**routes, "block": pa.repeat(block, len(routes["key"]))}
                    )

        def route_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                problem_ids = batch["problem"].to_numpy()
                for n in np.unique(problem_ids):
                    rows = batch.filter(problem_ids == n)
                    shard_ids = _assign_shards(
                        problems[n].group, rows["key"].to_numpy(), n_shards
                    )
                    yield rows.append_column("shard", pa.array(shard_ids))

        def create_shard(
            routes: pa.Table, initial_weights: pa.Table | None
        ) -> pa.Table:
            if not routes.num_rows:
                return _serialize_shard(0, {}, {}).slice(0, 0)
            shard_id = routes["shard"][0].as_py()
            routes = routes.drop_null()
            group = shard_id >> _GROUP_SHIFT
            keys, key_indices = np.unique(routes["key"].to_numpy(), return_inverse=True)
            group_problems = {
                n: problem for n, problem in problems.items() if problem.group == group
            }
            states = build_initial_states(
                group_problems, {group: keys}, initial_weights
            )
            route_block_ids = routes["block"].to_numpy()
            block_ids, counts = np.unique(route_block_ids, return_counts=True)
            key_indices = key_indices[
                np.lexsort((key_indices, route_block_ids))
            ].astype(np.int32)
            routing = {
                "number": shard_id,
                "blocks": block_ids,
                "counts": counts,
                "places": key_indices,
            }
            return _serialize_shard(
                shard_id, {"keys": keys, "states": states, **routing}, {}
            )

        routes = self._blocks.select("block", "group", "keys").mapInArrow(
            route_block_keys, "shard BIGINT, key BIGINT, block BIGINT"
        )
        by_shard = routes.repartition(self._n_tasks, "shard").groupBy("shard")
        if start is None:
            return by_shard.applyInArrow(
                lambda rows: create_shard(rows, None), _SHARD_SCHEMA
            )
        initial_weights = start.mapInArrow(
            route_weights, f"{WEIGHTS_SCHEMA}, shard BIGINT"
        )
        return by_shard.cogroup(initial_weights.groupBy("shard")).applyInArrow(
            create_shard, _SHARD_SCHEMA
        )

    def _readings(self) -> dict[int, PassMetrics]:
        aggregated = (
            self._shards.selectExpr("inline(arrays_zip(problems, readings))")
            .selectExpr(
                "problems AS problem", "posexplode(readings) AS (position, value)"
            )
            .groupBy("problem", "position")
            .agg(F.sum("value"), F.max("value"))
            .toArrow()
            .sort_by([("problem", "ascending"), ("position", "ascending")])
        )
        problem_ids, _, sums, maxima = (
            column.to_numpy() for column in aggregated.columns
        )
        metrics = {}
        for n in np.unique(problem_ids).tolist():
            totals, move_sums, _ = np.split(sums[problem_ids == n], [_N_TOTALS, -1])
            metrics[n] = PassMetrics(
                Totals(*totals.tolist()), move_sums, maxima[problem_ids == n][-1]
            )
        return metrics


def _plan_shards(
    blocks: DataFrame, vectors_per_group: Mapping[int, int]
) -> tuple[dict[int, int], int]:
    """Return per-group shard counts that bound shard size and traffic, and the block count."""
    max_entries = settings.block_entries(blocks.sparkSession)
    group_stats = (
        blocks.selectExpr("group", "posexplode_outer(keys) AS (position, key)")
        .groupBy("group")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS n_blocks"),
            F.expr(
                f"greatest(count(*), {_ENTRIES_PER_WEIGHT} * approx_count_distinct(key)) load"
            ),
        )
        .collect()
    )
    cores_per_group = blocks.sparkSession.sparkContext.defaultParallelism // len(
        group_stats
    )
    n_shards = {}
    for row in group_stats:
        load = row.load * vectors_per_group[row.group]
        n_shards[row.group] = max(
            -(-load // max_entries), min(cores_per_group, load // _MIN_SHARD_LOAD + 2)
        )
    return n_shards, sum(row.n_blocks for row in group_stats)


def _compute_task_count(spark: SparkSession, n_items: int) -> int:
    """Return a task count for the blocks or shards that uses all cores and bounds task size."""
    per_task = settings.task_entries(spark) // settings.block_entries(spark)
    return max(
        -(-n_items // per_task), min(n_items, spark.sparkContext.defaultParallelism)
    )


def _assign_shards(
    group: int, keys: np.ndarray, n_shards: Mapping[int, int]
) -> np.ndarray:
    """Map keys to shard ids by Fibonacci hashing, which balances consecutive and strided keys."""
    hashed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (group << _GROUP_SHIFT) + hashed.astype(np.int64) % n_shards[group]


def _route_keys_to_shards(
    group: int, keys: np.ndarray, n_shards: Mapping[int, int]
) -> dict:
    """Route a block's keys to shards, plus a null key to the first shard, which gets its totals."""
    return {
        "shard": np.append(
            _assign_shards(group, keys, n_shards), group << _GROUP_SHIFT
        ),
        "key": pa.concat_arrays([pa.array(keys), pa.nulls(1, pa.int64())]),
    }


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        pickle.loads(row.as_buffer()) for batch in batches for row in batch["content"]
    )


def _serialize_shard(
    shard_id: int, content: dict, metrics: Mapping[int, np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "shard": [shard_id],
            "content": [pickle.dumps(content)],
            "problems": pa.array([list(metrics)], pa.list_(pa.int64())),
            "readings": pa.array(
                [list(metrics.values())], pa.list_(pa.list_(pa.float64()))
            ),
        }
    )


def _messages_to_matrix(messages: pa.Table, sender_col: str, width: int) -> np.ndarray:
    """Build a matrix with one column per feature of each message, ordered by sender."""
    values = (
        messages.sort_by(sender_col)["numbers"].combine_chunks().flatten().to_numpy()
    )
    return values.reshape(-1, width).T


def _send_probes(
    batches: Iterator[pa.RecordBatch], moves: Mapping[int, Move]
) -> Iterator[pa.RecordBatch]:
    for shard in _deserialize_shards(batches):
        states, block_ids = shard["states"], shard["blocks"]
        probes = [move.apply(states[n]) for n, move in moves.items() if n in states]
        if probes:
            values = np.vstack(probes).T[shard["places"]]
            payloads = to_list_array(values.ravel(), shard["counts"] * values.shape[1])
            shard_ids = np.full(len(block_ids), shard["number"])
            yield pa.record_batch(
                {"shard": shard_ids, "block": block_ids, "numbers": payloads}
            )


def _compute_partial_sums(
    block_table: pa.Table,
    messages: pa.Table,
    moves: Mapping[int, Move],
    n_shards: Mapping[int, int],
) -> pa.Table:
    """Return a block's partial sums for each shard, plus its totals keyed by ``~block_id``."""
    [block], block_id = Block.from_arrow(block_table), block_table["block"][0].as_py()
    requests = [
        m.request for m in moves.values() if m.request.problem.group == block.group
    ]
    if not requests:
        return messages
    key_shard_ids = _assign_shards(block.group, block.keys, n_shards)
    shard_order = np.argsort(key_shard_ids, kind="stable")
    end_offsets = np.cumsum([request.probe_rows for request in requests])
    probes = np.empty((end_offsets[-1], len(key_shard_ids)))
    probes[:, shard_order] = _messages_to_matrix(messages, "shard", end_offsets[-1])
    totals, vectors = zip(
        *map(block.measure, requests, np.split(probes, end_offsets[:-1]))
    )
    sums = np.vstack(vectors).T[shard_order]
    shard_ids, counts = np.unique(key_shard_ids, return_counts=True)
    lengths = np.append(counts * sums.shape[1], np.size(totals))
    return pa.table(
        {
            "shard": np.append(shard_ids, block.group << _GROUP_SHIFT),
            "block": np.append(np.full(len(shard_ids), block_id), ~block_id),
            "numbers": to_list_array(np.append(sums, totals), lengths),
        }
    )


def _update_shard(
    content: pa.Scalar, message_list: pa.ListScalar, moves: Mapping[int, Move]
) -> pa.Table:
    shard = pickle.loads(content.as_buffer())
    metrics = {}
    if shard_moves := {n: move for n, move in moves.items() if n in shard["states"]}:
        messages = pa.Table.from_struct_array(message_list.values)
        has_totals = messages["block"].to_numpy() < 0
        block_totals = _messages_to_matrix(
            messages.filter(has_totals), "block", len(shard_moves) * _N_TOTALS
        )
        totals = block_totals.sum(axis=1).reshape(len(shard_moves), _N_TOTALS)

        end_offsets = np.cumsum(
            [move.request.answer_rows for move in shard_moves.values()]
        )
        results = np.zeros((end_offsets[-1], len(shard["keys"])))
        for result, partial_sums in zip(
            results,
            _messages_to_matrix(messages.filter(~has_totals), "block", end_offsets[-1]),
        ):
            result += np.bincount(shard["places"], partial_sums, len(result))
        for (n, move), total, result in zip(
            shard_moves.items(), totals, np.split(results, end_offsets[:-1])
        ):
            move.apply(shard["states"][n])
            metrics[n] = np.hstack([total, *move.absorb(shard["states"][n], result)])
    return _serialize_shard(shard["number"], shard, metrics)
