"""Training with weights that fit within the broadcast limit.

Each pass broadcasts the probe vectors, maps over the cached blocks and sums the results with a tree
aggregation. Instances are never shuffled, and network traffic does not grow with the row count.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.training.blocks import Block, PassRequest, Totals
from halfspace.training.problem import Problem
from halfspace.training.search import Move, PassMetrics, State

WEIGHTS_SCHEMA = "problem BIGINT, vector BIGINT, key BIGINT, w DOUBLE"

ArraysByProblem = Mapping[int, np.ndarray]
PassResults = dict[int, list[np.ndarray]]
PassFn = Callable[[Mapping[int, PassRequest], ArraysByProblem], PassResults]

_FAN_IN = 32
_MAX_CLOSURE_BYTES = 900_000
_PASS_CONF = settings.AQE_DISABLED_CONF | settings.SHUFFLE_CLEANUP_CONF


def evaluate_blocks(
    blocks: Iterable[Block],
    keys: ArraysByProblem,
    requests: Mapping[int, PassRequest],
    probes: ArraysByProblem,
) -> PassResults:
    """Sum each request's totals and vectors over blocks. ``keys`` maps groups to feature keys."""
    results: PassResults = {}
    for block in blocks:
        key_indices = np.searchsorted(keys[block.group], block.keys)
        for problem_id, request in requests.items():
            if request.problem.group == block.group:
                totals, vectors = block.measure(
                    request, probes[problem_id].take(key_indices, axis=1)
                )
                if problem_id not in results:
                    results[problem_id] = [
                        0.0,
                        np.zeros((len(vectors), probes[problem_id].shape[1])),
                    ]
                results[problem_id][0] += totals
                for sums, vector in zip(results[problem_id][1], vectors):
                    np.add.at(sums, key_indices, vector)
    return results


def build_initial_states(
    problems: Mapping[int, Problem], keys: ArraysByProblem, start: pa.Table | None
) -> dict[int, State]:
    """Initialize each problem's weights from matching keys in ``start``, defaulting to zero."""
    states = {}
    for problem_id, problem in problems.items():
        feature_keys = keys[problem.group]
        states[problem_id] = {"w": np.zeros((problem.n_vectors, len(feature_keys)))}
        if start is not None:
            problem_ids, vector_ids, start_keys, w = (
                start[c].to_numpy() for c in ("problem", "vector", "key", "w")
            )
            mask = (problem_ids == problem_id) & np.isin(start_keys, feature_keys)
            states[problem_id]["w"][
                vector_ids[mask], np.searchsorted(feature_keys, start_keys[mask])
            ] = w[mask]
    return states


def to_weight_rows(problem_id: int, keys: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Convert a problem's weights to an Arrow table matching ``WEIGHTS_SCHEMA``."""
    return pa.table(
        {
            "problem": np.full(weights.size, problem_id),
            "vector": np.repeat(np.arange(len(weights)), len(keys)),
            "key": np.tile(keys, len(weights)),
            "w": weights.ravel() + 0.0,
        }
    )


class ReplicatedSpace:
    """Holds the optimizer's vectors unpartitioned and delegates data passes to ``run_pass``."""

    def __init__(
        self,
        problems: Mapping[int, Problem],
        keys: ArraysByProblem,
        run_pass: PassFn,
        start: pa.Table | None = None,
    ):
        self._keys = {
            problem_id: keys[problem.group] for problem_id, problem in problems.items()
        }
        self._states = build_initial_states(problems, keys, start)
        self._run_pass = run_pass

    def step(self, moves: Mapping[int, Move]) -> dict[int, PassMetrics]:
        probes = {
            problem_id: move.apply(self._states[problem_id])
            for problem_id, move in moves.items()
        }
        results = self._run_pass(
            {problem_id: move.request for problem_id, move in moves.items()}, probes
        )
        return {
            problem_id: PassMetrics(
                Totals(*totals.tolist()),
                *moves[problem_id].absorb(self._states[problem_id], vectors),
            )
            for problem_id, (totals, vectors) in results.items()
        }

    def weights(self, vector_names: Mapping[int, str]) -> pa.Table:
        """Return the named state vector of each problem as weight rows."""
        return pa.concat_tables(
            to_weight_rows(
                problem_id, self._keys[problem_id], self._states[problem_id][name]
            )
            for problem_id, name in vector_names.items()
        )


def collect_keys(
    blocks: DataFrame, vector_counts: Mapping[int, int]
) -> dict[int, np.ndarray] | None:
    """Return distinct feature keys per group, or None if the vectors are too large to broadcast."""
    max_keys = settings.broadcast_bytes(blocks.sparkSession) // (
        8 * max(vector_counts.values())
    )
    distinct_keys = (
        blocks.selectExpr("group", "explode(keys) AS key")
        .distinct()
        .limit(max_keys + 1)
        .toArrow()
    )
    if distinct_keys.num_rows > max_keys:
        return None
    groups = distinct_keys["group"].to_numpy()
    keys = distinct_keys["key"].to_numpy()
    return {
        group: np.sort(keys[groups == group])
        for group in {*vector_counts, *groups.tolist()}
    }


class BroadcastPass:
    """Runs each pass over the cached blocks as a single Spark job.

    Task results are aggregated on the executors so that the driver collects a single sum. Small
    training runs skip that stage and collect task results directly, as long as the total across all
    passes stays within the broadcast limit. Either way, the summation order is deterministic.
    """

    def __init__(self, blocks: DataFrame, keys: ArraysByProblem):
        self._blocks = blocks
        self._context = blocks.sparkSession.sparkContext
        self._keys = self._context.broadcast(keys)
        self._n_tasks = blocks.rdd.getNumPartitions()
        self._allowance = settings.broadcast_bytes(blocks.sparkSession)

    def __enter__(self) -> BroadcastPass:
        return self

    def __exit__(self, *_: object) -> None:
        self._keys.destroy()

    def __call__(
        self, requests: Mapping[int, PassRequest], probes: ArraysByProblem
    ) -> PassResults:
        probe_bytes = sum(probe.nbytes for probe in probes.values())
        if probe_bytes <= _MAX_CLOSURE_BYTES:
            return self._run(requests, lambda: probes, probe_bytes)
        broadcast_probes = self._context.broadcast(probes)
        try:
            return self._run(requests, lambda: broadcast_probes.value, probe_bytes)
        finally:
            broadcast_probes.destroy()

    def _run(
        self,
        requests: Mapping[int, PassRequest],
        probes: Callable[[], ArraysByProblem],
        probe_bytes: int,
    ) -> PassResults:
        keys = self._keys

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in Block.from_arrow(batch))
            yield _serialize_results(
                evaluate_blocks(blocks, keys.value, requests, probes())
            )

        def merge_results(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_results(_sum_results(batches))

        with settings.override_conf(self._blocks.sparkSession, _PASS_CONF):
            partials_df, n_partitions = (
                self._blocks.mapInArrow(evaluate_partition, "answers BINARY"),
                self._n_tasks,
            )
            while n_partitions > 1 and (
                n_partitions * probe_bytes > self._allowance
                or n_partitions > _FAN_IN**2
            ):
                n_partitions = -(-n_partitions // _FAN_IN)
                shuffled_df = partials_df.withColumn(
                    "part", F.spark_partition_id()
                ).repartition(n_partitions)
                partials_df = shuffled_df.sortWithinPartitions("part").mapInArrow(
                    merge_results, "answers BINARY"
                )
            collected = partials_df.toArrow()
        self._allowance -= collected.nbytes
        return _sum_results(collected.to_batches())


def _serialize_results(results: PassResults) -> pa.RecordBatch:
    """Serialize pass results into a single-row batch, with a bitmask of nonzero features.

    Features whose sums are all zero, such as those beyond a model's feature count, take one bit.
    """
    packed = {}
    for problem_id, (totals, vectors) in results.items():
        nonzero_mask = vectors.any(axis=0)
        packed[problem_id] = (
            totals,
            len(nonzero_mask),
            np.packbits(nonzero_mask),
            vectors.compress(nonzero_mask, axis=1),
        )
    return pa.record_batch({"answers": [pickle.dumps(packed, pickle.HIGHEST_PROTOCOL)]})


def _deserialize_results(
    payload: pa.BinaryScalar,
) -> Iterator[tuple[int, list[np.ndarray]]]:
    for problem_id, (totals, n_features, bitmask, sums) in pickle.loads(
        payload.as_buffer()
    ).items():
        vectors = np.zeros((len(sums), n_features))
        vectors[:, np.flatnonzero(np.unpackbits(bitmask))] = sums
        yield problem_id, [totals, vectors]


def _sum_results(batches: Iterable[pa.RecordBatch]) -> PassResults:
    merged: PassResults = {}
    for payload in (payload for batch in batches for payload in batch["answers"]):
        for problem_id, arrays in _deserialize_results(payload):
            merged[problem_id] = (
                list(map(np.add, merged[problem_id], arrays))
                if problem_id in merged
                else arrays
            )
    return merged
