"""Pack instances into compressed sparse row (CSR) blocks and evaluate training passes on them.

Instances are packed once. Each pass then hands a block to NumPy as a few buffers and gets back
results that are already aggregated by feature.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfspace import settings
from halfspace.functions.vectors import unpack
from halfspace.training.losses import NONSMOOTH_LOSSES, compute_loss_terms
from halfspace.training.problem import Problem

BIAS_KEY = 2**63 - 1

_BLOCK_SCHEMA = "group INT, constant BOOLEAN, keys ARRAY<BIGINT>, arrays BINARY"
_MAX_DICTIONARY_SIZE = 1 << 16
_MIN_TASK_ENTRIES = 200_000
_TASKS_PER_CORE = 4
_MAX_MERGED_TASKS = 32
_TYPICAL_SPREAD = 4.0
_SMOOTHING_POWER = 1.3


class PassRequest(NamedTuple):
    """Specifies what a pass computes for one problem. The first input rows are the weights.

    ``gradient`` computes the loss gradient. ``start`` also computes each feature's cost-weighted
    sum and sum of squares. ``product`` computes Hessian-vector products with the ``n_directions``
    remaining input rows. ``sweep`` computes the gradients at ``n_points`` weight vectors, and the
    Hessian-vector products at the middle one.
    """

    problem: Problem
    kind: str
    smoothing: float = 0.0
    n_directions: int = 1
    n_points: int = 1

    @property
    def probe_rows(self) -> int:
        if self.kind == "sweep":
            return self.n_points + self.n_directions
        return self.problem.n_vectors + self.n_directions * (self.kind == "product")

    @property
    def answer_rows(self) -> int:
        if self.kind == "product":
            return self.n_directions
        return self.probe_rows + 2 * (self.kind == "start")


class Totals(NamedTuple):
    """Sums over the instances of a problem."""

    smoothed_loss: float
    loss: float
    dual_terms: float
    cost: float
    n_support: float


class Block(NamedTuple):
    group: int
    constant: bool
    """Whether the last key is the bias feature."""
    keys: np.ndarray
    """The block's distinct feature indices, in ascending order."""
    columns: np.ndarray
    """Each entry's position in ``keys``; empty if the block is dense."""
    values: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, constant: bool) -> Block:
        """Build a block from the ``(group, fold, label, features)`` rows of a single group."""
        lengths, indices, values = unpack(table["features"].combine_chunks())
        keys, columns = _dictionary_encode(indices.astype(np.int64))
        if constant:
            ends = np.cumsum(lengths)
            columns = np.insert(columns, ends, len(keys))
            values = np.insert(values, ends, 1.0)
            keys = np.append(keys, BIAS_KEY)
            lengths = lengths + 1
        if np.all(lengths == len(keys)):
            if np.all(columns.reshape(len(lengths), len(keys)) == np.arange(len(keys))):
                columns = columns[:0]
        labels = table["label"].to_numpy()
        folds = table["fold"].to_numpy()
        group = table["group"][0].as_py()
        return cls(group, constant, keys, columns, values, lengths, labels, folds)

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
        for row in range(batch.num_rows):
            group, constant, keys = (
                batch[name][row] for name in ("group", "constant", "keys")
            )
            arrays = (
                _decompress_array(*encoded)
                for encoded in pickle.loads(batch["arrays"][row].as_buffer())
            )
            yield cls(group.as_py(), constant.as_py(), keys.values.to_numpy(), *arrays)

    def to_arrow(self) -> pa.RecordBatch:
        arrays = self.columns, self.values, self.lengths, self.labels, self.folds
        return pa.record_batch(
            {
                "group": pa.array([self.group], pa.int32()),
                "constant": [self.constant],
                "keys": pa.array([self.keys], pa.list_(pa.int64())),
                "arrays": [
                    pickle.dumps(
                        list(map(_compress_array, arrays)), pickle.HIGHEST_PROTOCOL
                    )
                ],
            }
        )

    def measure(
        self, request: PassRequest, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ``Totals`` and the requested results. ``vectors`` has one column per key."""
        problem = request.problem
        n_vectors = request.problem.n_vectors * request.n_points
        feature_scale = (self.keys <= problem.max_features).astype(float)
        if self.constant:
            feature_scale[-1] = problem.bias
        costs = np.full(len(self.labels), float(problem.cost))
        for label, cost in zip(problem.classes, problem.class_costs):
            costs[self.labels == label] = cost
        costs[self.folds == problem.held_out] = 0.0

        needs_norms = (
            request.kind == "start"
            or problem.loss in NONSMOOTH_LOSSES
            or problem.damping
        )
        excess = self._excess_norms(problem.row_scale) if needs_norms else 1.0
        if problem.rounding:
            # Wider smoothing reduces curvature as a lower cost would, but preserves the full slope.
            smoothing = problem.rounding * excess**problem.damping
        else:
            smoothing = request.smoothing * excess**_SMOOTHING_POWER
            costs /= excess**problem.damping

        z = self._row_sums(vectors * feature_scale)
        terms = compute_loss_terms(problem, z[:n_vectors], self.labels, smoothing)
        totals = [
            np.sum(term * costs)
            for term in (terms.smoothed, terms.exact, terms.dual, 1)
        ]
        totals.append(np.count_nonzero(terms.slope.any(axis=0) * costs))
        factors = (
            terms.curvature * z[n_vectors:]
            if request.kind == "product"
            else terms.slope
        )
        if request.kind == "sweep":
            factors = np.vstack(
                [factors, terms.curvature[n_vectors // 2] * z[n_vectors:]]
            )
        result = self._column_sums(self.values, factors * costs) * feature_scale
        if request.kind == "start":
            squares = (
                self._column_sums(self.values**2, costs[None] / excess**2)
                * feature_scale**2
            )
            sums = self._column_sums(self.values, costs[None] / excess) * feature_scale
            result = np.vstack([result, sums, squares])
        return np.array(totals), result

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row, excluding the bias feature."""
        squares = self.values**2
        ends = np.cumsum(self.lengths)
        if self.constant:
            squares[ends - 1] = 0.0
        nonempty = self.lengths > 0
        sums = np.zeros(len(ends))
        sums[nonempty] = np.add.reduceat(squares, (ends - self.lengths)[nonempty])
        return np.sqrt(sums)

    def _excess_norms(self, row_scale: float | None) -> np.ndarray | float:
        """Return the ratio of each row's norm to the outlier threshold, with a minimum of 1.

        An unscaled row adds far more curvature to the objective than other rows. Its loss therefore
        gets wider smoothing, and the preconditioner treats it as a row with a typical norm.
        """
        return (
            np.maximum(self.norms() / (_TYPICAL_SPREAD * row_scale), 1.0)
            if row_scale
            else 1.0
        )

    def _row_sums(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.columns):
            return vectors @ self.values.reshape(len(self.lengths), len(self.keys)).T
        nonempty = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[nonempty]
        sums = np.zeros((len(vectors), len(self.lengths)))
        for out, vector in zip(sums, vectors):
            out[nonempty] = np.add.reduceat(
                self.values * vector.take(self.columns), starts
            )
        return sums

    def _column_sums(self, values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        if not len(self.columns):
            return factors @ values.reshape(len(self.lengths), len(self.keys))
        products = (values * np.repeat(factor, self.lengths) for factor in factors)
        return np.stack(
            [np.bincount(self.columns, terms, len(self.keys)) for terms in products]
        )


def pack(df: DataFrame, n_entries: int, constant: bool, n_groups: int = 1) -> DataFrame:
    """Pack ``(group, fold, label, features)`` rows into blocks of bounded size.

    A large single-group input is coalesced without a shuffle into few partitions, since each one
    returns full vectors on every pass. A small input is first repartitioned across as many cores as
    it can keep busy. Larger partitions produce more blocks, not larger ones.
    """
    spark = df.sparkSession
    task_entries = settings.task_entries(spark)
    n_cores = spark.sparkContext.defaultParallelism
    block_entries = settings.block_entries(spark)
    n_tasks = max(
        -(-n_entries // task_entries), min(n_cores, n_entries // _MIN_TASK_ENTRIES + 2)
    )
    if n_groups > 1:
        salted_df = df.selectExpr(
            "*", "xxhash64(features, spark_partition_id()) AS place"
        )
        df = salted_df.repartitionByRange(
            n_tasks, "group", "place"
        ).sortWithinPartitions("group")
    elif n_tasks <= n_cores:
        df = df.repartition(n_tasks)
    else:
        df = df.coalesce(max(_TASKS_PER_CORE * n_cores, n_tasks // _MAX_MERGED_TASKS))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_into_chunks(batches, block_entries):
            yield Block.of(chunk, constant).to_arrow()

    return df.select("group", "fold", "label", "features").mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], max_entries: int
) -> Iterator[pa.Table]:
    """Yield chunks of consecutive rows from the same group.

    Each chunk holds at most ``max_entries`` feature entries and labels, or a single oversized row.
    """
    pending, capacity = [], max_entries
    for rows in (rows for batch in batches for rows in _split_by_group(batch)):
        ends = np.cumsum(rows["features"].value_lengths().fill_null(0).to_numpy() + 1)
        while rows.num_rows:
            if pending and (
                ends[0] > capacity or rows["group"][0] != pending[0]["group"][0]
            ):
                yield pa.Table.from_batches(pending)
                pending, capacity = [], max_entries
            n_rows = max(int(ends.searchsorted(capacity, "right")), 1)
            pending.append(rows[:n_rows])
            capacity -= ends[n_rows - 1]
            rows, ends = rows[n_rows:], ends[n_rows:] - ends[n_rows - 1]
    if pending:
        yield pa.Table.from_batches(pending)


def _split_by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(batch["group"].to_numpy(), prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, batch.num_rows]))


def _compress_array(array: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Losslessly downcast or dictionary-encode an array; return it with its dictionary, if any.

    Transferring a block to Python takes longer than computing on it, so size determines pass time.
    """
    if array.dtype.kind != "f":
        bounds = array.min(initial=0), array.max(initial=0)
        return array.astype(np.result_type(*map(np.min_scalar_type, bounds))), None
    encoded = pa.array(array).dictionary_encode()
    if len(encoded.dictionary) <= _MAX_DICTIONARY_SIZE:
        return (
            _compress_array(encoded.indices.to_numpy())[0],
            encoded.dictionary.to_numpy(),
        )
    with np.errstate(over="ignore"):
        downcast = array.astype(np.float32)
    return (downcast if np.array_equal(downcast, array) else array), None


def _decompress_array(array: np.ndarray, dictionary: np.ndarray | None) -> np.ndarray:
    if dictionary is not None:
        return dictionary.take(array)
    return array.astype(float if array.dtype.kind == "f" else np.intp, copy=False)


def _dictionary_encode(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with ``return_inverse=True``, but sorts only the distinct values."""
    encoded = pa.array(indices).dictionary_encode()
    keys, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return keys, ranks[encoded.indices.to_numpy()]
