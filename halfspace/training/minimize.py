"""Run multiple optimizers over the same blocks, using broadcast or sharded weights."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.training.replicated import BroadcastPass, ReplicatedSpace, collect_keys
from halfspace.training.search import Optimizer, run_optimizers
from halfspace.training.sharded import ShardedSpace

VECTORS_PER_PASS = 64


def minimize(
    blocks: DataFrame,
    optimizers: Sequence[Optimizer],
    *,
    sharded: bool = False,
    start: DataFrame | None = None,
    on_update: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Run the optimizers to completion and return the weights as ``(problem, vector, key, w)``.

    Problems are numbered by their index in ``optimizers`` and share passes, with up to
    ``VECTORS_PER_PASS`` vectors per group. Weights are broadcast if they fit within the limit and
    sharded otherwise; ``sharded`` forces sharding. ``start`` holds the initial weights, and
    ``on_update`` is called with the weights of all problems whenever any of them change.
    """
    batches = list(_batch_optimizers(optimizers))
    weights = [
        None if start is None else start.where(F.col("problem").isin(*b))
        for b in batches
    ]

    def union_weights() -> DataFrame:
        return reduce(DataFrame.union, (df for df in weights if df is not None))

    def report(batch_idx: int, get_weights: Callable[[], DataFrame]) -> None:
        if on_update is not None:
            weights[batch_idx] = get_weights()
            on_update(union_weights())

    try:
        with settings.override_conf(
            blocks.sparkSession, settings.SMALL_ARROW_BATCH_CONF
        ):
            if not sharded:
                blocks.persist()
            for n, batch in enumerate(batches):
                weights[n] = _run_optimizer_batch(
                    blocks, batch, sharded, weights[n], partial(report, n)
                )
    finally:
        blocks.unpersist()
    return union_weights()


def _batch_optimizers(
    optimizers: Sequence[Optimizer],
) -> Iterator[dict[int, Optimizer]]:
    batch, vector_counts = {}, Counter()
    for n, optimizer in enumerate(optimizers):
        group = optimizer.problem.group
        n_vectors = optimizer.width
        if vector_counts[group] and vector_counts[group] + n_vectors > VECTORS_PER_PASS:
            yield batch
            batch, vector_counts = {}, Counter()
        batch[n] = optimizer
        vector_counts[group] += n_vectors
    yield batch


def _run_optimizer_batch(
    blocks: DataFrame,
    optimizers: Mapping[int, Optimizer],
    sharded: bool,
    start: DataFrame | None,
    report: Callable[[Callable[[], DataFrame]], None],
) -> DataFrame:
    problems = {n: opt.problem for n, opt in optimizers.items()}
    vector_counts = Counter()
    for optimizer in optimizers.values():
        vector_counts[optimizer.problem.group] += optimizer.width
    keys = None if sharded else collect_keys(blocks, vector_counts)
    with ExitStack() as stack:
        if keys is None:
            blocks.unpersist()
            space = stack.enter_context(
                ShardedSpace(blocks, problems, vector_counts, start)
            )
        else:
            run_pass = stack.enter_context(BroadcastPass(blocks, keys))
            initial_weights = None if start is None else start.toArrow()
            space = ReplicatedSpace(problems, keys, run_pass, initial_weights)

        def get_weights() -> DataFrame:
            weights = space.weights({n: opt.best for n, opt in optimizers.items()})
            return (
                weights
                if keys is None
                else blocks.sparkSession.createDataFrame(weights)
            )

        run_optimizers(space, optimizers, partial(report, get_weights))
        return get_weights()
