"""Arrow UDFs that compute decision values from a ``features`` column and broadcast weights.

Built-in expressions would have to explode the features, join the weights and aggregate the
products, which requires a shuffle. These UDFs look up the weights locally instead.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from halfspace.functions.vectors import to_list_array, unpack


class _Model(NamedTuple):
    keys: np.ndarray
    """Feature indices that have a weight, in ascending order."""
    weights: np.ndarray
    """One row per weight vector: a weight for each key, then a zero for all other indices."""
    intercepts: np.ndarray
    places: np.ndarray | None = None
    """Lookup table from feature index to position in ``keys``; faster than a binary search."""

    def decide(
        self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return decision values with one row per instance and one column per weight vector."""
        if self.places is not None:
            positions = self.places.take(indices, mode="clip")
        else:
            positions = np.searchsorted(self.keys, indices)
            if len(self.keys):
                positions[self.keys.take(positions, mode="clip") != indices] = len(
                    self.keys
                )
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        z = np.empty((len(lengths), len(self.weights)))
        for class_pos, vector in enumerate(self.weights):
            z[:, class_pos] = np.bincount(
                row_indices, values * vector[positions], len(lengths)
            )
        return z + self.intercepts


def pack_models(
    shapes: list[tuple], weights_table: pa.Table, capacity: int
) -> list[tuple] | None:
    """Pack models into arrays to broadcast, or return None if they exceed ``capacity`` elements.

    ``shapes`` gives each model's number of weight vectors, ``nr_feature`` and ``bias``. The columns
    of ``weights_table`` are an index into ``shapes``, ``class_pos``, ``idx`` and ``w``.
    """
    sorted_weights = weights_table.sort_by(weights_table.column_names[0])
    model_indices, class_pos, idx, w = (
        column.to_numpy() for column in sorted_weights.columns
    )
    offsets = np.searchsorted(model_indices, np.arange(len(shapes) + 1))
    models = []
    for (n_vectors, nr_feature, bias), model_slice in zip(
        shapes, map(slice, offsets, offsets[1:])
    ):
        keys, positions = np.unique(idx[model_slice], return_inverse=True)
        capacity -= (n_vectors + 1) * (len(keys) + 1)
        if capacity < 0:
            return None
        weights = np.zeros((n_vectors, len(keys) + 1))
        weights[class_pos[model_slice], positions] = w[model_slice]
        keys = keys[keys <= nr_feature]
        intercepts = weights[:, len(keys)] * max(bias, 0.0)
        weights[:, len(keys)] = 0.0
        models.append(_Model(keys, weights, intercepts))
    for model_idx, (keys, *_) in enumerate(models):
        if len(keys) and 0 < keys[0] and keys[-1] < capacity:
            positions = np.full(keys[-1] + np.int64(2), len(keys))
            positions[keys] = np.arange(len(keys))
            models[model_idx] = models[model_idx]._replace(places=positions)
            capacity -= len(positions)
    return list(map(tuple, models))


def score_with_model(
    models_bc: Broadcast, model_col: str, features_col: str, block_entries: int
) -> Column:
    """Return decision values from the model indexed by ``model_col``, or null for a null index."""

    def score_block(vectors: pa.Array, model_indices: pa.Array) -> pa.Array:
        model_indices = model_indices.fill_null(-1).to_numpy()
        sort_order = np.argsort(model_indices, kind="stable")
        unique_indices, group_starts = np.unique(
            model_indices[sort_order], return_index=True
        )
        chunks = [pa.nulls(np.sum(model_indices < 0), pa.list_(pa.float64()))]
        for model_idx, row_indices in zip(
            unique_indices, np.split(sort_order, group_starts[1:])
        ):
            if model_idx >= 0:
                z = _Model(*models_bc.value[model_idx]).decide(
                    *unpack(vectors.take(row_indices))
                )
                chunks.append(to_list_array(z.ravel(), np.full(len(z), z.shape[1])))
        return pa.concat_arrays(chunks).take(np.argsort(sort_order))

    return F.arrow_udf(
        _apply_in_blocks(score_block, block_entries), ArrayType(DoubleType())
    )(features_col, model_col)


def score_with_all_models(
    models_bc: Broadcast, features_col: str, block_entries: int
) -> Column:
    """Return a nested array column with one array of decision values per model."""

    def score_block(vectors: pa.Array) -> pa.Array:
        entries, n_rows = unpack(vectors), len(vectors)
        scores = [_Model(*model).decide(*entries) for model in models_bc.value]
        flat_scores = np.hstack([np.empty((n_rows, 0)), *scores]).ravel()
        widths = np.array([z.shape[1] for z in scores], dtype=int)
        return to_list_array(
            to_list_array(flat_scores, np.tile(widths, n_rows)),
            np.full(n_rows, len(scores)),
        )

    return_type = ArrayType(ArrayType(DoubleType()))
    return F.arrow_udf(_apply_in_blocks(score_block, block_entries), return_type)(
        features_col
    )


def _apply_in_blocks(
    score_fn: Callable[..., pa.Array], max_entries: int
) -> Callable[..., pa.Array]:
    """Wrap ``score_fn`` to run on blocks of consecutive rows with at most ``max_entries`` entries.

    A row that exceeds the limit gets its own block. This limits memory use: scoring allocates
    several arrays with one element per entry, and a batch of long rows has millions of entries.
    """

    def score_batch(vectors: pa.Array, *other_columns: pa.Array) -> pa.Array:
        offsets, chunks, start = vectors.offsets.to_numpy(), [], 0
        while start < len(vectors) or not chunks:
            max_end = (
                int(offsets.searchsorted(int(offsets[start]) + max_entries, "right"))
                - 1
            )
            end = max(max_end, start + 1)
            chunks.append(
                score_fn(*(column[start:end] for column in (vectors, *other_columns)))
            )
            start = end
        return pa.concat_arrays(chunks)

    return score_batch
