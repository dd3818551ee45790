"""SQL expressions and Arrow helpers for sparse vectors stored as ``ARRAY<STRUCT<idx, val>>``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfspace.functions.tokens import is_finite

FEATURES_TYPE = "ARRAY<STRUCT<idx: INT, val: DOUBLE>>"


def make_entry(idx: str | int, val: str | float) -> str:
    return f"named_struct('idx', {idx}, 'val', CAST({val} AS DOUBLE))"


def from_dense(values: str) -> str:
    """Convert a dense array to a sparse vector with 1-based indices, keeping zeros."""
    return (
        f"transform(coalesce({values}, array()), (x, k) -> {make_entry('k + 1', 'x')})"
    )


def from_columns(columns: Sequence[str]) -> str:
    """Assemble column expressions into a sparse vector with 1-based indices."""
    return f"array({', '.join(make_entry(idx, column) for idx, column in enumerate(columns, 1))})"


def from_map(mapping: str) -> str:
    """Convert an index-to-value map to a sparse vector sorted by index."""
    return f"sort_array(transform(map_entries({mapping}), e -> {make_entry('e.key', 'e.value')}))"


def drop_zeros(features: str) -> str:
    """Drop entries whose value is zero or not finite."""
    return f"filter({features}, f -> f.val != 0 AND {is_finite('f.val')})"


def truncate_features(features: str, nr_feature: str | int) -> str:
    """Drop entries whose index exceeds the model's feature count, ``nr_feature``."""
    return f"filter({features}, f -> f.idx <= {nr_feature})"


def with_bias(features: str, nr_feature: str | int, bias: str | float) -> str:
    """Append the constant bias feature at index ``nr_feature + 1``, unless ``bias`` is negative."""
    bias_entry = make_entry(f"{nr_feature} + 1", bias)
    return f"IF({bias} >= 0, concat({features}, array({bias_entry})), {features})"


def unpack(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row lengths, indices and values of an Arrow vector column, treating null as empty."""
    entries = features.flatten()
    return (
        pc.list_value_length(features).fill_null(0).to_numpy(),
        entries.field("idx").to_numpy(),
        entries.field("val").to_numpy(),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
