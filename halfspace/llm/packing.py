"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The planner receives only the histogram of piece lengths, which has at most one entry per possible
length. The plan's slots and the pieces are both indexed in length order, and each piece is assigned
to the slot with the same index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    iter_text_chunks,
    unpack_bytes,
)
from halfspace.llm.frames import checkpoint, select_id_and_text
from halfspace.llm.linear_grouping import BinGroup, pack_histogram
from halfspace.llm.tokenization import Vocabulary
from halfspace.plans.joins import join_lookup
from halfspace.plans.ranking import add_running_totals

_CHUNK_BYTES = 1 << 20
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    small_share: float = 0.25,
    n_groups: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of ``capacity`` tokens.

    Only documents that exceed the capacity are split. Their first piece may be shorter, and the
    rest are full length. Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``
    within the document, ``length``, ``ids`` (little-endian uint32), ``sequence_id`` (zero-based and
    contiguous) and ``offset`` within the sequence. Pieces up to ``small_share`` of the capacity
    fill gaps, and larger ones are bucketed into ``n_groups`` sizes for planning. More groups give a
    tighter packing but take longer to plan.

    A null or empty text produces only the end token. Every row is packed, even if its id is null or
    duplicated. Pieces of equal length are assigned slots in input order. Empty input returns an
    empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    token_dtype = np.min_scalar_type(max(vocabulary.n_ids - 1, end_id))
    texts = select_id_and_text(docs, id_column, text_column)
    pieces = checkpoint(
        _split_documents(texts, vocabulary, capacity, end_id, token_dtype)
    )

    piece_counts = checkpoint(pieces.groupBy("length", "part").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in piece_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    slots = _SlotIndex(pack_histogram(histogram, small_share, n_groups))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, _CHUNK_BYTES, "ids"):
            data, byte_offsets = unpack_bytes(batch["ids"])
            ids = pack_bytes(
                data.view(token_dtype).astype("<u4"),
                byte_offsets // token_dtype.itemsize,
            )
            sequence_id, offset = slots.find(
                batch["first"].to_numpy() + batch["nth"].to_numpy()
            )
            piece_columns = {
                name: batch[name] for name in ("doc_id", "piece", "start", "length")
            }
            yield pa.record_batch(
                dict(piece_columns, ids=ids, sequence_id=sequence_id, offset=offset)
            )

    first_slots, _ = add_running_totals(piece_counts, ["length", "part"], first="count")
    indexed = join_lookup(
        pieces, first_slots.drop("count"), ["length", "part"], spread_by=["nth"]
    )
    return indexed.mapInArrow(
        assign_slots, f"{_PIECE_SCHEMA}, ids BINARY, sequence_id BIGINT, offset BIGINT"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    ordered = pieces.groupBy("sequence_id").agg(
        F.expr(
            "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
        )
    )
    return ordered.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _split_documents(
    texts: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    token_dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    ``nth`` is a piece's index among those of the same length in its input partition, ``part``.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for chunk, ids, offsets in vocabulary.encode(batches):
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(chunk)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            end = n_tokens[row] - capacity * (n_pieces[row] - 1 - piece)
            length = np.minimum(end, capacity)
            counts = np.bincount(length, minlength=capacity + 1)
            ranks = np.empty_like(length)
            ranks[length.argsort(kind="stable")] = concat_ranges(running_counts, counts)
            running_counts += counts
            terminated_ids = np.insert(ids.astype(token_dtype), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pack_bytes(terminated_ids, lengths_to_offsets(length)),
                    "nth": ranks,
                }
            )

    pieces = texts.mapInArrow(split_batches, f"{_PIECE_SCHEMA}, ids BINARY, nth BIGINT")
    return pieces.withColumn("part", F.spark_partition_id())


class _SlotIndex:
    """A packing plan's slots indexed in length order, with one row per entry of each bin group."""

    def __init__(self, bin_groups: list[BinGroup]):
        rows, sequence_id = [], 0
        for group in bin_groups:
            offset = 0
            for length, slots_per_bin in group.contents:
                rows.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        slots_per_bin,
                        slots_per_bin * group.n_bins,
                    )
                )
                offset += length * slots_per_bin
            sequence_id += group.n_bins
        self._rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._bounds = lengths_to_offsets(self._rows[:, -1])

    def find(self, slot_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of each slot."""
        row = self._bounds.searchsorted(slot_indices, "right") - 1
        length, sequence_id, offset, slots_per_bin, _ = self._rows[row].T
        bin_index, index_in_bin = np.divmod(
            slot_indices - self._bounds[row], slots_per_bin
        )
        return sequence_id + bin_index, offset + index_in_bin * length
