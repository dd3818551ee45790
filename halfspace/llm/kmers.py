"""Find the edges that occur more than once in a corpus's De Bruijn graph.

Every window of k words is an edge, and grouping equal windows requires shuffling all of them. One
row per window would be several times larger than the text, so short fingerprints and positions are
shuffled in compressed payloads, at about seven bytes per window. Fingerprints may collide, so
callers must verify matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    pack_lists,
    concat_ranges,
    mix64,
    iter_text_chunks,
)
from halfspace.llm.words import Words

_PAYLOAD_SCHEMA = "route BIGINT, payload BINARY"
_EDGE_SCHEMA = """source_id BIGINT, source_start INT, colour BIGINT, visitors ARRAY<BIGINT>,
            shifts ARRAY<INT>"""


class ShuffleConfig(NamedTuple):
    """Shuffle tuning parameters; none of them affects a verified result.

    A task processes ``chunk_bytes`` of text at a time and partitions its windows into at most
    ``fan_out`` payloads. A corpus with more chunks than that uses extra shuffle rounds to keep
    payloads large. Windows within a task are distinguished by ``fingerprint_bits`` bits of hash.
    """

    chunk_bytes: int = 4 << 20
    fan_out: int = 1024
    fingerprint_bits: int = 40


class _Windows(NamedTuple):
    key: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Windows:
        return _Windows(*(column[rows] for column in self))

    def repeats(self) -> np.ndarray:
        """Return the indices of rows with duplicate keys, sorted by key, document and position."""
        order = self.key.argsort()
        is_first = mark_run_starts(self.key[order])
        order = order[~(is_first & np.append(is_first[1:], True))]
        return order[np.lexsort(self.take(order)[::-1])]

    def payload(self) -> bytes:
        """Serialize and compress by byte plane, so unused high bytes take almost no space."""
        columns = np.stack(
            [self.key, np.diff(self.doc_id, prepend=0), self.start], axis=1
        )
        return zstandard.compress(columns.view(np.uint8).T.tobytes(), 1)


def find_repeated_edges(
    texts: DataFrame, k: int, config: ShuffleConfig = ShuffleConfig()
) -> DataFrame:
    """Return one row per repeated window in ``texts`` (``doc_id, text``, with non-null ids).

    An edge first occurs at word ``source_start`` of document ``source_id``, and again in the
    ``visitors`` documents at that position plus ``shifts``. ``colour`` is a hash of those documents
    and shifts, so consecutive edges share it as long as the same occurrences keep matching.

    Duplicates found before the final round form an edge at that point, and only the earliest is
    forwarded. This limits skew: however frequent a window is, a task receives at most one copy of
    it from each sender.
    """
    [(n_bytes,)] = texts.agg(F.sum(F.octet_length("text"))).collect()
    n_chunks = max(math.ceil((n_bytes or 0) / config.chunk_bytes), 2)
    n_rounds = math.ceil(math.log(n_chunks, config.fan_out))
    fan_out = math.ceil(n_chunks ** (1 / n_rounds))
    n_routes = fan_out**n_rounds
    n_keys = min(n_routes << config.fingerprint_bits, 1 << 63)

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, config.chunk_bytes):
            hashes, counts = Words(chunk["text"]).windows(k)
            ids = chunk["doc_id"].to_numpy()
            keys = (hashes % n_keys).view(np.int64)
            windows = _Windows(keys, np.repeat(ids, counts), concat_ranges(0, counts))
            yield _partition_windows(
                windows, xxhash.xxh3_64_intdigest(ids.tobytes()), fan_out, n_routes
            )

    def repartition_payloads(parcels: pa.Table) -> pa.Table:
        route = parcels["route"][0].as_py()
        if route < 0:
            return parcels
        return pa.Table.from_batches(
            [
                _partition_windows(
                    _deserialize_windows(parcels), route, fan_out, n_routes
                )
            ]
        )

    # Sort so that a retried task produces the same chunks and payloads.
    payloads_df = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_payloads, _PAYLOAD_SCHEMA
    )
    for _ in range(n_rounds - 1):
        payloads_df = payloads_df.groupBy("route").applyInArrow(
            repartition_payloads, _PAYLOAD_SCHEMA
        )
    return payloads_df.groupBy("route").applyInArrow(_build_edges, _EDGE_SCHEMA)


def _partition_windows(
    windows: _Windows, route: int, fan_out: int, n_routes: int
) -> pa.RecordBatch:
    """Partition by moving one key digit into the route; duplicates get their own negative route."""
    routes, payloads = [], []
    should_forward = np.ones(len(windows.key), bool)
    if len(duplicates := windows.repeats()):
        should_forward[duplicates] = mark_run_starts(windows.key[duplicates])
        payloads.append(windows.take(np.sort(duplicates)).payload())
        routes.append(~(xxhash.xxh3_64_intdigest(payloads[0]) >> 1))

    rows = np.flatnonzero(should_forward)
    digits = (windows.key[rows] % fan_out).astype(np.min_scalar_type(fan_out))
    partitioned = windows.take(rows[digits.argsort(kind="stable")])
    partitioned = partitioned._replace(key=partitioned.key // fan_out)
    offsets = lengths_to_offsets(np.bincount(digits))
    for digit in np.flatnonzero(np.diff(offsets)).tolist():
        routes.append((route * fan_out + digit) % n_routes)
        payloads.append(
            partitioned.take(slice(offsets[digit], offsets[digit + 1])).payload()
        )
    return pa.record_batch(
        {
            "route": pa.array(routes, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_windows(parcels: pa.Table) -> _Windows:
    blocks = []
    for payload in parcels["payload"].to_pylist():
        planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(24, -1)
        block = planes.T.copy().view(np.int64)
        block[:, 1] = block[:, 1].cumsum()
        blocks.append(block)
    return _Windows(*np.concatenate(blocks).T.copy())


def _build_edges(parcels: pa.Table) -> pa.Table:
    windows = _deserialize_windows(parcels)
    occurrences = windows.take(windows.repeats())
    occurrences = occurrences.take(mark_run_starts(*occurrences))
    is_first = mark_run_starts(occurrences.key)
    sources = occurrences.take(is_first)
    duplicates = occurrences.take(~is_first)
    n_duplicates = np.diff(np.flatnonzero(is_first), append=len(is_first)) - 1
    sources = sources.take(n_duplicates > 0)
    n_duplicates = n_duplicates[n_duplicates > 0]

    # Sorting by source makes adjacent rows nearly equal, so the next shuffle compresses better.
    order = np.lexsort((sources.start, sources.doc_id))
    duplicates = duplicates.take(
        concat_ranges(lengths_to_offsets(n_duplicates)[order], n_duplicates[order])
    )
    sources = sources.take(order)
    n_duplicates = n_duplicates[order]
    offsets = lengths_to_offsets(n_duplicates)
    shifts = duplicates.start - np.repeat(sources.start, n_duplicates)
    duplicate_hashes = mix64(
        mix64(duplicates.doc_id + 1) + shifts.view(np.uint64)
    ).view(np.int64)
    return pa.table(
        {
            "source_id": sources.doc_id,
            "source_start": sources.start.astype(np.int32),
            "colour": np.diff(lengths_to_offsets(duplicate_hashes)[offsets]),
            "visitors": pack_lists(duplicates.doc_id, offsets),
            "shifts": pack_lists(shifts.astype(np.int32), offsets),
        }
    )
