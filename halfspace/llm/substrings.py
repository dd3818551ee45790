"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each k-word window is an edge, and the k - 1 words shared by adjacent windows form a node. Joining
the repeated edges on their nodes finds the branch points, and the edges between two branch points
are compacted into one path. The text at every occurrence of a path is then hashed, which verifies a
span of any length in one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfspace.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    pack_lists,
    iter_text_chunks,
)
from halfspace.llm.frames import checkpoint, select_id_and_text
from halfspace.llm.kmers import ShuffleConfig, find_repeated_edges
from halfspace.llm.words import Words
from halfspace.plans.joins import join_lookup

_CHUNK_BYTES = 2 << 20
_SPELLINGS = "doc_id BIGINT, version BIGINT, start INT, path BIGINT, spelling BIGINT"
_RESULT = """doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
             removed ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"""


def remove_repeats(
    docs: DataFrame,
    k: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    routing: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Remove every word covered by a ``k``-word window that also occurs earlier in the corpus.

    Occurrences are ordered by id and then by start position. Windows are matched against the
    original input. Each output row has ``doc_id``, ``text`` (the remaining words, joined by single
    spaces), ``n_words``, ``n_removed`` and the ``removed`` spans, in zero-based word offsets.

    A null text has no words and becomes an empty string. Rows with a null id keep all their words
    and are excluded from matching. Rows that share an id are evaluated individually; at equal
    positions neither is earlier, so duplicate rows do not remove each other's text. Empty input
    returns an empty result.
    """
    if k < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs, id_column, text_column)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    occurrences = checkpoint(
        _expand_path_spans(
            compact_paths(find_repeated_edges(texts_with_id, k, routing)), k
        )
    )

    span_hashes = _hash_spans(
        texts_with_id.join(_group_spans_by_document(occurrences, "path"), "doc_id")
    )
    colliding_paths = checkpoint(
        span_hashes.groupBy("path")
        .agg(F.expr("min(spelling) != max(spelling) AS differs"))
        .where("differs")
        .select("path")
    )
    spread_by = ["doc_id", "start"]
    verified = join_lookup(
        occurrences.where("later"),
        colliding_paths,
        ["path"],
        "anti",
        spread_by=spread_by,
    )
    spans = verified.selectExpr(
        "doc_id", "start", "length", "CAST(NULL AS BIGINT) AS version"
    )
    if not colliding_paths.isEmpty():
        unverified = join_lookup(
            occurrences, colliding_paths, ["path"], "semi", spread_by=spread_by
        )
        spans = spans.unionByName(
            _resolve_hash_collisions(texts_with_id, unverified, k)
        )
    return texts.join(
        _group_spans_by_document(spans, "version"), "doc_id", "left"
    ).mapInArrow(_remove_spans, _RESULT)


def compact_paths(edges: DataFrame) -> DataFrame:
    """Compact each maximal non-branching path into its first edge and its length.

    ``edges`` is the output of ``find_repeated_edges``. Nodes are identified by their source
    coordinates. A node with an incoming and an outgoing edge of the same colour does not branch for
    any of those occurrences, so it is contracted.
    """
    node_keys = ["colour", "source_id", "source_start"]
    incoming = edges.selectExpr(
        "colour", "source_id", "source_start + 1 AS source_start", "true AS entered"
    )
    branches = edges.join(incoming, node_keys, "full").where(
        "entered IS NULL OR visitors IS NULL"
    )
    source_window = Window.partitionBy("colour", "source_id").orderBy("source_start")
    n_edges = F.lead("source_start").over(source_window) - F.col("source_start")
    paths = branches.select(*edges.columns, n_edges.alias("n_edges"))
    return paths.where("visitors IS NOT NULL AND n_edges > 0")


def _expand_path_spans(paths: DataFrame, k: int) -> DataFrame:
    """Explode each path into one word span per occurrence, including the source occurrence."""
    occurrences_expr = """inline(array_append(
        zip_with(visitors, shifts, (id, shift) ->
            named_struct('doc_id', id, 'start', source_start + shift, 'later', true)),
        named_struct('doc_id', source_id, 'start', source_start, 'later', false)))"""
    return paths.selectExpr(
        "xxhash64(colour, source_id, source_start) AS path",
        f"n_edges + {k - 1} AS length",
        occurrences_expr,
    )


def _resolve_hash_collisions(
    texts: DataFrame, occurrences: DataFrame, k: int
) -> DataFrame:
    """Recheck paths whose occurrences differ in text, and return the windows that really repeat.

    Identical windows share a fingerprint, so if a window was matched to the wrong source, its true
    earlier occurrence, if any, is also among the colliding paths.
    """
    windows = occurrences.selectExpr(
        "doc_id", f"explode(sequence(start, start + length - {k})) AS start"
    ).selectExpr("*", f"{k} AS length", "0L AS path")
    windows_by_doc = checkpoint(_group_spans_by_document(windows.distinct(), "path"))
    window_hashes = checkpoint(
        _hash_spans(join_lookup(texts, windows_by_doc, ["doc_id"], spread_by=["text"]))
    )
    first_occurrences = window_hashes.groupBy("spelling").agg(
        F.expr("min(struct(doc_id, start)) AS first")
    )
    duplicates = window_hashes.join(
        first_occurrences.select("spelling", "first.*"),
        ["spelling", "doc_id", "start"],
        "anti",
    )
    return duplicates.selectExpr("doc_id", "start", f"{k} AS length", "version")


def _group_spans_by_document(spans: DataFrame, tag_column: str) -> DataFrame:
    """Collect each document's spans into an array.

    There are only a few spans per word, so the array size is bounded by the document length.
    """
    return spans.groupBy("doc_id").agg(
        F.expr(f"collect_list(struct(start, length, {tag_column})) spans")
    )


def _hash_spans(texts: DataFrame) -> DataFrame:
    """Hash the actual bytes of each span, independently of the fingerprints used to match it."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words(chunk["text"])
            spans = chunk["spans"].flatten()
            row, start, end = _locate(words, chunk["spans"])
            data, offsets = words.spaced()
            view, byte_ranges = data.data, zip(
                offsets[start].tolist(), offsets[end].tolist()
            )
            span_hashes = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in byte_ranges]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "version": _hash_texts(chunk["text"])[row],
                    "start": spans.field("start"),
                    "path": spans.field("path"),
                    "spelling": np.array(span_hashes, np.uint64).view(np.int64),
                }
            )

    return texts.mapInArrow(hash_batches, _SPELLINGS)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = Words(chunk["text"])
        row, start, end = _locate(words, chunk["spans"])
        version_matches = pc.equal(
            chunk["spans"].flatten().field("version"), _hash_texts(chunk["text"])[row]
        )
        version_matches = version_matches.fill_null(True).to_numpy(zero_copy_only=False)
        n_starts, n_ends = (
            np.bincount(pos[version_matches], minlength=len(words) + 1)
            for pos in (start, end)
        )
        covered = (n_starts - n_ends)[:-1].cumsum() > 0
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": words.join(~covered),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(covered)[words.bounds]),
                "removed": _runs(words, covered),
            }
        )


def _locate(
    words: Words, span_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and exclusive end indices into ``words``."""
    row = np.repeat(
        np.arange(len(span_lists)),
        pc.list_value_length(span_lists).fill_null(0).to_numpy(),
    )
    spans = span_lists.flatten()
    row_end = words.bounds[row + 1]
    start = np.minimum(words.bounds[row] + spans.field("start").to_numpy(), row_end)
    return row, start, np.minimum(start + spans.field("length").to_numpy(), row_end)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text to distinguish different texts that share an id."""
    hashes = [xxhash.xxh3_64_intdigest(text.as_buffer() or b"") for text in texts]
    return np.array(hashes, np.uint64).view(np.int64)


def _runs(words: Words, covered: np.ndarray) -> pa.Array:
    positions = np.flatnonzero(covered)
    row = words.bounds.searchsorted(positions, "right") - 1
    run_starts = np.flatnonzero(
        mark_run_starts(row, positions - np.arange(len(positions)))
    )
    fields = [
        positions[run_starts] - words.bounds[row[run_starts]],
        np.diff(run_starts, append=len(positions)),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "length"])
    return pack_lists(spans, positions[run_starts].searchsorted(words.bounds))
