from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfspace.llm import queries, recipe, tokenization
from halfspace.llm.linear_grouping import best_fit, pack_histogram
from halfspace.llm.packing import assemble_sequences, pack_documents
from halfspace.llm.tokenization import Vocabulary, resolve_vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, sort_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def n_bins(runs):
    return sum(run.n_bins for run in runs)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CHUNK_BYTES", 20_000)
    monkeypatch.setattr(tokenization, "_MOST_REMEMBERED", 500)
    rng = random.Random(5)
    parts = [
        *"  \n\n\t.,'<é😀7\u00a0\u2003\u3000\x85\x1c",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "語",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    texts += corpus.EDGE_CASE_TEXTS + [
        f"a{c}b {c}1{c}. {c}{c}'s" for c in map(chr, range(0x520))
    ]
    encoded = Vocabulary(resolve_vocabulary_path(name)).encode(
        [pa.record_batch({"text": texts})]
    )
    actual = [
        ids[a:b].tolist() for _, ids, offsets in encoded for a, b in pairwise(offsets)
    ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=60),
    st.sampled_from([0.0, 0.1, 0.25, 1.0]),
    st.integers(1, 20),
)
def test_plan_packs_every_piece_exactly_once(counts, small_share, n_groups):
    packed_counts = Counter()
    for run in pack_histogram(np.array([0, *counts]), small_share, n_groups):
        assert run.n_bins > 0 and run.contents
        assert (
            0
            <= run.gap
            == len(counts) - sum(length * count for length, count in run.contents)
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.n_bins
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_histogram_packing_is_optimal_on_best_fit_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert n_bins(best_fit([], counts)) == 1100
    assert n_bins(pack_histogram(counts, 0.2, 5)) == 900


@pytest.mark.parametrize("copies", [1, 10**6])
def test_rounding_overhead_is_negligible_for_lognormal_lengths(copies):
    lengths = (
        np.random.default_rng(6).lognormal(6, 0.9, 20_000).astype(np.int64) % 1024 + 1
    )
    plan = pack_histogram(copies * np.bincount(lengths, minlength=1025), 0.25, 256)
    assert n_bins(plan) <= 1.001 * copies * lengths.sum() / 1024


@pytest.mark.parametrize("capacity, limits", [(16, "spark"), (7, "low_limits")])
def test_edge_case_documents_round_trip_through_packing(
    spark, capacity, limits, request
):
    request.getfixturevalue(limits)
    texts = [" a" * n for n in range(40)] + [" b" * 3] * 200 + corpus.EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    packed_df = pack_documents(
        make_documents_df(spark, rows), recipe.vocabulary(), capacity, 2
    )
    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(rows, capacity)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(pieces, capacity)
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), recipe.vocabulary(), 8, 2
        ).collect()
        == []
    )


def test_query_packing_is_near_optimal(spark):
    pieces = queries.packed_pieces(spark, corpus.folder("sf0.01")).collect()
    expected = expected_pieces(
        corpus.read_stored_rows("sf0.01", "documents", "doc_id", "text"), 1024
    )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*fields, zlib.crc32(ids)) for *fields, ids in expected
    )
    lower_bound = sum(piece.length for piece in pieces) / 1024
    assert count_gapless_sequences(pieces, 1024) <= 1.01 * lower_bound
