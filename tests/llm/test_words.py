from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfspace.llm.arrays import iter_text_chunks
from halfspace.llm.words import Words

_TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    "abcdefgh",
    " ",
    " ",
    "\t",
    "\r",
    "\x0b",
    "\x1c",
    "\u00a0",
]
TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    hashes, counts = Words(pa.array(["skipped", *texts], pa.string())[1:]).windows(
        width
    )
    windows_per_text = [
        list(zip(*(split(text)[i:] for i in range(width)))) for text in texts
    ]
    assert counts.tolist() == [len(windows) for windows in windows_per_text]
    all_windows = [window for windows in windows_per_text for window in windows]
    assert (
        len(set(all_windows)) == len(set(hashes)) == len(set(zip(all_windows, hashes)))
    )


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.randoms())
def test_join_keeps_words_selected_by_mask(texts, rng):
    masks = [[rng.random() < 0.6 for _ in split(text)] for text in texts]
    joined = Words(pa.array(texts, pa.string())).join(np.array(sum(masks, []), bool))
    selected = (
        [word for word, keep in zip(split(t), m) if keep] for t, m in zip(texts, masks)
    )
    assert joined.to_pylist() == [" ".join(words) for words in selected]


def test_chunks_respect_size_limit_except_for_oversized_texts():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 9, "d", "e"]})
    chunks = [chunk["text"].to_pylist() for chunk in iter_text_chunks([batch], 5)]
    assert chunks == [["aaa", None, "bb"], ["c" * 9], ["d", "e"]]
