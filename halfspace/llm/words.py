"""Vectorized splitting and hashing of words and word n-grams for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from halfspace.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    mix64,
    unpack_bytes,
)

_SPACE = 0x20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A batch of texts split on ASCII whitespace (space and bytes 9-13). Null texts have no words.

    Words are indexed across the batch: text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = unpack_bytes(texts)
        # Spaces around each text separate adjacent texts; the trailing padding allows 8-byte loads.
        self._data = np.insert(data, np.append(text_offsets, [len(data)] * 7), _SPACE)
        self._blank = (self._data == _SPACE) | (self._data - 9 <= 4)
        transitions = np.flatnonzero(self._blank[1:] != self._blank[:-1]) + 1
        self._starts = transitions[0::2].copy()
        self._lengths = transitions[1::2] - self._starts
        self.bounds = self._starts.searchsorted(
            text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        state = blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        state += self._lengths.view(np.uint64) * _HASH_MULTIPLIER
        long_word_idx = np.flatnonzero(self._lengths > 8)
        if len(long_word_idx):
            n_tail_blocks = (self._lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, n_tail_blocks)
            byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_blocks = blocks[self._starts[word_idx] + byte_offsets]
            tail_blocks &= _LOW_BYTE_MASKS[
                np.minimum(self._lengths[word_idx] - byte_offsets, 8)
            ]
            tail_blocks = mix64(
                tail_blocks + byte_offsets.view(np.uint64) * _HASH_MULTIPLIER
            )
            state[long_word_idx] += np.add.reduceat(
                tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
            )
        return mix64(state)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of ``width`` words, and the n-gram count per text."""
        hashes, span = self.hashes, 1
        while span < width:
            # Combine two possibly overlapping windows, up to doubling the span in each iteration.
            step = min(span, width - span)
            left = hashes[:-step] * _HASH_MULTIPLIER
            left ^= left >> 29
            hashes, span = left + hashes[step:], span + step
        counts = np.maximum(self.counts - width + 1, 0)
        return mix64(hashes[concat_ranges(self.bounds[:-1], counts)]), counts

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        byte_mask = ~self._blank
        byte_mask[1:] |= ~self._blank[:-1]
        data = self._data[byte_mask]
        offsets = lengths_to_offsets(self._lengths + 1)
        data[offsets[1:] - 1] = _SPACE
        return data, offsets

    def join(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        data, _ = self.spaced()
        widths = self._lengths + 1
        text_offsets = lengths_to_offsets(widths * keep_mask)[self.bounds]
        non_empty = np.diff(text_offsets) > 0
        data = np.delete(
            data[np.repeat(keep_mask, widths)], text_offsets[1:][non_empty] - 1
        )
        return pack_bytes(data, text_offsets - lengths_to_offsets(non_empty)).view(
            pa.string()
        )
