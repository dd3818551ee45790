"""Shingle sets, their MinHash bands and their odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfspace.llm.arrays import lengths_to_offsets, mark_run_starts, mix64
from halfspace.llm.words import Words


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent`` percent. The number of bands, each of ``band_rows`` samples,
    is chosen for a false negative rate of ``miss_rate`` at the threshold; more similar pairs are
    missed far less often. Estimates from the ``sketch_bits``-bit sketches use a margin chosen for
    the same rate.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    sketch_bits: int = 1024
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 99 percent"
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")

    @property
    def n_bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate, band_miss_rate))

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def lowest_estimate(self) -> float:
        """The similarity threshold minus a margin for sampling error and parity collisions."""
        threshold = self.percent / 100
        k = self.n_samples
        bits = self.sketch_bits
        flips = 2 * k * (1 - threshold)
        collision_variance = (bits / 4 * math.expm1(4 * flips / bits) - flips) / (
            2 * k
        ) ** 2
        z_score = NormalDist().inv_cdf(1 - self.miss_rate)
        # The last term is the Bernstein correction for the skew of a count distribution.
        margin = z_score * math.sqrt(
            threshold * (1 - threshold) / k + collision_variance
        ) + z_score**2 / (3 * k)
        return threshold - margin if margin < threshold else -math.inf

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces
        one shingle, or none if it has no words.
        """
        words = Words(pc.ascii_lower(texts))
        hashes, counts = words.windows(self.shingle_words)
        short_rows = np.flatnonzero((counts == 0) & (words.counts > 0))
        if len(short_rows):
            word_hashes = (
                words.hashes[words.bounds[row] : words.bounds[row + 1]]
                for row in short_rows
            )
            text_hashes = np.array(
                [xxhash.xxh3_64_intdigest(h.tobytes()) for h in word_hashes], np.uint64
            )
            hashes = np.insert(
                hashes, lengths_to_offsets(counts)[short_rows], text_hashes
            )
            counts[short_rows] = 1
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = mark_run_starts(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return MinHash signatures: each set's minimum per permutation, hashed with its seed."""
        seeds = mix64(np.arange(1, self.n_samples + 1))
        is_nonempty = np.diff(offsets) > 0
        hashes = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][is_nonempty]
        min_hashes = np.empty((self.n_samples, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for factor, row in zip(seeds.astype(np.uint32) | 1, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(is_nonempty), self.n_samples), np.uint64)
        signatures[is_nonempty] = mix64(min_hashes.T + seeds)
        return signatures

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(-1, self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build odd sketches: every sample flips one bit, so shared samples cancel under XOR."""
        n_rows, bits = len(signatures), self.sketch_bits
        bit_indices = (signatures % bits).view(np.int64) + bits * np.arange(n_rows)[
            :, None
        ]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_rows * bits).astype(np.uint8)
            & 1
        )
        return np.packbits(parity).view(np.int64).reshape(n_rows, bits // 64)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between sketches."""
        hamming_distance = np.bitwise_count((sketch ^ others).view(np.uint64)).sum(
            axis=-1
        )
        correlation = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(correlation)
