"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendscope.llm.arrays import (
    hash_combine,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    splitmix64,
)
from lendscope.llm.words import split_words


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes per text. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return the shingle hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Hash distinct ASCII-lowercased ``size``-word shingles. Shorter texts yield one shingle, or none without words."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    pad_lengths = np.where(word_counts > 0, np.maximum(size - word_counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0
    )

    n_shingles = np.maximum(word_counts + pad_lengths - size + 1, 0)
    hashes = ngram_hashes(padded_hashes, size)[
        concat_ranges(lengths_to_offsets(word_counts + pad_lengths)[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct_idx = run_starts(hashes, offsets_to_segment_ids(offsets))
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


@dataclass(frozen=True)
class BitMinHash:
    """A b-bit MinHash LSH scheme for finding sets whose Jaccard similarity is at least ``threshold``.

    The band size and the estimate cutoff are the strictest that each keep the false negative rate within
    ``miss_rate`` for a pair exactly at the threshold. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 3e-6

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of as many minima as fill whole 64-bit words"
            )
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.n_hashes > self.miss_rate
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, with enough hashes for the miss rate"
            )

    def rows_per_band(self) -> int:
        """Return the number of MinHash values that must match for two sets to share an LSH bucket."""
        return max(
            band_size
            for band_size in range(1, self.n_hashes + 1)
            if (1 - self.threshold**band_size) ** (self.n_hashes // band_size)
            <= self.miss_rate
        )

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact comparison."""
        n = self.n_hashes
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        binomial_cdf = accumulate(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def sketch(self, shingles: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band keys, hashed from its full MinHash values, and its packed b-bit signature."""
        minhashes = self._minima(shingles)
        band_size = self.rows_per_band()
        n_bands = self.n_hashes // band_size
        band_keys = np.arange(n_bands)
        for row in range(band_size):
            band_keys = hash_combine(
                band_keys, minhashes[:, row * n_bands : (row + 1) * n_bands]
            )

        low_bits = (
            (minhashes & (2**self.bits - 1))
            .astype(np.uint64)
            .reshape(len(minhashes), -1, 64 // self.bits)
        )
        return band_keys, np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of packed signature pairs from a popcount of their differing fields."""
        diff_bits, shift = left ^ right, 1
        while shift < self.bits:
            diff_bits |= diff_bits >> shift
            shift *= 2
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.n_hashes - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1)
        )

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity estimate, correcting for chance collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.n_hashes - collision_prob) / (1 - collision_prob)

    def _minima(self, shingles: ShingleSets) -> np.ndarray:
        """Compute MinHash values. The inputs are already hashed, so odd multipliers suffice as random permutations."""
        values = shingles.hashes.astype(np.uint32)
        nonempty_idx = np.flatnonzero(np.diff(shingles.offsets))
        minhashes = np.zeros((self.n_hashes, len(shingles.offsets) - 1), np.uint32)
        starts = shingles.offsets[nonempty_idx]
        for row, multiplier in zip(
            minhashes, splitmix64(np.arange(self.n_hashes)).astype(np.uint32) | 1
        ):
            row[nonempty_idx] = np.minimum.reduceat(values * multiplier, starts)
        return minhashes.T
