"""MinHash signatures, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

Signatures keep one byte of each minimum (Li and König, "b-Bit Minwise Hashing", 2010). The test
follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012), using the variant that only prunes and leaves acceptance to an exact comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.words import GOLDEN_GAMMA, RaggedArray, mix64, utf8_bytes

BATCH_HASHES = 32
_MIN_NUM_HASHES = 256
_BAND_BUDGET = 48
# Bands under five bytes would collide for unrelated texts in a corpus of billions of documents.
_BAND_WIDTHS = (8, 7, 6, 5)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH search for shingle sets with Jaccard similarity of at least ``threshold``.

    Half of ``miss_probability`` bounds the probability that a pair exactly at the threshold shares
    no band. The other half bounds the posterior probability, over all batches, that a pruned pair
    was similar.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in [0.5, 1] and miss_probability in (0, 1)"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    @cached_property
    def band_width(self) -> int:
        """The most selective width that fits the band budget, or the narrowest if none does."""
        feasible = (
            width for width in _BAND_WIDTHS if self._bands_needed(width) <= _BAND_BUDGET
        )
        return next(feasible, _BAND_WIDTHS[-1])

    @cached_property
    def n_bands(self) -> int:
        return self._bands_needed(self.band_width)

    @cached_property
    def n_hashes(self) -> int:
        required = max(self.n_bands * self.band_width, _MIN_NUM_HASHES)
        return math.ceil(required / BATCH_HASHES) * BATCH_HASHES

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid pruning."""
        sample_sizes = range(BATCH_HASHES, self.n_hashes + 1, BATCH_HASHES)
        epsilon = self.miss_probability / 2 / len(sample_sizes)
        return [int(np.searchsorted(self.posterior(n), epsilon)) for n in sample_sizes]

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to ``n_compared``.

        With a uniform prior the match rate is beta distributed, and the tail of that distribution
        equals a binomial sum over ``n_compared + 1`` trials.
        """
        rate = min(self.threshold + (1 - self.threshold) / 256, 1 - 1e-3)
        matches = np.arange(n_compared + 1)
        log_binom = np.cumsum(np.log((n_compared + 2 - matches[1:]) / matches[1:]))
        log_prob = matches * math.log(rate) + (n_compared + 1 - matches) * math.log1p(
            -rate
        )
        return np.cumsum(np.exp(np.concatenate([[0], log_binom]) + log_prob))

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute a signature row of ``n_hashes`` bytes for each set of shingle hashes."""
        hash_seeds = (
            np.arange(1, self.n_hashes + 1) + self.seed * self.n_hashes
        ).astype(np.uint64)
        multipliers = mix64(hash_seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        non_empty = sets.sizes > 0
        values = sets.values.astype(np.uint32)
        starts = sets.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        minima = np.empty((self.n_hashes, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, minima, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), self.n_hashes), np.uint8)
        # Minima are biased toward zero, so rehash them across all bits before taking the top byte.
        signatures[non_empty] = (minima * multipliers[::-1, None] >> 24).T
        return signatures

    def buckets(self, signature_col: str) -> Column:
        """Return an array of LSH bucket keys for a signature, one per band."""
        width = self.band_width
        bands = (
            f"xxhash64({band}, substring({signature_col}, {band * width + 1}, {width}))"
            for band in range(self.n_bands)
        )
        return F.expr(f"array({', '.join(bands)})")

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return utf8_bytes(signatures.cast(pa.binary())).values.reshape(
            -1, self.n_hashes
        )

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into one integer."""
        bands = np.zeros((len(signatures), self.n_bands, 8), np.uint8)
        band_bytes = signatures[:, : self.n_bands * self.band_width]
        bands[:, :, : self.band_width] = band_bytes.reshape(
            -1, self.n_bands, self.band_width
        )
        return bands.view(np.uint64)[:, :, 0]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the (``left``, ``right``) row pairs that no hash batch prunes."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_idx * BATCH_HASHES : (batch_idx + 1) * BATCH_HASHES
            ]
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def is_similar(
        self, intersection: int | Column, union: int | Column
    ) -> bool | Column:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return intersection * denominator >= union * numerator

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _bands_needed(self, width: int) -> int:
        band_miss_prob = max(1 - self.threshold**width, 1e-12)
        return math.ceil(math.log(self.miss_probability / 2) / math.log(band_miss_prob))
