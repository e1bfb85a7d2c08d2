"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Each MinHash value of two texts
matches with probability equal to their Jaccard similarity. Values are compared in small batches, and
a pair is pruned once the posterior probability that it meets the threshold is negligible.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import xxhash

from landreel.functions.arrays import concat_ranges

SIGNATURE_DTYPE = np.dtype("<u2")
BANDS_PER_BATCH = 4
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio. The top bits form the hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts are linked if their sets of shingles (``shingle_words``
    consecutive words) have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace. A text shorter than one shingle, even an empty one,
    forms a single shingle. ``tolerance`` bounds the probability that a pair exactly at the threshold
    shares no band of ``band_values`` MinHash values, and is also the posterior cutoff for pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    band_values: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the tolerance in (0, 1)."
            )

    @cached_property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative probability within the tolerance."""
        band_miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.tolerance, band_miss_prob)) if band_miss_prob else 1
        )

    def words(self, text: str) -> list[str]:
        """Split a text into lowercase words, padding with empty strings up to the shingle length."""
        words = text.lower().split()
        return words + [""] * (self.shingle_words - len(words))

    def shingles(self, text: str) -> set[tuple[str, ...]]:
        """Return the distinct shingles in a text."""
        words = self.words(text)
        return set(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def signatures(self, texts: list[str]) -> list[bytes]:
        """Compute each text's MinHash signature, with 16 bits per value, in band order."""
        tokenized = list(map(self.words, texts))
        word_counts = np.array(list(map(len, tokenized)))
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                map(str.encode, chain.from_iterable(tokenized)),
            ),
            np.uint64,
        )
        shingle_counts = word_counts - self.shingle_words + 1
        shingle_starts = concat_ranges(
            word_counts.cumsum() - word_counts, shingle_counts
        )
        combined_hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.shingle_words):
            combined_hashes = (
                combined_hashes + word_hashes[shingle_starts + offset]
            ) * _HASH_MULTIPLIER

        # Multiplying by an odd number permutes the odd 32-bit integers.
        shingle_hashes = (combined_hashes >> 32).astype(np.uint32) | 1
        text_offsets = shingle_counts.cumsum() - shingle_counts
        multipliers = [
            xxhash.xxh32_intdigest(b"", seed) | 1
            for seed in range(self.bands * self.band_values)
        ]
        minhashes = np.stack(
            [
                np.minimum.reduceat(
                    shingle_hashes * np.uint32(multiplier), text_offsets
                )
                for multiplier in multipliers
            ],
            axis=1,
        )
        return [
            row.tobytes()
            for row in (minhashes * _HASH_MULTIPLIER >> 48).astype(SIGNATURE_DTYPE)
        ]

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum matches out of ``num_compared`` values for the posterior to reach the tolerance.

        Under a uniform prior, ``P(similarity >= t | m of n)`` is ``P(Binomial(n + 1, t) <= m)``.
        """
        if self.threshold == 1:
            return num_compared
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        pmf = (
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    @cached_property
    def _looks(self) -> list[tuple[int, int, int]]:
        """The (start band, end band, minimum cumulative matches) for each pruning round."""
        ends = [*range(BANDS_PER_BATCH, self.bands, BANDS_PER_BATCH), self.bands]
        return [
            (start, end, self.fewest_matches(end * self.band_values))
            for start, end in zip([0, *ends], ends)
        ]

    def prune(
        self,
        signatures: np.ndarray,
        band: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate row pairs that share a bucket in their ``band`` down to those worth verifying.

        A pair that also matches in an earlier band is handled by that band, so each pair is verified once.
        """
        match_counts = np.zeros(len(left_idx), np.int64)
        for start, end, min_matches in self._looks:
            values = signatures[:, start * self.band_values : end * self.band_values]
            band_matches = (
                (values[left_idx] == values[right_idx])
                .reshape(-1, end - start, self.band_values)
                .sum(axis=2)
            )
            match_counts += band_matches.sum(axis=1)
            matches_earlier_band = (band_matches == self.band_values) & (
                np.arange(start, end) < band[left_idx, None]
            )
            keep_mask = (match_counts >= min_matches) & ~matches_earlier_band.any(
                axis=1
            )
            left_idx = left_idx[keep_mask]
            right_idx = right_idx[keep_mask]
            match_counts = match_counts[keep_mask]
        return left_idx, right_idx
