"""Bottom-k sketches of word shingles: the k smallest values of a single hash function. See Broder (1997).

The k smallest values across two sketches form the sketch of the sets' union, and thus a uniform sample of it.
The fraction of that sample present in both sketches estimates the sets' Jaccard similarity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: two texts match if the Jaccard similarity of their shingles is at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    ``miss_chance`` is the sketch's false negative rate exactly at the threshold; the rate drops sharply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 2e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )
        if self.least_shared < 1:
            raise ValueError(
                "The sketch is too small for this similarity and chance of a miss."
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of union sketch values that matching texts share, except with probability ``miss_chance``."""
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k)
        )
        return sum(probability <= self.miss_chance for probability in cdf)

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def sizes_fit(self, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        """Check whether sets of these sizes can reach the similarity threshold."""
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def matrix(self, values: np.ndarray, set_sizes: Sequence[int]) -> np.ndarray:
        """Unpack the concatenated sketches in ``values`` into a matrix with one row per set, padded with infinity."""
        sketches = np.full((len(set_sizes), self.sketch_size), np.inf, np.float32)
        sketches[np.arange(self.sketch_size) < np.asarray(set_sizes)[:, None]] = values
        return sketches

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of two sketch matrices, returning 0 where it is too low to match."""
        values = np.sort(np.concatenate([left, right], axis=1), axis=1)
        is_new = values[:, 1:] != values[:, :-1]
        is_sampled = (
            np.cumsum(is_new, axis=1, dtype=np.int16) < self.sketch_size
        ) & np.isfinite(values[:, 1:])
        n_shared = np.count_nonzero(is_sampled & ~is_new, axis=1)
        sample_size = np.count_nonzero(is_sampled, axis=1) + 1 - n_shared
        is_candidate = (n_shared >= self.least_shared) | (
            100 * n_shared >= self.percent * sample_size
        )
        return np.where(is_candidate, n_shared / sample_size, 0)


def sorted_hashes(shingles: set[bytes]) -> np.ndarray:
    """Return the 63-bit shingle hashes in ascending order. A sketch is a prefix of this array."""
    hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
    return np.sort((hashes >> np.uint64(1)).view(np.int64))
