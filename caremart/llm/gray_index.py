"""A Gray-order hierarchical index for Hamming-distance search over one task's fingerprints.

Adjacent fingerprints in Gray order share many bits, so they are merged pairwise into a binary tree
whose nodes store the common masked bit pattern. Higher nodes cover more fingerprints and fix fewer
bits. The distance between two nodes' patterns is a lower bound for their descendants, so a pair of
subtrees is pruned as soon as that distance exceeds the threshold (Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of node pairs expanded per batch, which bounds memory use during a search.
FRONTIER_PAIRS = 2**15


class Level(NamedTuple):
    """One tree level: each node's common-bit mask, bit pattern, and first and last group."""

    masks: np.ndarray
    patterns: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def parents(self) -> "Level":
        left = np.arange(0, len(self.masks), 2)
        right = np.minimum(left + 1, len(self.masks) - 1)
        masks = (
            self.masks[left]
            & self.masks[right]
            & ~(self.patterns[left] ^ self.patterns[right])
        )
        return Level(
            masks, self.patterns[left] & masks, self.first[left], self.last[right]
        )

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between fingerprints under `a` and `b`."""
        return np.bitwise_count(
            (self.patterns[a] ^ self.patterns[b]) & self.masks[a] & self.masks[b]
        )


class GrayIndex:
    """Indexes unsigned fingerprints that are sorted by ascending group, then by Gray rank."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self._size = len(fingerprints)
        self._levels = [
            Level(~np.zeros_like(fingerprints), fingerprints, groups, groups)
        ]
        while len(self._levels[-1].masks) > 1:
            self._levels.append(self._levels[-1].parents())

    def close_pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-group index pairs a < b with Hamming distance at most `max_bits`."""
        root = np.zeros(1, np.intp)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, a, b = stack.pop()
            if height == 0:
                yield a[a < b], b[a < b]
                continue
            level = self._levels[height - 1]
            a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
            b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
            is_valid = (a <= b) & (b < len(level.masks))
            a, b = a[is_valid], b[is_valid]
            is_candidate = (level.last[a] >= level.first[b]) & (
                level.differences(a, b) <= max_bits
            )
            a, b = a[is_candidate], b[is_candidate]
            for start in range(0, len(a), FRONTIER_PAIRS):
                batch = slice(start, start + FRONTIER_PAIRS)
                stack.append((height - 1, a[batch], b[batch]))

    def roots(self, max_bits: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component of close pairs."""
        roots = np.arange(self._size)
        for a, b in self.close_pairs(max_bits):
            while (unmerged := roots[a] != roots[b]).any():
                a, b = roots[a[unmerged]], roots[b[unmerged]]
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(roots, grandparents := roots[roots]):
                    roots = grandparents
        return roots
