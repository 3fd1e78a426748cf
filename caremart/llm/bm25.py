"""A BM25 inverted index that uses block-max WAND to find all entries reaching a score threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011. Weights
are normalized per entry, so a score is the fraction of an entry's BM25 weight matched by the
query, and the same threshold works for both short and long entries.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from caremart.llm.words import group_starts

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32

# Allows for floating-point error: upper bounds and scores sum the same weights in different orders.
_SCORE_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide statistics for an index that holds only a subset of the entries.

    `holders` is the document frequency of each indexed term, in ascending term order.
    """

    entries: int
    total_length: int
    holders: np.ndarray


class Bm25Index:
    """An inverted index built from one (term hash, entry id) pair per term occurrence."""

    def __init__(
        self,
        term_hashes: np.ndarray,
        entry_ids: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
        part_of: CollectionStats | None = None,
    ):
        self._terms, term_ids = np.unique(term_hashes, return_inverse=True)
        lengths = np.bincount(entry_ids, minlength=1)
        postings, term_freqs = np.unique(
            term_ids * len(lengths) + entry_ids, return_counts=True
        )
        term_ids, self._entries = np.divmod(postings, len(lengths))
        doc_freqs = np.bincount(term_ids)
        stats = part_of or CollectionStats(
            np.count_nonzero(lengths), len(term_hashes), doc_freqs
        )
        idf = np.log1p((stats.entries - stats.holders + 0.5) / (stats.holders + 0.5))
        relative_length = (
            lengths[self._entries] * stats.entries / max(1, stats.total_length)
        )
        length_norm = K1 * (1 - B + B * relative_length)
        weights = idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        self._list_bounds = np.concatenate(([0], np.cumsum(doc_freqs)))
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_bounds[:-1])
        block_starts = np.flatnonzero(
            (np.arange(len(postings)) - self._list_bounds[term_ids]) % block_size == 0
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_lasts = np.maximum.reduceat(self._entries, block_starts)
        self._list_blocks = np.searchsorted(block_starts, self._list_bounds)

        # Most query terms are not indexed; a hash-prefix table rejects them in a single lookup.
        self._shift = 64 - (32 * len(self._terms) + 1).bit_length()
        self._maybe_known = np.zeros(2 ** (64 - self._shift), bool)
        self._maybe_known[self._terms >> self._shift] = True

    def known(self, term_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are present in the index."""
        positions = np.flatnonzero(
            self._maybe_known.take((term_hashes >> self._shift).view(np.int64))
        )
        term_ids = np.searchsorted(self._terms, term_hashes[positions]).clip(
            max=len(self._terms) - 1
        )
        found = self._terms[term_ids] == term_hashes[positions]
        return positions[found], term_ids[found]

    def search_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Search a batch of (query id, term id) pairs, yielding (query id, entry id, score).

        WAND's initial check, whether a query has any pivot, is vectorized across all queries.
        """
        vocab_size = max(1, len(self._terms))
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * vocab_size + term_ids), vocab_size
        )
        offsets = np.append(group_starts(query_ids), len(query_ids))
        upper_bounds = np.add.reduceat(self._list_maxima[term_ids], offsets[:-1])
        for group in np.flatnonzero(upper_bounds >= threshold - _SCORE_TOLERANCE):
            start, end = offsets[group : group + 2]
            for entry_id, score in self.search(term_ids[start:end].tolist(), threshold):
                yield int(query_ids[start]), entry_id, score

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each (entry id, score) reaching a positive threshold. Term ids must be distinct."""
        entry_ids = self._entries.data
        weights = self._weights.data
        list_offsets = self._list_bounds.data
        block_last_ids = self._block_lasts.data
        block_maxima = self._block_maxima.data
        block_offsets = self._list_blocks.data
        threshold -= _SCORE_TOLERANCE
        cursors = sorted(
            (entry_ids[list_offsets[term]], list_offsets[term], term)
            for term in term_ids
        )
        while (pivot := self._pivot(cursors, threshold)) is not None:
            split = bisect_left(cursors, (pivot + 1,))
            active_cursors, cursors = cursors[:split], cursors[split:]
            # The blocks that could contain the pivot bound all scores until the first of them ends.
            upper_bound = 0.0
            target = cursors[0][0] if cursors else float("inf")
            for _, _, term in active_cursors:
                block = bisect_left(
                    block_last_ids, pivot, block_offsets[term], block_offsets[term + 1]
                )
                if block < block_offsets[term + 1]:
                    upper_bound = upper_bound + block_maxima[block]
                    target = min(target, block_last_ids[block] + 1)
            if upper_bound >= threshold and active_cursors[0][0] < pivot:
                target = pivot
            elif upper_bound >= threshold:
                target = pivot + 1
                if (
                    score := sum(weights[pos] for _, pos, _ in active_cursors)
                ) >= threshold:
                    yield pivot, score
            for _, pos, term in active_cursors:
                pos = bisect_left(entry_ids, target, pos, list_offsets[term + 1])
                if pos < list_offsets[term + 1]:
                    cursors.append((entry_ids[pos], pos, term))
            cursors.sort()

    def _pivot(
        self, cursors: list[tuple[int, int, int]], threshold: float
    ) -> int | None:
        """Return the first entry whose cumulative score upper bound reaches the threshold."""
        upper_bound = 0.0
        list_maxima = self._list_maxima.data
        for entry_id, _, term in cursors:
            if (upper_bound := upper_bound + list_maxima[term]) >= threshold:
                return entry_id
        return None
