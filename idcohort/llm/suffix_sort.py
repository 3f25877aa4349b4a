"""Merge sort of suffixes within a single task, using polynomial hashes for comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search on prefix hashes, and the
next byte determines their order, so comparisons take logarithmic time even for long matches. Each
step is vectorised across many small buckets of suffixes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from idcohort.llm.support.hashing import HASH_BASE, PrefixHashes

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Suffixes:
    """Suffixes in a shared byte buffer, defined by start offset and length."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def sort(
        self, bucket_bounds: np.ndarray, base: int = HASH_BASE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each bucket delimited by ``bucket_bounds``.

        Returns the sort order and the corresponding LCP array, with -1 for the first suffix of each
        bucket. Adjacent suffixes are verified byte by byte. If a hash collision caused an incorrect
        order, the sort is rerun with byte comparisons, so the result is always exact.
        """
        hashes = PrefixHashes(self.data, base)
        successor_indices = np.delete(np.arange(len(self.starts)), bucket_bounds[:-1])
        for compute_lcp in (lambda a, b: self._by_hashes(hashes, a, b), self._by_bytes):
            order = self._merge_sort(bucket_bounds, compute_lcp)
            first = order[successor_indices - 1]
            second = order[successor_indices]
            adjacent_lcp = self._by_bytes(first, second)
            if self._in_order(first, second, adjacent_lcp).all():
                break
        lcp = np.full(len(order), -1)
        lcp[successor_indices] = adjacent_lcp
        return order, lcp

    def _merge_sort(
        self, bucket_bounds: np.ndarray, compute_lcp: Comparator
    ) -> np.ndarray:
        """Merge runs bottom-up, inserting each right-run suffix into the left run by binary search."""
        order = np.arange(len(self.starts))
        bucket_sizes = np.diff(bucket_bounds)
        index_in_bucket = order - np.repeat(bucket_bounds[:-1], bucket_sizes)
        width = 1
        while width < bucket_sizes.max(initial=0):
            right = np.flatnonzero(index_in_bucket & width)
            left = right - index_in_bucket[right] % (2 * width)
            low, high = left.copy(), left + width
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                first = order[middle]
                second = order[right[active]]
                is_ordered = self._in_order(first, second, compute_lcp(first, second))
                low[active[is_ordered]], high[active[~is_ordered]] = (
                    middle[is_ordered] + 1,
                    middle[~is_ordered],
                )
            # Insertion points are monotonic unless hashes collide; the running maximum keeps the
            # order a valid permutation in that case.
            positions = np.maximum.accumulate(low) + (right - left - width)
            merged = np.full(len(order), -1)
            merged[positions] = order[right]
            merged[merged < 0] = np.delete(order, right)
            order, width = merged, 2 * width
        return order

    def _in_order(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        first_byte, second_byte = (
            self.data.take(self.starts[n] + lcp, mode="clip") for n in (first, second)
        )
        return (lcp == self.lengths[first]) | (
            (lcp < self.lengths[second]) & (first_byte < second_byte)
        )

    def _by_hashes(
        self, hashes: PrefixHashes, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        a, b = self.starts[first], self.starts[second]
        lcp = np.minimum(self.lengths[first], self.lengths[second])
        mismatched = np.flatnonzero(hashes.of(a, lcp) != hashes.of(b, lcp))
        a = a[mismatched]
        b = b[mismatched]
        limit = lcp[mismatched]
        match_length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(match_length + (1 << bit), limit)
            match_length = np.where(
                hashes.of(a, candidate) == hashes.of(b, candidate),
                candidate,
                match_length,
            )
        lcp[mismatched] = match_length
        return lcp

    def _by_bytes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        width = int(self.lengths.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        stop_mask = windows[self.starts[first]] != windows[self.starts[second]]
        stop_mask[
            np.arange(len(first)), np.minimum(self.lengths[first], self.lengths[second])
        ] = True
        return stop_mask.argmax(axis=1)
