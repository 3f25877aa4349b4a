"""Best-fit decreasing bin packing and a lower bound to check optimality, run within one task."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Ties keep input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            bin_id = num_bins
            free_size = capacity
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def compute_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins, given item ``counts`` for lengths 0 to capacity.

    A dual feasible function rescales lengths so that any items that fit in a bin still fit, which
    makes the rescaled total a valid bound too. This evaluates the rounding functions of Fekete and
    Schepers ("New classes of fast lower bounds for bin packing problems", 2001) at every threshold
    t, ignoring items shorter than t and counting a full bin for those that leave less than t free.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    rescalings = [lengths]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(lengths * (k + 1), capacity)
        rescalings.append(np.where(remainder == 0, lengths * k, quotient * capacity))
    large_item_counts = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    lower_bound = 0
    for scaled_lengths in rescalings:
        prefix_sums = np.cumsum(counts * scaled_lengths)
        medium_item_totals = (
            prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        )
        lower_bound = max(
            lower_bound,
            int(
                (
                    large_item_counts
                    - (-medium_item_totals // scaled_lengths[capacity])
                ).max()
            ),
        )
    return lower_bound
