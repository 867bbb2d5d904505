"""Bin packing within a single task, and a lower bound on the number of bins required."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_STEPS = range(1, 13)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items are assigned, largest first, to the fullest bin they fit in."""
    bin_ids = np.zeros(len(sizes), np.int64)
    open_bins, bin_count = [], 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, bin_count)
        )
        bin_ids[item], bin_count = bin_id, max(bin_count, bin_id + 1)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the best lower bound on the bin count from the dual feasible functions of Fekete and Schepers (2001).

    A dual feasible function transforms sizes so that items that fit in a bin still fit. The sum of the transformed
    sizes, measured in bins, is therefore a lower bound. Each function tried here drops items below a cutoff, counts
    a full bin for items that leave less free space than the cutoff, and keeps or rounds the remaining sizes.
    """
    size = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    full_bins = len(sizes) - np.cumsum(counts)[capacity - cutoffs]

    def compute_bound(transformed_sizes: np.ndarray) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * transformed_sizes)])
        range_sums = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        return int((full_bins - (-range_sums // transformed_sizes[capacity])).max())

    rounded_sizes = (
        np.where(
            size * (steps + 1) % capacity == 0,
            size * steps,
            size * (steps + 1) // capacity * capacity,
        )
        for steps in _ROUNDING_STEPS
    )
    return max(compute_bound(size), *map(compute_bound, rounded_sizes))
