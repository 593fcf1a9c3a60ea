"""In-memory bin packing for a bounded set of lengths: best-fit decreasing and a lower bound on the bin count."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

MAX_STAIRCASE_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits.

    Ties are broken by lowest index.
    """
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_index
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count given by a family of dual feasible functions.

    A dual feasible function rescales lengths so that any items that fit in one bin still do, which makes
    the rescaled total a lower bound. The functions are from Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems" (2001): the identity and the staircase functions, each combined with
    every threshold. Items shorter than the threshold are discarded, and items that leave less free space
    than the threshold count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, max(1, capacity // 2) + 1)
    n_full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(rescaled: np.ndarray) -> int:
        prefix_sums = np.cumsum(rescaled * counts)
        range_sums = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        return int((n_full_bins - (-range_sums // rescaled[capacity])).max())

    def apply_staircase(n_steps: int) -> np.ndarray:
        step, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        return np.where(remainder == 0, sizes * n_steps, step * capacity)

    return max(
        compute_bound(sizes),
        *(compute_bound(apply_staircase(n)) for n in range(1, MAX_STAIRCASE_STEPS + 1)),
    )


def compute_bin_offsets(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items packed contiguously in input order."""
    order = np.argsort(bins, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    return offsets
