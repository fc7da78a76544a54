"""Best-fit decreasing bin packing for one bounded partition, with a lower bound for measuring packing quality."""

from collections import defaultdict

import numpy as np

_STAIRCASE_STEPS = range(1, 9)
_MAX_THRESHOLDS = 256


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, longest first, into the fullest bin that fits. Return each item's zero-based bin and offset in it."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items (Fekete and Schepers, 2001).

    A dual feasible function transforms lengths so that any set of items that fits in a bin still fits, so the
    transformed total also gives a lower bound. Two families are composed here. The first drops items below a
    threshold and rounds items above ``capacity - threshold`` up to a full bin. The second rounds down to multiples
    of 1 / (k + 1) of a bin and counts each step as 1 / k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.unique(
        np.linspace(0, capacity // 2, _MAX_THRESHOLDS).astype(np.int64)
    )
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    cumulative_counts = np.append(0, np.cumsum(counts))

    def compute_bound(weights: np.ndarray, bin_weight: int) -> int:
        cumulative_weights = np.append(0, np.cumsum(weights * counts))
        shared_bins = -(
            (cumulative_weights[medium_start] - cumulative_weights[large_start])
            // bin_weight
        )
        return int(np.max(shared_bins + len(lengths) - cumulative_counts[large_start]))

    def staircase_weights(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(staircase_weights(k), k * capacity) for k in _STAIRCASE_STEPS),
    )
