"""Best-fit decreasing bin packing within a partition, with a lower bound for evaluating the result."""

from bisect import bisect_left, insort

import numpy as np

_STAIRCASES = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin with enough space, and return each item's bin and offset."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space, bin_id = capacity, n_bins
            n_bins += 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the given lengths.

    A function is dual feasible if lengths that fit into a bin still fit after it is applied, so the
    total mapped volume gives a lower bound on the bin count. This evaluates the identity and the
    staircase functions of Fekete and Schepers (2001). Each is composed with a rounding step, for every
    threshold, that drops items below the threshold and assigns a full bin to items that leave less
    free space than the threshold.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    steps = np.arange(1, _STAIRCASES + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    # Each function is scaled to integers; its value for a full bin is the scale factor.
    mapped_sizes = np.vstack(
        [sizes, np.where(remainder == 0, sizes * steps, quotient * capacity)]
    )
    mapped_capacity = mapped_sizes[:, -1:]

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cumulative_volume = np.cumsum(mapped_sizes * counts, axis=1)
    medium_volume = (
        cumulative_volume[:, capacity - thresholds]
        - cumulative_volume[:, thresholds - 1]
    )
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    return int(
        (n_large + (medium_volume + mapped_capacity - 1) // mapped_capacity).max()
    )
