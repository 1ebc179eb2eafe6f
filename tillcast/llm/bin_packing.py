"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a list of patterns, each with the number of bins that use
it. Output size and running time depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    lengths: tuple[int, ...]
    bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length: fix the dominant bins, then run best-fit decreasing on the rest."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    fixed_patterns, remaining = fix_dominant_bins(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining item counts.

    This is the reduction procedure of Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
    Problem" (1990). Removing items only removes alternatives, so a dominant pattern is reused until its items run out.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns = []
    for length in sorted(counts, reverse=True):
        while (
            remaining[length]
            and (dominant_items := _find_dominant_items(length, remaining, capacity))
            is not None
        ):
            pattern_counts = Counter((length, *dominant_items))
            num_bins = min(
                int(remaining[item]) // count for item, count in pattern_counts.items()
            )
            remaining[list(pattern_counts)] -= [
                num_bins * count for count in pattern_counts.values()
            ]
            fixed_patterns.append(BinPattern((length, *dominant_items), num_bins))
    return fixed_patterns, {
        length: int(remaining[length]) for length in counts if remaining[length]
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in, opening a new bin if there is none."""
    open_bins: list[tuple[int, BinPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(open_bins, (length,))
            free_space, (items, num_bins) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, BinPattern((), remaining))
            )
            # Adding an item only makes a bin fuller, so it remains the best fit until it runs out of space.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    BinPattern(items + (length,) * items_per_bin, bins_used),
                ),
            )
            if items and num_bins > bins_used:
                insort(open_bins, (free_space, BinPattern(items, num_bins - bins_used)))
            remaining -= bins_used * items_per_bin
    return [pattern for _, pattern in open_bins]


def _find_dominant_items(
    length: int, remaining: np.ndarray, capacity: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate all other ways to complete a bin holding ``length``, or None if none do."""
    free_space = capacity - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(remaining[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    max_items = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if max_items == 1 or largest == free_space:
        return (largest,)
    if max_items > 2:
        return None
    # Pair each candidate with the largest preceding candidate that fits in the same bin.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if largest >= (larger + smaller).max():
        return (largest,)
    if pair_indices[-1] >= 0 and smaller[-1] == smaller.max():
        return largest, int(smaller[-1])
    return None
