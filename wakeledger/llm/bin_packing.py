"""Bin packing on a size histogram, so the cost depends on bin capacity rather than corpus size.

``counts[size]`` is the number of items of that size, and the last index is the bin capacity. A plan
maps each pattern to the number of bins that use it. A pattern is a tuple of (size, count) pairs.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]


def _find_dominant_items(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return the items that some optimal packing puts with an item that leaves ``free_space``.

    Returns None if no set is proven dominant. A set dominates another if the other's items can be
    partitioned into subsets that each fit in the space of one of its own items (Martello and Toth,
    "Lower Bounds and Reduction Procedures for the Bin Packing Problem", 1990).
    """
    sizes = np.flatnonzero(counts[: free_space + 1])
    items = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if not len(items):
        return []
    largest, rest = int(items[-1]), items[:-1]
    if largest == free_space or not len(rest) or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At this point two more items can fit, but three cannot.
    n_compatible = np.searchsorted(rest, free_space - largest, "right")
    if n_compatible:
        larger = rest[n_compatible:]
        has_alternative = len(larger) > 1 and larger[:2].sum() <= free_space
        return None if has_alternative else [largest, int(rest[n_compatible - 1])]
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    return (
        [largest]
        if (items + items[pair_indices])[pair_indices >= 0].max() <= largest
        else None
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[Counter[Pattern], np.ndarray]:
    """Fix bins of up to three items that preserve optimality. Return them and the remaining counts.

    A dominant set stays dominant when items are removed, so all its copies are fixed at once.
    Fixing some bins can make others provably dominant, so passes repeat until no new bin is fixed.
    """
    remaining = counts.copy()
    fixed = Counter()
    capacity = len(counts) - 1
    n_fixed = None
    while n_fixed != fixed.total():
        n_fixed = fixed.total()
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size]:
                remaining[size] -= 1
                dominant_items = _find_dominant_items(remaining, capacity - size)
                remaining[size] += 1
                if dominant_items is None:
                    break
                pattern = tuple(
                    sorted(Counter([size, *dominant_items]).items(), reverse=True)
                )
                n_bins = min(
                    int(remaining[item_size]) // per_bin
                    for item_size, per_bin in pattern
                )
                fixed[pattern] += n_bins
                for item_size, per_bin in pattern:
                    remaining[item_size] -= n_bins * per_bin
    return fixed, remaining


def best_fit_decreasing(counts: np.ndarray) -> Counter[Pattern]:
    """Put each item, largest first, in the fullest bin it fits, filling identical bins in bulk."""
    capacity = len(counts) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), int(counts.sum()))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        n_items = int(counts[size])
        while n_items:
            free_space, pattern, n_bins = bins.pop(bisect_left(bins, (size,)))
            per_bin = min(free_space // size, n_items)
            n_filled = min(n_bins, n_items // per_bin)
            insort(
                bins,
                (free_space - per_bin * size, (*pattern, (size, per_bin)), n_filled),
            )
            if n_filled < n_bins:
                insort(bins, (free_space, pattern, n_bins - n_filled))
            n_items -= n_filled * per_bin
    plan = Counter()
    for _, pattern, n_bins in bins:
        plan[pattern] += n_bins if pattern else 0
    return +plan


def plan_bins(counts: np.ndarray) -> Counter[Pattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)
