"""Per-task operations on one region of a metric-space join: pivot partitioning and the local join.

The Jaccard distance, one minus the similarity, obeys the triangle inequality. A set's *home* cell
is that of its nearest pivot. Two sets within ``radius`` of each other may have different home
cells, but then each is at most twice the radius farther from the other's pivot than from its own.
Each set is therefore *replicated* to the earlier cells within that bound, so no link is lost.

A pair may appear in several regions but is counted in only one. Copies carry exclusion *marks*: a
pair that shares a mark, such as two replicas, is skipped because another region handles it.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeledger.llm.words import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    ranges,
)

N_PIVOTS = 16

# A split must reduce pairwise comparisons to at most this fraction.
MAX_SPLIT_COST_RATIO = 0.75

_MAX_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


class SharedElementSets:
    """Integer sets, storing only the elements that occur in at least two of them."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        codes = sets.flatten().dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        is_shared = counts[codes] > 1
        self._codes = codes[is_shared]
        self._n_codes = len(counts)
        self._bounds = lengths_to_offsets(is_shared)[lengths_to_offsets(self.sizes)]

    def _entries(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._bounds[indices + 1] - self._bounds[indices]
        return (
            parent_indices(lengths),
            self._codes[ranges(self._bounds[indices], lengths)],
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for every pair of left and right sets."""
        sides = [self._entries(left), self._entries(right)]
        in_right = np.zeros(self._n_codes, bool)
        in_right[sides[1][1]] = True
        columns = np.where(in_right, np.cumsum(in_right) - 1, -1)
        n_columns = int(in_right.sum())
        chunk_width = max(
            1, min(n_columns, _MAX_MATRIX_CELLS // (len(left) + len(right)))
        )

        def build_incidence(side: int, n_rows: int, start: int) -> np.ndarray:
            row = sides[side][0]
            column = columns[sides[side][1]] - start
            in_chunk = (column >= 0) & (column < chunk_width)
            matrix = np.zeros((n_rows, chunk_width), np.float32)
            matrix[row[in_chunk], column[in_chunk]] = 1
            return matrix

        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, chunk_width):
            product = (
                build_incidence(0, len(left), start)
                @ build_incidence(1, len(right), start).T
            )
            intersection += product.astype(np.int64)
        intersection = np.where(left[:, None] == right, self.sizes[right], intersection)
        return intersection, self.sizes[left, None] + self.sizes[right] - intersection

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection, union = self.compare(left, right)
        return 1 - intersection / union


class RegionSplit(NamedTuple):
    """Each member's ``home`` cell, cell membership (``belongs``) and in-radius pivots (``near``)."""

    home: np.ndarray
    belongs: np.ndarray
    near: np.ndarray


def voronoi(
    sets: SharedElementSets, members: np.ndarray, pivots: np.ndarray, radius: Fraction
) -> RegionSplit:
    """Assign members to Voronoi cells and test exactly which are within ``radius`` of each pivot.

    Pivots too close to an earlier pivot to separate anything get no cell. Unrelated texts are
    equidistant from all pivots and would be replicated everywhere, so a final outlier cell takes
    those more than 0.5 from every pivot. Its boundary is a fixed distance and needs half the window.
    """
    intersection, union = sets.compare(np.append(members, pivots), pivots)
    near = ((union - intersection) * radius.denominator <= union * radius.numerator)[
        : len(members)
    ]
    distances, pivot_distances = np.split(1 - intersection / union, [len(members)])
    margin = float(radius) + _ROUNDING_TOLERANCE
    is_separated = ~np.tril(pivot_distances <= 2 * margin, -1).any(axis=1)
    distances = np.column_stack(
        [distances[:, is_separated], np.full(len(members), 0.5)]
    )
    home = distances.argmin(axis=1)
    cell_ids = np.arange(distances.shape[1])
    window = distances.min(axis=1) + np.where(home == cell_ids[-1], margin, 2 * margin)
    return RegionSplit(
        home, (distances <= window[:, None]) & (cell_ids <= home[:, None]), near
    )


def assign_cells(members: pa.Table, pivots: pa.Table, radius: Fraction) -> pa.Table:
    """Add the ``home`` cell and all assigned ``cells`` to a chunk of a large region's members.

    ``off_centre`` is a member's distance, rounded up, from the set of elements found in a majority
    of pivots. In a cluster of near-duplicates, that set represents the original.
    """
    pivot_sets = pivots.sort_by("draw")["elements"].combine_chunks()
    values, counts = np.unique(pivot_sets.flatten(), return_counts=True)
    centre = pa.array([values[2 * counts > len(pivot_sets)]], pivot_sets.type)
    sets = SharedElementSets(
        pa.concat_arrays(
            [*members["elements"].cast(pivot_sets.type).chunks, pivot_sets, centre]
        )
    )
    member_idx, pivot_idx, centre_idx = np.split(
        np.arange(len(sets.sizes)), [len(members), -1]
    )

    home, belongs, _ = voronoi(sets, member_idx, pivot_idx, radius)
    return (
        members.drop_columns("part")
        .append_column("home", pa.array(home))
        .append_column(
            "cells",
            to_list_array(
                np.nonzero(belongs)[1], lengths_to_offsets(belongs.sum(axis=1))
            ),
        )
        .append_column(
            "off_centre",
            pa.array(
                sets.distances(member_idx, centre_idx)[:, 0] + _ROUNDING_TOLERANCE
            ),
        )
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        previous = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        labels = labels[labels]
    return labels


def join_region(region: pa.Table, radius: Fraction) -> pa.Table:
    """Self-join a region by recursive pivot partitioning.

    A pivot's distances determine all its links, so it is removed and the remaining members continue
    in their Voronoi cells. If the cells overlap too much for a split to be worthwhile, the members
    stay together and more pivots are sampled. Sets are only ever compared against pivots.

    Individual pairs are not emitted. Each linked ``node`` is returned once, with the total weight
    of its neighbours in this region and an ``other`` node representing its local component.
    """
    sets, marks = (
        SharedElementSets(region[name].combine_chunks())
        for name in ("elements", "marks")
    )
    all_indices = np.arange(len(region))
    adjacency = np.zeros((len(region), len(region)), bool)
    pending = [(all_indices, 0)]
    rng = np.random.default_rng(0)
    while pending:
        members, n_failed_pivots = pending.pop()
        if len(members) < 2:
            continue
        members = rng.permutation(members)
        n_pivots = 4 * n_failed_pivots or min(math.isqrt(len(members)), N_PIVOTS)
        pivots, remaining = np.split(members, [n_pivots])
        split = voronoi(sets, members, pivots, radius)
        adjacency[np.ix_(members, pivots)] = split.near
        cell_masks = split.belongs[n_pivots:].T
        if (cell_masks.sum(axis=1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
            remaining
        ) ** 2:
            pending += [(remaining[mask], 0) for mask in cell_masks]
        else:
            pending.append((remaining, n_pivots))

    adjacency |= adjacency.T
    adjacency &= marks.compare(all_indices, all_indices)[0] == 0
    np.fill_diagonal(adjacency, False)
    nodes = region["node"].to_numpy()
    n_links = adjacency @ region["weight"].to_numpy()
    result = {
        "node": nodes,
        "other": nodes[_label_components(adjacency)],
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)
