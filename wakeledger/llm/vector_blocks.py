"""Per-block tasks for the vector index: building subtrees and nearest-neighbour search.

A leaf with many rows in the block gets a *subtree* fitted on all of those rows. The leaves of the
subtree are called *bins*. The subtree is stored on one of the leaf's rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wakeledger.llm.kmeans_tree import KMeansTree, squared_distances
from wakeledger.llm.words import ranges

SUBTREE_SCHEMA = "bin int, centres array<double>, children array<int>"
SEARCH_RESULT_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, leaf int, bin_turn int"
)

_MAX_MATRIX_CELLS = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], group_starts[1:])))


def build_block_subtrees(block: pa.Table, branching: int, leaf_size: int) -> pa.Table:
    """Fit a subtree for each leaf with over ``2 * leaf_size`` rows and add each row's ``bin``."""
    block = block.sort_by("id")
    points = to_matrix(block["vector"])
    bins = np.zeros(len(block), np.int32)
    centres = [None] * len(block)
    children = [None] * len(block)
    for leaf_rows in _group_by_key(
        block["leaf"].to_numpy(), np.arange(len(block))
    ).values():
        if len(leaf_rows) > 2 * leaf_size:
            subtree = KMeansTree.fit(points[leaf_rows], branching, leaf_size)
            bins[leaf_rows] = subtree.leaves_of(points[leaf_rows])
            centres[leaf_rows[0]], children[leaf_rows[0]] = (
                subtree.centres.ravel(),
                subtree.children,
            )
    return (
        block.append_column("bin", pa.array(bins))
        .append_column("centres", pa.array(centres, pa.list_(pa.float64())))
        .append_column("children", pa.array(children, pa.list_(pa.int32())))
    )


def _load_subtrees(block: pa.Table) -> dict[int, KMeansTree]:
    stored = block.filter(block["children"].is_valid())
    return {
        leaf.as_py(): KMeansTree(
            centres.values.to_numpy().reshape(len(children) - 1, -1),
            children.values.to_numpy(),
        )
        for leaf, centres, children in zip(
            stored["leaf"], stored["centres"], stored["children"]
        )
    }


def bins_per_leaf(n_bins: int, leaf_rank: np.ndarray) -> np.ndarray:
    """Return the number of bins to probe per leaf: ``ceil(n_bins / (leaf_rank + 1))``."""
    return -(-n_bins // (leaf_rank + 1))


def iter_probed_bins(
    block: pa.Table, probes: pa.Table, n_bins: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and query indices of each probed bin.

    A leaf is yielded as a single group if it has no subtree or ``n_bins`` is None.
    """
    subtrees = _load_subtrees(block)
    bins = block["bin"].to_numpy()
    query_vectors = to_matrix(probes["vector"])
    leaves, rank_lists = (probes[name].combine_chunks() for name in ("leaves", "turns"))
    query_idx = leaves.value_parent_indices().to_numpy()
    ranks = rank_lists.flatten().to_numpy()
    probes_by_leaf = _group_by_key(leaves.flatten().to_numpy(), np.arange(len(ranks)))
    rows_by_leaf = _group_by_key(block["leaf"].to_numpy(), np.arange(len(block)))
    for leaf in rows_by_leaf.keys() & probes_by_leaf.keys():
        leaf_rows = rows_by_leaf[leaf]
        leaf_queries = query_idx[probes_by_leaf[leaf]]
        subtree = subtrees.get(leaf)
        if subtree is None or n_bins is None:
            yield leaf_rows, leaf_queries
            continue
        probed_bins = list(
            map(
                subtree.best_bins,
                query_vectors[leaf_queries],
                bins_per_leaf(n_bins, ranks[probes_by_leaf[leaf]]),
            )
        )
        queries_by_bin = _group_by_key(
            np.concatenate(probed_bins),
            np.repeat(leaf_queries, list(map(len, probed_bins))),
        )
        rows_by_bin = _group_by_key(bins[leaf_rows], leaf_rows)
        yield from (
            (rows_by_bin[bin_id], queries_by_bin[bin_id])
            for bin_id in queries_by_bin.keys() & rows_by_bin.keys()
        )


def _top_k(
    query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((row_idx, scores, query_idx))
    top = order[ranges(0, np.bincount(query_idx)) < k]
    return [query_idx[top], row_idx[top], scores[top]]


def _select_candidate_pairs(
    query_vectors: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that could be in each query's top ``k``, allowing for rounding error."""
    distances = squared_distances(query_vectors, points)
    kth = min(k, len(points)) - 1
    tolerance = 1e-12 * ((query_vectors**2).sum(axis=1) + (points**2).sum(axis=1).max())
    return np.nonzero(
        ~(distances > (np.partition(distances, kth)[:, kth] + tolerance)[:, None])
    )


def _bin_probe_ranks(
    block: pa.Table, probes: pa.Table, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each row's bin in the query's probe order for that leaf."""
    ranks = np.zeros(len(row_idx), np.int32)
    leaves = block["leaf"].to_numpy()
    bins = block["bin"].to_numpy()
    for leaf, subtree in _load_subtrees(block).items():
        leaf_pairs = np.flatnonzero(leaves[row_idx] == leaf)
        for query, query_pairs in _group_by_key(
            query_idx[leaf_pairs], leaf_pairs
        ).items():
            order = subtree.best_bins(
                probes["vector"][query].values.to_numpy(), subtree.n_leaves
            )
            ranks[query_pairs] = np.argsort(order)[bins[row_idx[query_pairs]]]
    return ranks


def search_block(
    block: pa.Table, probes: pa.Table, k: int, n_bins: int | None, exclude_self: bool
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the bins it probes in one block.

    If ``n_bins`` is None, all bins are probed and ``bin_turn`` holds each result's bin probe rank.
    """
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    query_ids = probes["id"].to_numpy()
    results = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
    n_buffered = 0
    if len(block) and len(probes):
        points = to_matrix(block["vector"])
        query_vectors = to_matrix(probes["vector"])
        for bin_rows, bin_queries in iter_probed_bins(block, probes, n_bins):
            batch_size = max(1, _MAX_MATRIX_CELLS // points[bin_rows].size)
            for batch in np.split(
                bin_queries, range(batch_size, len(bin_queries), batch_size)
            ):
                left, right = _select_candidate_pairs(
                    query_vectors[batch], points[bin_rows], k + exclude_self
                )
                query_idx, row_idx = batch[left], bin_rows[right]
                if exclude_self:
                    not_self = query_ids[query_idx] != ids[row_idx]
                    query_idx = query_idx[not_self]
                    row_idx = row_idx[not_self]
                scores = np.sqrt(
                    ((query_vectors[query_idx] - points[row_idx]) ** 2).sum(axis=1)
                )
                results.append(_top_k(query_idx, row_idx, scores, k))
                if (n_buffered := n_buffered + len(results[-1][0])) > _MAX_MATRIX_CELLS:
                    results = [_top_k(*map(np.concatenate, zip(*results)), k)]
                    n_buffered = 0
    query_idx, row_idx, scores = _top_k(*map(np.concatenate, zip(*results)), k)
    ranks = (
        pa.nulls(len(row_idx), pa.int32())
        if n_bins
        else _bin_probe_ranks(block, probes, query_idx, row_idx)
    )
    columns = [
        query_ids[query_idx],
        ids[row_idx],
        scores,
        block["leaf"].take(row_idx),
        ranks,
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "leaf", "bin_turn"])
