"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Adjacent
leaves are stored together in task-sized blocks, and an oversized leaf is spread over several.
Within each block, subtrees are built from all rows (see ``vector_blocks``), so bins stay small
regardless of table size. A query is routed only to the blocks containing the leaves it probes, and
is compared only with their best bins.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wakeledger.llm.kmeans_tree import KMeansTree
from wakeledger.llm.tables import (
    column,
    limit_arrow_batch_size,
    integer_id,
    get_shuffle_partitions,
)
from wakeledger.llm.vector_blocks import (
    SEARCH_RESULT_SCHEMA,
    SUBTREE_SCHEMA,
    build_block_subtrees,
    to_matrix,
    bins_per_leaf,
    search_block,
)
from wakeledger.llm.words import lengths_to_offsets, to_list_array, ranges
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Approximate per-task limits: vector components in a block, and number of queries.
BLOCK_COMPONENTS = 1 << 22
QUERIES_PER_TASK = 8_192

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


class SearchBreadth(NamedTuple):
    """Number of leaves probed per query, and of bins probed in the first leaf (None for all)."""

    n_leaves: int
    n_bins: int | None


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = limit_arrow_batch_size(df).select(
        integer_id(id_col).alias("id"), column(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _distinct_dimensions(vectors: DataFrame) -> list[int]:
    return sorted(
        row[0] for row in vectors.select(F.size("vector")).distinct().collect()
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return top_k_per_group(vectors, ["id"], ["vector"], 1, "copy").drop("copy")


def _sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``n_rows``, prefiltered to keep the sort small."""
    sample_key = shiftrightunsigned(xxhash64("id", lit("sample")), 1) / 2.0**63
    return (
        df.filter(sample_key * df.count() <= 2 * n_rows)
        .orderBy(sample_key, "id")
        .limit(n_rows)
    )


def _route_queries(
    batches: Batches, tree: KMeansTree, blocks: np.ndarray, n_visits: int
) -> Batches:
    """Yield a row per query and probed block, with its ``leaves`` and probe ranks (``turns``)."""
    for batch in batches:
        batch_rows = max(
            1, BLOCK_COMPONENTS // (blocks[1].sum() * len(batch["vector"][0]))
        )
        for start in range(0, len(batch), batch_rows):
            queries = batch.slice(start, batch_rows)
            probes = np.array(
                [tree.best_bins(q, n_visits) for q in to_matrix(queries["vector"])]
            )
            first_block, n_blocks = blocks[:, np.sort(probes).ravel()]
            query_idx = np.repeat(np.arange(probes.size) // probes.shape[1], n_blocks)
            leaf = np.repeat(np.sort(probes), n_blocks)
            block = ranges(first_block, n_blocks)
            group_starts = np.flatnonzero(
                np.diff(query_idx, prepend=-1) | np.diff(block, prepend=-1)
            )
            leaf_rank = np.repeat(np.argsort(probes), n_blocks)
            offsets = np.append(group_starts, len(leaf))
            yield (
                queries.take(query_idx[group_starts])
                .append_column("block", pa.array(block[group_starts]))
                .append_column("leaves", to_list_array(leaf.astype(np.int32), offsets))
                .append_column(
                    "turns", to_list_array(leaf_rank.astype(np.int32), offsets)
                )
            )


def _block_layout(leaf_sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Return each leaf's first block and the number of blocks it spans."""
    first_block = lengths_to_offsets(leaf_sizes)[:-1] // block_rows
    return np.stack([first_block, np.maximum(leaf_sizes // block_rows, 1)])


def _tune_search_breadth(
    is_retrieved: Callable[[int], np.ndarray], query_idx: np.ndarray, recall: float
) -> int:
    """Grow the breadth in 10% steps until mean recall less two standard errors meets ``recall``."""
    breadth, n_true = 1, np.bincount(query_idx)
    while not (retrieved := is_retrieved(breadth)).all():
        recalls = np.bincount(query_idx, retrieved) / n_true
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
        breadth = math.ceil(1.1 * breadth)
    return breadth


@dataclass(frozen=True)
class VectorIndex:
    """A top-level k-means tree, plus a table of all rows and their subtrees in shared storage.

    Rows are excluded, as candidates and as queries, if their id is null or their vector is null,
    zero, or has a null or non-finite component. The rest must have integer ids and vectors of one
    dimension; ``nearest_neighbours`` supports mixed dimensions. Duplicate ids keep the
    lexicographically smallest vector. Extra columns are ignored. An empty index returns no results.
    """

    rows: DataFrame
    dimension: int
    tree: KMeansTree | None
    blocks: np.ndarray | None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_size: int = 48,
    ) -> "VectorIndex":
        """Index all valid rows, fitting the top-level tree on at most ``sample_rows`` of them."""
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        if not (dimensions := _distinct_dimensions(valid_vectors)):
            return cls(valid_vectors, 0, None, None)
        if len(dimensions) > 1:
            raise ValueError(
                f"an index takes vectors of one length, not of {dimensions}"
            )
        rows = _deduplicate_by_id(valid_vectors)
        sample = to_matrix(_sample_rows(rows, sample_rows).toArrow()["vector"])
        tree = KMeansTree.fit(sample, branching, leaf_size)

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(to_matrix(batch)))

        rows = materialize(
            rows.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector")), "filed"
        )
        leaf_sizes = np.zeros(tree.n_leaves, np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_task = math.ceil(leaf_sizes.sum() / (8 * n_cores))
        blocks = _block_layout(
            leaf_sizes, min(BLOCK_COMPONENTS // dimensions[0] + 1, rows_per_task)
        )

        first_block, n_blocks = (get(lit(values), "leaf") for values in blocks)
        rows = rows.withColumn("block", first_block + pmod(xxhash64("id"), n_blocks))
        indexed = rows.groupBy("block").applyInArrow(
            lambda block: build_block_subtrees(block, branching, leaf_size),
            f"{rows.schema.toDDL()}, {SUBTREE_SCHEMA}",
        )
        return cls(materialize(indexed, "index"), dimensions[0], tree, blocks)

    def _nearest(
        self, queries: DataFrame, k: int, breadth: SearchBreadth, exclude_self: bool
    ) -> DataFrame:
        """Search only the probed blocks, replicating each in proportion to its query count."""
        probes = queries.repartition(get_shuffle_partitions(queries), "id").mapInArrow(
            partial(
                _route_queries,
                tree=self.tree,
                blocks=self.blocks,
                n_visits=breadth.n_leaves,
            ),
            f"{queries.schema.toDDL()}, block bigint, leaves array<int>, turns array<int>",
        )
        probes = materialize(probes, "probes")
        n_groups = ceil(count("*") / QUERIES_PER_TASK).alias("n_groups")
        probed_blocks = materialize(probes.groupBy("block").agg(n_groups), "visited")
        sides = (self.rows, probes)
        rows, probes = (
            join_lookup(side, probed_blocks, ["block"], "inner") for side in sides
        )
        rows = rows.withColumn("group", expr("explode(sequence(0L, n_groups - 1))"))
        probes = probes.withColumn("group", pmod(xxhash64("id"), "n_groups"))
        candidates = (
            rows.drop("n_groups")
            .groupBy("block", "group")
            .cogroup(probes.drop("n_groups").groupBy("block", "group"))
            .applyInArrow(
                lambda block, block_queries: search_block(
                    block, block_queries, k, breadth.n_bins, exclude_self
                ),
                SEARCH_RESULT_SCHEMA,
            )
        )
        return top_k_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")

    def calibrate(
        self, query_sample: DataFrame, k: int, recall: float, exclude_self: bool
    ) -> SearchBreadth:
        """Tune the search breadth to reach ``recall`` on a small sample of ``id`` and ``vector``.

        Bin pruning may use half of the allowed recall loss, and leaf pruning the rest.
        """
        exact = self._nearest(
            query_sample, k, SearchBreadth(self.tree.n_leaves, None), exclude_self
        ).toArrow()
        query_ids, query_idx = np.unique(exact["query_id"], return_inverse=True)
        vectors = dict(query_sample.collect())
        leaf_rank = exact["leaf"].to_numpy().copy()
        for i, query_id in enumerate(query_ids):
            probe_order = self.tree.best_bins(
                np.array(vectors[query_id]), self.tree.n_leaves
            )
            leaf_rank[query_idx == i] = np.argsort(probe_order)[
                leaf_rank[query_idx == i]
            ]
        bin_rank = exact["bin_turn"].to_numpy()
        n_bins = _tune_search_breadth(
            lambda n: bin_rank < bins_per_leaf(n, leaf_rank),
            query_idx,
            (1 + recall) / 2,
        )
        n_leaves = _tune_search_breadth(
            lambda n: (leaf_rank < n) & (bin_rank < bins_per_leaf(n_bins, leaf_rank)),
            query_idx,
            recall,
        )
        # Bins are never empty, so k + 1 leaves, or k + 1 bins per leaf, yield enough candidates.
        min_bins = 1 if self.tree.n_leaves > k else (k + 1) * self.tree.n_leaves
        return SearchBreadth(max(n_leaves, k + 1), max(n_bins, min_bins))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_self: bool = True,
        trial_queries: int = 200,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours, or all if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``;
        ties go to the smaller id. ``exclude_self`` skips the row with the query's own id. Up to
        ``trial_queries`` are first searched exhaustively to calibrate the breadth for ``recall``.
        """
        if not 0 <= recall <= 1:
            raise ValueError("a recall lies from 0 to 1")
        if self.tree is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        valid_queries = materialize(
            _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col)),
            "queries",
        )
        if mismatched := set(_distinct_dimensions(valid_queries)) - {self.dimension}:
            raise ValueError(
                f"the index holds vectors of length {self.dimension}, not {mismatched}"
            )
        query_sample = materialize(_sample_rows(valid_queries, trial_queries), "trial")
        neighbours = self._nearest(
            valid_queries,
            k,
            self.calibrate(query_sample, k, recall, exclude_self),
            exclude_self,
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's nearest neighbours, using a separate ``VectorIndex`` per dimension."""
    candidates = _filter_valid_vectors(vectors, id_col, vector_col)
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col)),
        "queries",
    )
    results = [queries.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)]
    for dim in _distinct_dimensions(valid_queries):
        query_df, candidate_df = (
            df.filter(F.size("vector") == dim) for df in (valid_queries, candidates)
        )
        index = VectorIndex.build(candidate_df, "id", "vector")
        results.append(index.search(query_df, k, recall, "id", "vector"))
    return reduce(DataFrame.union, results)
