import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import read_sample_rows
from wakeledger.llm import neighbours
from wakeledger.llm.kmeans_tree import KMeansTree
from wakeledger.llm.neighbours import VectorIndex, nearest_neighbours
from wakeledger.llm.queries import nearest_embeddings
from wakeledger.llm.vector_blocks import build_block_subtrees, iter_probed_bins

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, points, query_ids, k=10):
    """Return recall@k, asserting that every result has the correct score and rank order."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        matches = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            distances[[row.vec_id for row in matches]]
        )
        assert matches == sorted(matches, key=lambda row: (row.score, row.vec_id))
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        hits += len({row.vec_id for row in matches} & set(true_neighbours[:k]))
    return hits / (k * len(query_ids))


def make_clustered_points(n_points):
    rng = np.random.default_rng(0)
    centres = 3 * rng.normal(size=(40, 12))
    return centres[rng.integers(0, 40, n_points)] + rng.normal(size=(n_points, 12))


def test_top_bins_contain_most_true_neighbours():
    points = make_clustered_points(4_000)
    tree = KMeansTree.fit(points, branching=8, leaf_size=20)
    leaves = tree.leaves_of(points)
    n_probes = tree.n_leaves // 10
    true_neighbours = (
        np.argsort(np.linalg.norm(points - query, axis=1))[:10] for query in points[:50]
    )
    hits = [
        np.isin(leaves[ids], tree.best_bins(query, n_probes))
        for ids, query in zip(true_neighbours, points)
    ]
    assert np.mean(hits) > 0.9
    assert sorted(tree.best_bins(points[0], 10**6)) == list(range(tree.n_leaves))


def test_recall_generalises_beyond_training_sample_and_trial_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 100)
    points = make_clustered_points(3_000)
    points[1::3] = points[1]
    embeddings_df = spark.createDataFrame(
        list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA
    )
    index = VectorIndex.build(embeddings_df, sample_rows=1_200, leaf_size=4)
    results = index.search(
        embeddings_df.filter("vec_id % 10 = 0"), trial_queries=60
    ).collect()
    assert index.rows.count() == 3_000
    assert compute_recall(results, points, range(0, 3_000, 10)) >= 0.9
    assert compute_recall(results, points, [10, 40]) == 1


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (2, [0.0, -1.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [(1, [1.0, 0.0]), (None, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0])]
    rows += [
        (7, [1.0, None]),
        (8, [1.0, np.nan]),
        (9, [-np.inf, 1.0]),
        (10, [1.0, 0.0, 0.0]),
    ]
    rows += [(11, [1.0, 0.0, 2.0]), (12, [1.0])]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS leaf"
    )
    results = sorted(nearest_neighbours(embeddings_df, embeddings_df).collect())
    assert {row.query_id for row in results} == {0, 1, 2, 3, 10, 11}
    assert results[:3] == [(0, 1, 1, 0), (0, 2, 2, 2**0.5), (0, 3, 3, 2**0.5)]
    assert results[-2:] == [(10, 1, 11, 2), (11, 1, 10, 2)]
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).collect() == []
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).collect() == []
    with pytest.raises(ValueError, match="one length"):
        VectorIndex.build(embeddings_df)


def test_leaf_centroids_equal_mean_of_assigned_points():
    points = np.random.default_rng(0).random((3_000, 8))
    tree = KMeansTree.fit(points, branching=8, leaf_size=600)
    leaves = tree.leaves_of(points)
    means = [points[leaves == leaf].mean(axis=0) for leaf in range(tree.n_leaves)]
    np.testing.assert_allclose(tree.centres[np.diff(tree.children) == 0], means)


def test_rows_scanned_per_query_stay_bounded_as_leaf_grows():
    def mean_rows_scanned(n_rows: int) -> float:
        points = make_clustered_points(n_rows)
        rows = pa.table(
            {"id": range(n_rows), "vector": list(points), "leaf": [0] * n_rows}
        )
        zeros = [[0]] * 100
        probes = pa.table(
            {"vector": list(points[:100]), "leaves": zeros, "turns": zeros}
        )
        probed_bins = iter_probed_bins(
            build_block_subtrees(rows, branching=16, leaf_size=48), probes, n_bins=8
        )
        return (
            sum(
                len(bin_rows) * len(bin_queries)
                for bin_rows, bin_queries in probed_bins
            )
            / 100
        )

    assert mean_rows_scanned(20_000) < 1.3 * mean_rows_scanned(2_000) < 1.3 * 8 * 48


def test_recall_on_sample_embeddings(spark, larger_folder):
    rows = sorted(
        read_sample_rows(larger_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    results = nearest_embeddings(spark, larger_folder).collect()
    assert compute_recall(results, points, range(0, len(points), 100)) >= 0.9
