import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from wakeledger.llm import metric_join, regions
from wakeledger.llm.components import find_component_roots
from wakeledger.llm.jaccard import drop_near_duplicates, find_duplicate_clusters
from wakeledger.llm.metric_join import join_regions
from wakeledger.llm.queries import similar_documents
from wakeledger.llm.regions import SharedElementSets, voronoi


def make_shingles(text, n_words):
    words = tokenize_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_components(sets, threshold):
    """Return each set's size, the smallest index in its connected component, and its degree."""
    adjacency = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    roots = list(range(len(sets)))
    while roots != (
        next_roots := [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        roots = next_roots
    return [
        (len(elements), root, len(neighbours))
        for elements, root, neighbours in zip(sets, roots, adjacency)
    ]


def make_chained_sets():
    """Build chains of overlapping sets so that similar pairs span every region boundary."""
    offsets = np.random.default_rng(0).integers(1, 9, (4, 90)).cumsum(axis=1)
    return [
        list(range(start, start + 60))
        for n, chain in enumerate(offsets)
        for start in chain + 10_000 * n
    ]


def test_windows_colocate_each_similar_pair_exactly_once():
    sets = SharedElementSets(pa.array(make_chained_sets()))
    radius = Fraction(1, 5)
    indices = np.arange(len(sets.sizes))
    primary_region, membership, _ = voronoi(sets, indices, indices[:120:5], radius)
    assert 1 < membership.sum(axis=1).mean() < 2 and membership.shape[1] > 5
    for left, right in zip(*np.nonzero(sets.distances(indices, indices) <= 0.2)):
        pair_regions = {primary_region[left], primary_region[right]}
        assert (
            sum(
                membership[left, region] and membership[right, region]
                for region in pair_regions
            )
            == 1
        )


@pytest.mark.parametrize("capacity", [10_000_000, 60_000])
def test_region_join_is_exact_within_and_across_tasks(spark, capacity):
    sets = make_chained_sets()
    members_df = spark.createDataFrame(
        [(0, node, 1, [], elements) for node, elements in enumerate(sets)],
        "region bigint, node bigint, weight bigint, marks array<bigint>, elements array<bigint>",
    )
    links_df = join_regions(members_df, Fraction(1, 5), capacity)
    roots = dict(find_component_roots(links_df).collect())
    link_counts = dict(links_df.groupBy("node").sum("n_links").collect())
    assert [
        (60, roots.get(node, node), link_counts.get(node, 0))
        for node in range(len(sets))
    ] == (brute_force_components([set(elements) for elements in sets], Fraction(4, 5)))


@pytest.mark.parametrize(
    ("n_words", "threshold", "capacity"), [(4, 0.85, 1_000_000), (5, 0.8, 40_000)]
)
def test_clusters_match_brute_force(spark, n_words, threshold, capacity):
    """The smaller capacity forces the dense near-duplicate cluster to split into a core and tiles."""
    texts = [
        apply_random_edits(generate_text(0, 150), seed, seed % 4, vocabulary=2)
        for seed in range(160)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, seed % 25)}"
        for seed in range(10, 70)
    ]
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(100, 130)]
    texts += [generate_text(seed, 80) for seed in range(200, 220)]
    texts += ["Short text", "short\nTEXT", "short text too", "É", "é"]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    clusters_df = find_duplicate_clusters(
        docs, n_words, threshold, region_shingles=capacity, count_links=True
    )
    expected = brute_force_components(
        [make_shingles(text, n_words) for text in texts], Fraction(str(threshold))
    )
    assert [row[1:] for row in sorted(clusters_df.collect())] == expected
    deduplicated_df = drop_near_duplicates(
        docs, n_words, threshold, region_shingles=capacity
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[1] for row in expected}
    )


@pytest.mark.parametrize(("n_changed", "count_links"), [(4, True), (10, False)])
def test_near_duplicates_of_one_original_are_linked_without_pairwise_comparison(
    spark, monkeypatch, n_changed, count_links
):
    def fail_if_called(region, radius):
        raise AssertionError(f"{len(region)} sets were compared")

    monkeypatch.setattr(metric_join, "join_region", fail_if_called)
    element_expr = f"if(id > 0 AND pmod(at - id, 100) < {n_changed}, 100 * id + at, at)"
    members_df = spark.range(20_000).selectExpr(
        "0L AS region",
        "id AS node",
        "1L AS weight",
        "CAST(array() AS array<bigint>) AS marks",
        f"transform(sequence(0L, 99L), at -> {element_expr}) AS elements",
    )
    links_df = join_regions(members_df, Fraction(1, 5), 1_000_000, count_links)
    assert sorted(links_df.collect()) == [(node, 0, 19_999) for node in range(20_000)]


def test_near_duplicates_without_original_are_connected_before_tiling(
    spark, monkeypatch
):
    n_rows_joined = spark.sparkContext.accumulator(0)

    def counting_join_region(region, radius):
        n_rows_joined.add(len(region))
        return regions.join_region(region, radius)

    monkeypatch.setattr(metric_join, "join_region", counting_join_region)
    rng, sets = random.Random(0), []
    for node in range(600):
        edited_blocks = (
            rng.sample(range(10), 2) if node % 50 else range(node % 7, 20, 5)
        )
        sets.append(
            [
                i if i // 5 not in edited_blocks else 100 * (node + 1) + i
                for i in range(100)
            ]
        )
    members_df = spark.createDataFrame(
        [(0, node, 1, [], elements) for node, elements in enumerate(sets)],
        "region bigint, node bigint, weight bigint, marks array<bigint>, elements array<bigint>",
    )
    roots = dict(
        find_component_roots(
            join_regions(members_df, Fraction(27, 100), 60_000, False)
        ).collect()
    )
    expected = [
        row[1]
        for row in brute_force_components(list(map(set, sets)), Fraction(73, 100))
    ]
    assert [roots.get(node, node) for node in range(600)] == expected and len(
        set(expected)
    ) > 10
    assert n_rows_joined.value < 4 * 600


def test_handles_near_duplicates_larger_than_region_capacity(spark):
    texts = [
        apply_random_edits(generate_text(0, 9_000), seed, 60 * seed)
        for seed in range(4)
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), region_shingles=4_000, count_links=True
    )
    expected = brute_force_components(
        [make_shingles(text, 5) for text in texts], Fraction(4, 5)
    )
    assert [row[1:] for row in sorted(clusters_df.collect())] == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(0, 20),
        generate_text(0, 17),
        generate_text(1, 20),
        generate_text(1, 16),
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), shingle_words=1, threshold=0.85
    )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [0, 0, 2, 3]


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(0).sample(range(500), 500)
    links_df = spark.createDataFrame(
        list(zip(path, path[1:])), "node bigint, other bigint"
    )
    assert dict(find_component_roots(links_df).collect()) == dict.fromkeys(
        range(1, 500), 0
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (9, generate_text(1, 60), "en", "a")]
    docs = documents(spark, rows, clashing=True)
    actual = Counter(
        find_duplicate_clusters(docs, count_links=True).drop("n_shingles").collect()
    )
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, None, 5, 5, 6, 7, -8)]
    assert actual == Counter(
        [*singletons, (4, 4, 1), (4, 4, 1), (None, 9, 1), (9, 9, 1)]
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        set(rows) - {rows[3]}
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, larger_folder):
    expected = run_reference_sql("similar_documents", larger_folder)
    assert_same_rows(similar_documents(spark, larger_folder), expected)


def test_report_links_near_duplicates_only_through_pivots(
    spark, larger_folder, monkeypatch
):
    def voronoi_without_pivot_matches(*args):
        split = voronoi(*args)
        return split._replace(near=np.zeros_like(split.near))

    monkeypatch.setattr(regions, "voronoi", voronoi_without_pivot_matches)
    n_clusters = (
        similar_documents(spark, larger_folder)
        .select("component_id")
        .distinct()
        .count()
    )
    assert n_clusters == len(
        {
            frozenset(make_shingles(r["text"], 4))
            for r in read_sample_rows(larger_folder)
        }
    )
    assert n_clusters > len(
        run_reference_sql("similar_documents", larger_folder)["component_id"].unique()
    )


def test_windows_preserve_cross_region_links_and_prune_most_pairs(monkeypatch):
    sets, comparison_counts = make_chained_sets(), []
    marks = pa.array([[]] * len(sets), pa.list_(pa.int64()))
    region = pa.table(
        {"node": range(len(sets)), "weight": [1] * len(sets), "marks": marks}
    )
    region = region.append_column("elements", pa.array(sets))
    expected_links = sum(
        row[2]
        for row in brute_force_components(
            [set(elements) for elements in sets], Fraction(4, 5)
        )
    )

    def counting_voronoi(sets, members, pivots, radius):
        comparison_counts.append(len(members) * len(pivots))
        return voronoi(sets, members, pivots, radius)

    def voronoi_without_replication(*args):
        split = voronoi(*args)
        return split._replace(
            belongs=split.home[:, None] == np.arange(split.belongs.shape[1])
        )

    for partition_fn, finds_all_links in (
        (counting_voronoi, True),
        (voronoi_without_replication, False),
    ):
        monkeypatch.setattr(regions, "voronoi", partition_fn)
        actual_links = (
            regions.join_region(region, Fraction(1, 5))["n_links"].to_numpy().sum()
        )
        assert (actual_links == expected_links) == finds_all_links
    assert sum(comparison_counts) < len(sets) ** 2 / 8
