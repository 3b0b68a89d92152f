"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from one another, so a small set of pivots cannot partition a
whole corpus. The initial regions therefore come from prefix filtering. Two matching sets must share
one of their rarest shingles, so each set is assigned to the regions of the first documents that
contain those shingles. The metric-space join then finds all matches by recursively partitioning
these regions around pivots.

Sets that provably have no match, and exact duplicates of a set, are excluded from the regions.
There are no false negatives; shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from wakeledger.llm.components import find_component_roots
from wakeledger.llm.metric_join import join_regions
from wakeledger.llm.tables import (
    KEY_TYPE,
    select_keyed_texts,
    pack_columns,
    row_key,
    staged,
    join_texts,
)
from wakeledger.llm.words import (
    Words,
    lengths_to_offsets,
    combined,
    to_list_array,
    sliding_reduce,
)
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

MAX_REGION_SHINGLES = 1_000_000


def _shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    words = Words(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], n_words - 1), 0)
    shingles = sliding_reduce(combined, padded, n_words)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (n_words - 1)
    counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[i : i + n]) for i, n in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])
    )


def _compute_signatures(batches: Batches, n_words: int, radius: Fraction) -> Batches:
    """Compute each set's size, digest and prefix of smallest hashes (``head``) for pruning.

    A matching set lacks at most ``max_missing(n)`` of a set's ``n`` elements. The prefix is longer
    than that by ``min_overlap(n)``, so the first few common elements of two matching sets appear in
    both prefixes. A set with more than ``most_alone`` elements unique to its prefix has no match.
    """

    def max_missing(n: int) -> int:
        return n * radius.numerator // radius.denominator

    def min_overlap(n: int) -> int:
        return max_missing(n) // 2 + 1

    for batch in batches:
        sets = _shingle_sets(batch["text"], n_words)
        sizes = [len(hashes) for hashes in sets]
        prefixes = [
            hashes[: max_missing(n) + min_overlap(n)] for hashes, n in zip(sets, sizes)
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                "head": _to_list_array(prefixes),
                "most_alone": [
                    len(prefix) - min_overlap(n - max_missing(n))
                    for prefix, n in zip(prefixes, sizes)
                ],
            }
        )


def _shingle_batches(batches: Batches, n_words: int) -> Batches:
    for batch in batches:
        sets = _to_list_array(_shingle_sets(batch["text"], n_words))
        yield batch.select(["node", "weight"]).append_column("elements", sets)


@staged
def _sifted(texts: DataFrame, n_words: int, radius: Fraction) -> DataFrame:
    """Assign each row a ``node`` id, and flag rows that may have a match as ``hopeful``."""
    schema = f"key {KEY_TYPE}, n_shingles bigint, digest binary, head array<bigint>, most_alone bigint"
    signatures = texts.mapInArrow(
        partial(_compute_signatures, n_words=n_words, radius=radius), schema
    )
    signatures = materialize(
        signatures.withColumn("node", monotonically_increasing_id()), "profiles"
    )
    singleton_counts = (
        signatures.select("node", explode("head").alias("element"))
        .groupBy("element")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_alone"))
    )
    is_candidate = "n_shingles > 0 AND nvl(n_alone, 0) <= most_alone AS hopeful"
    return signatures.join(singleton_counts, "node", "left").selectExpr(
        "node", "key", "n_shingles", "digest", is_candidate
    )


@staged
def _first_regions(sets: DataFrame, radius: Fraction) -> DataFrame:
    """Return one row per ``node`` and ``region``, with the node's preceding regions as ``marks``.

    Elements are ordered by document frequency, then by the first node that contains them. The first
    common element of two matching sets is among the first ``floor(n * radius) + 1`` elements of
    each. Regions are ordered largest first, so members of a large cluster need no ``marks``.
    """
    elements = sets.selectExpr(
        "node", "size(elements) AS n", "explode(elements) AS element"
    )
    doc_freqs = elements.groupBy("element").agg(
        count("*").alias("holders"), F.min("node").alias("region")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("region")
    )
    assignments = (
        join_lookup(
            elements,
            materialize(doc_freqs.filter("holders > 1"), "shared"),
            ["element"],
            "inner",
        )
        .groupBy("node", "n", "holders", "region")
        .count()
        .withColumn("earlier", col("n") - F.sum("count").over(frequency_window))
        .filter(f"earlier * {radius.denominator}L <= n * {radius.numerator}L")
        .select("node", "region")
        .distinct()
    )
    assignments = materialize(assignments, "joined")
    region_sizes = materialize(
        assignments.groupBy("region").count().filter("count > 1"), "sizes"
    )
    size_window = Window.partitionBy("node").orderBy(desc("count"), "region")
    preceding_regions = collect_list("region").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return join_lookup(assignments, region_sizes, ["region"], "inner").select(
        "node", "region", preceding_regions.alias("marks")
    )


@staged
def _classes(
    texts: DataFrame, n_words: int, threshold: float, capacity: int, count_links: bool
) -> DataFrame:
    """Compute the connected components of the similarity graph.

    Returns each row's ``key``, ``n_shingles`` and ``n_links``, and the key of its cluster's
    representative as ``leader``.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "the threshold lies above 0 and at most at 1, and a shingle has words"
        )
    radius = 1 - Fraction(threshold).limit_denominator(1_000_000)
    flagged = _sifted(texts, n_words, radius)
    by_digest = flagged.filter("hopeful").groupBy("digest")
    min_key = F.min(struct(isnull("key.doc_id").alias("nameless"), "key")).alias(
        "first"
    )
    distinct = materialize(
        by_digest.agg(F.min("node").alias("node"), count("*").alias("weight"), min_key),
        "distinct",
    )

    candidate_texts = join_texts(distinct.select("first.key", "node", "weight"), texts)
    sets = _deduplicate_by_key(candidate_texts, col("node")).mapInArrow(
        partial(_shingle_batches, n_words=n_words),
        "node bigint, weight bigint, elements array<bigint>",
    )
    sets = materialize(sets, "sets")
    members = _first_regions(sets, radius).join(sets, "node")
    links = join_regions(members, radius, capacity, count_links)

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    linked = (
        distinct.join(link_counts, "node", "left")
        .join(find_component_roots(links), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "nvl(root, node) AS root",
            "weight - 1 + nvl(partners, 0) AS n_links",
        )
    )
    linked = materialize(linked.filter("n_links > 0"), "linked")
    representatives = materialize(
        linked.groupBy("root").agg(F.min("first").key.alias("leader")), "leaders"
    )
    clusters = materialize(
        join_lookup(linked.drop("first"), representatives, ["root"]), "classes"
    )
    return join_lookup(flagged, clusters, ["digest"]).selectExpr(
        "key", "n_shingles", "nvl(leader, key) AS leader", "nvl(n_links, 0) AS n_links"
    )


def _deduplicate_by_key(df: DataFrame, order_by: Column) -> DataFrame:
    return top_k_per_group(df, ["key"], [order_by], 1, "copy").drop("copy")


def find_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_shingles: int = MAX_REGION_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. Words are split on ASCII whitespace, and only A to Z are lower-cased.
    ``region_shingles`` controls the region size per task and does not affect the result.

    ``count_links`` adds ``n_links``, the number of matching documents. Clustering needs one
    comparison per near-duplicate of an original, but counting also needs pairwise comparisons of
    the near-duplicates that are far from it.

    A text with fewer than ``shingle_words`` words yields one shingle. A null or blank text yields
    none and matches nothing. Every row is a separate document, so duplicate rows match each other.
    ``component_id`` is null only if all ids in the cluster are null. Other columns are ignored, and
    empty input yields an empty DataFrame.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    clusters = _classes(
        texts, shingle_words, threshold, region_shingles, count_links
    ).selectExpr("key.doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links")
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_shingles: int = MAX_REGION_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``find_duplicate_clusters``.

    Rows are returned unchanged, and null ids sort last. Rows with the same id and text are
    deduplicated even if the text has no words. Links are not counted, so each near-duplicate of an
    original costs one comparison.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    clusters = _classes(
        texts, shingle_words, threshold, region_shingles, count_links=False
    )
    duplicates = clusters.filter("key != leader")
    representatives = pack_columns(docs, row_key(id_col, text_col)).join(
        duplicates, "key", "left_anti"
    )
    tiebreakers = [col("row")[name] for name in docs.columns if name != text_col]
    return _deduplicate_by_key(
        representatives, struct(*tiebreakers).cast("string")
    ).select("row.*")
