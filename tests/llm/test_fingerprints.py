import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from wakeledger.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    merge_sketches,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    with_sketches,
)


def collect_estimates(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = col("one"), col("other")
    sketches_df = pairs_df.select(
        sketch(left).alias("one"), sketch(right).alias("other")
    )
    estimates_df = sketches_df.select(
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        estimate_distinct_count(left),
    )
    return [tuple(row) for row in estimates_df.collect()]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (generate_text(0, 14), generate_text(0, 44).upper()),
        ("a b", "a  b\n"),
        ("a b", "b a"),
        (None, ""),
    ]
    assert collect_estimates(spark, pairs) == [
        (0.25, 1, 10),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
    ]


def reference_sketch(text):
    """Build a bottom-k sketch, chaining XXH64 over each shingle's words from seed 42 like Spark."""
    words = tokenize_words(text.lower())
    hashes = set()
    for start in range(max(len(words) - 4, 1)):
        digest = 42
        for word in words[start : start + 5]:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        hashes.add(digest - (digest >> 63 << 64))
    return sorted(hashes)[:128]


def test_sketches_and_jaccard_match_reference(spark):
    pairs = [
        (
            generate_text(n, 3 + 70 * n, 9),
            apply_random_edits(generate_text(n, 3 + 70 * n, 9), n, n),
        )
        for n in range(12)
    ]
    sketches = with_sketches(documents(spark, [text for text, _ in pairs])).collect()
    assert [row.sketch for row in sketches] == [
        reference_sketch(text) for text, _ in pairs
    ]
    for texts, (similarity, *_) in zip(pairs, collect_estimates(spark, pairs)):
        left, right = (set(reference_sketch(text)) for text in texts)
        union = sorted(left | right)[:128]
        assert similarity == len(left & right & set(union)) / len(union)


def test_estimates_are_unbiased_for_large_sets(spark):
    word_lists = [tokenize_words(generate_text(seed, 3_004)) for seed in range(40)]
    pairs = [(" ".join(words[:2_004]), " ".join(words[1_000:])) for words in word_lists]
    estimates = np.array(collect_estimates(spark, pairs))
    assert estimates.mean(axis=0) == pytest.approx([1 / 3, 1 / 2, 2_000], rel=0.05)
    assert np.abs(estimates[:, 0] - 1 / 3).max() < 0.15


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    all_words = tokenize_words(generate_text(0, 2_004))
    chunks = [
        (1, " ".join(all_words[start : start + 104])) for start in range(0, 2_000, 100)
    ]
    sketches_df = with_sketches(
        documents(spark, [*chunks, *chunks[:3], (1, None), (None, "")])
    )
    half_sketches = (
        sketch(lit(" ".join(words))) for words in (all_words[:1_004], all_words[1_000:])
    )
    expected, merged = (
        spark.range(1)
        .select(sketch(lit(" ".join(all_words))), merge_sketches(*half_sketches))
        .first()
    )
    assert dict(merge_sketches_by_key(sketches_df, ["doc_id"]).collect()) == {
        1: expected,
        None: [],
    }
    assert merged == expected and len(expected) == 128


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True).withColumn(
        "sketch", lit("old")
    )
    sketches_df = with_sketches(docs)
    sketches = [row.sketch for row in sketches_df.collect()]
    assert [len(hashes) for hashes in sketches] == [0, 0, 0, *[56] * 6, 128, 1, 1]
    assert (
        sketches[5] == sketches[6] != sketches[7]
        and sketches_df.columns == docs.columns
    )
    assert (
        merge_sketches_by_key(with_sketches(documents(spark, [])), ["source"]).collect()
        == []
    )
