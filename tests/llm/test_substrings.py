import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    run_reference_sql,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from wakeledger.llm.fm_index import FMIndex, WaveletTree
from wakeledger.llm.queries import repeated_passages
from wakeledger.llm.substrings import remove_repeats
from wakeledger.llm.words import lengths_to_offsets


def brute_force_dedup(texts, window):
    tokenized = [tokenize_words(text) for text in texts]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_per_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def test_wavelet_tree_rank_matches_linear_scan():
    rng = np.random.default_rng(1)
    sequence = np.unique(rng.zipf(1.3, 3_000), return_inverse=True)[1]
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, 3_001, (2, 300))
    expected = [
        [(sequence[:pos] == s).sum() for s, pos in zip(symbols, row)]
        for row in positions
    ]
    assert WaveletTree(sequence).rank(symbols, positions).tolist() == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_matching_statistics_match_naive_search(texts, min_count):
    def encode_strings(strings):
        symbols = np.unique(list("".join(strings)), return_inverse=True)[1] + 1
        return symbols, lengths_to_offsets([len(string) for string in strings])

    def count_occurrences(substring):
        return sum(
            text.startswith(substring, start)
            for text in texts
            for start in range(len(text))
        )

    queries = texts + [text[::-1] for text in texts]
    expected = [
        sum(
            count_occurrences(query[start:end]) >= min_count
            for end in range(start + 1, len(query) + 1)
        )
        for query in queries
        for start in range(len(query))
    ]
    index = FMIndex(*encode_strings(texts))
    actual = index.matching_statistics(
        *encode_strings(queries), np.full(len(queries), min_count)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 1_000_000), (35, 4_000), (4, 1_000)]
)
def test_remove_repeats_matches_brute_force(spark, window, shard_words):
    """Small shards turn the common passages into hot keys, exercising both sharding strategies."""
    common_words = tokenize_words(generate_text(0, 80))
    rng = random.Random(0)
    texts = [
        f"{generate_text(seed, 30)}\n{' '.join(common_words[rng.randrange(30) : rng.randrange(30, 80)])}"
        f"\t{generate_text(-seed - 500, 20)}"
        for seed in range(1, 60)
    ]
    texts += [apply_random_edits(generate_text(99, 200), seed, 3) for seed in range(8)]
    texts += (
        [generate_text(100, 34)] * 2
        + [generate_text(101, 35)] * 2
        + [f"{generate_text(102, 40)} | {generate_text(102, 40)}"]
    )
    texts += [
        "la " * 35,
        "lo " * 36,
        "tick tock " * 300,
        generate_text(103, 500, vocabulary=2),
    ]
    texts += [generate_text(104, 50), generate_text(104, 50).upper()]
    deduplicated_df = remove_repeats(
        documents(spark, texts), window, shard_words=shard_words
    )
    assert [
        (row.n_words, row.n_removed, tuple(tokenize_words(row.text)))
        for row in sorted(deduplicated_df.collect())
    ] == list(brute_force_dedup(texts, window))


def test_remove_repeats_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark, ["keep\n\nthis  a b\tc and\nthis", "a b c", " no  repeat\n"]
    )
    rows = sorted(remove_repeats(docs_df, window=3).collect())
    assert [row.text for row in rows] == [
        "keep\n\nthis  and\nthis",
        "",
        " no  repeat\n",
    ]
    assert [[tuple(span) for span in row.removed] for row in rows] == [
        [(2, 5)],
        [(0, 3)],
        [],
    ]


def test_remove_repeats_handles_edge_case_rows(spark):
    input_rows = make_edge_case_rows()
    actual = remove_repeats(documents(spark, input_rows, clashing=True)).collect()
    expected = [
        (doc_id, "" if doc_id == 4 else text) for doc_id, text, *_ in input_rows
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


def test_remove_repeats_handles_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_matches_reference_sql(spark, sample_folder):
    expected = run_reference_sql("repeated_passages", sample_folder)
    assert_same_rows(repeated_passages(spark, sample_folder), expected)
