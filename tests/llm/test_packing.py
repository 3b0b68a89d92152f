import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from wakeledger.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from wakeledger.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from wakeledger.llm.queries import PACKING_TOKENIZER, packed_documents
from wakeledger.llm.tables import resolve_tokenizer_path

CAPACITY = 30


def histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def get_item_sizes(plan):
    assert all(
        sum(size * count for size, count in pattern) <= CAPACITY for pattern in plan
    )
    return sorted(
        size for bin_ in plan.elements() for size, count in bin_ for _ in range(count)
    )


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    candidates = [(*rooms, CAPACITY - sizes[0])]
    candidates += [
        (*rooms[:i], residual - sizes[0], *rooms[i + 1 :])
        for i, residual in enumerate(rooms)
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


def expected_pieces(rows, tokenizer_name, length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def get_sequence_sizes(packed_rows, capacity):
    sequence_sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_sizes[row.sequence_id]
        sequence_sizes[row.sequence_id] += row.length
    assert max(sequence_sizes.values()) <= capacity
    return sequence_sizes


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=9))
def test_dominance_reduction_preserves_optimality(sizes):
    fixed_bins, remaining_counts = reduce_by_dominance(histogram(sizes))
    remaining_sizes = tuple(
        np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    )
    assert sorted([*get_item_sizes(fixed_bins), *remaining_sizes]) == sorted(sizes)
    assert fixed_bins.total() + fewest_bins(remaining_sizes[::-1]) == fewest_bins(
        tuple(sorted(sizes)[::-1])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_sequential_best_fit(sizes):
    residuals = []
    for size in sorted(sizes, reverse=True):
        best_residual = min(
            (residual for residual in residuals if residual >= size), default=CAPACITY
        )
        if best_residual < CAPACITY:
            residuals.remove(best_residual)
        residuals.append(best_residual - size)
    plan = best_fit_decreasing(histogram(sizes))
    assert get_item_sizes(plan) == sorted(sizes)
    assert sorted(
        CAPACITY - sum(s * n for s, n in pattern) for pattern in plan.elements()
    ) == sorted(residuals)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed_bins, remaining_counts = reduce_by_dominance(
        histogram([29, 21, 9, 12, 10, 8])
    )
    assert set(fixed_bins) == {
        ((29, 1),),
        ((21, 1), (9, 1)),
        ((12, 1), (10, 1), (8, 1)),
    }
    assert not remaining_counts.any()


def test_plan_stays_compact_for_a_trillion_items():
    counts = np.random.default_rng(0).integers(0, 2 * 10**9, 1025) * (
        np.arange(1025) > 0
    )
    plan = plan_bins(counts)
    assert (
        len(plan) < 4 * 1024 and plan.total() < 1.02 * (counts @ np.arange(1025)) / 1024
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(spark, name):
    fragments = [
        *" \n\t  　\x85\x1c.,'aZ9é日",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    random_texts = [
        "".join(sample)
        for sample in np.random.default_rng(0).choice(fragments, (300, 25))
    ]
    rows = [
        *make_edge_case_rows(),
        *((100 + i, text) for i, text in enumerate(random_texts)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows, clashing=True), name, 64, 2
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(expected_pieces(rows, name, 64))


def test_sequences_contain_every_piece_at_its_offset(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, make_edge_case_rows()), PACKING_TOKENIZER, 256, 2
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS serial", "'old' AS offset"), 256
    )
    rows = packed_df.collect()
    sequences = {r.sequence_id: r for r in assemble_sequences(packed_df).collect()}
    assert len(rows) == pieces_df.count() and {row.serial for row in rows} == {"mine"}
    assert {
        sequence_id: len(sequence.ids) // 4
        for sequence_id, sequence in sequences.items()
    } == get_sequence_sizes(rows, 256)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert (row.offset, row.length, row.doc_id) in sequences[
            row.sequence_id
        ].documents
    with pytest.raises(ValueError, match="not from 1 to 100"):
        pack_pieces(pieces_df, 100)


def test_handles_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), PACKING_TOKENIZER, 8, 2), 8
        ).collect()
        == []
    )


def test_sample_documents_pack_within_one_percent_of_lower_bound(spark, larger_folder):
    rows = packed_documents(spark, larger_folder).collect()
    texts = [(row["doc_id"], row["text"]) for row in read_sample_rows(larger_folder)]
    expected = expected_pieces(texts, PACKING_TOKENIZER, 1024)
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lower_bound = max(
        sum(row.length for row in rows) / 1024, sum(row.length > 512 for row in rows)
    )
    assert len(get_sequence_sizes(rows, 1024)) <= 1.01 * lower_bound
