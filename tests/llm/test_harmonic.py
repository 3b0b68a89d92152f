import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import configured
from tests.llm.corpora import (
    write_corpus_tables,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from wakeledger.llm import harmonic
from wakeledger.llm.harmonic import (
    pack_by_class,
    plan_piece_lengths,
    tokenize_and_split,
    with_padding,
)
from wakeledger.llm.packing import assemble_sequences
from wakeledger.llm.queries import PACKING_TOKENIZER, harmonic_sequences
from wakeledger.llm.tables import resolve_tokenizer_path
from wakeledger.llm.vocabularies import JsonVocabulary


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 0], "<u4")


def reference_pieces(rows):
    """Greedily split documents into the longest pieces that pack a sequence at least 98% full."""
    for doc_id, ids in reference_token_ids(rows):
        start = 0
        while start < len(ids):
            candidate_lengths = range(min(len(ids) - start, 1024), 0, -1)
            length = next(n for n in candidate_lengths if 1024 // n * n >= 0.98 * 1024)
            yield doc_id, start, length, zlib.crc32(ids[start : start + length]), len(
                ids
            )
            start += length


def check_sequence_lengths(packed_rows, capacity):
    """Return piece lengths by sequence, asserting that pieces are contiguous and within capacity."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert max(map(sum, lengths_by_sequence.values())) <= capacity
    return lengths_by_sequence


@pytest.mark.parametrize(
    ("capacity", "slack"), [(1024, 0.02), (1000, 0.1), (7, 0), (1, 0)]
)
def test_planned_piece_lengths_stay_within_slack(capacity, slack):
    for length, pieces in enumerate(plan_piece_lengths(capacity, slack)):
        assert sum(pieces) == length
        assert all(capacity // size * size >= (1 - slack) * capacity for size in pieces)


def test_no_splitting_when_slack_is_half_the_capacity():
    assert plan_piece_lengths(1024, 0.5)[1:] == [[length] for length in range(1, 1024)]


def test_single_partition_matches_sequential_harmonic_packing(spark):
    lengths = np.random.default_rng(0).integers(1, 101, 2_000).tolist()
    open_bins, closed_bins = defaultdict(list), []
    for piece_id, length in enumerate(lengths):
        open_bins[k := 100 // length].append(piece_id)
        if len(open_bins[k]) == k:
            closed_bins.append(open_bins.pop(k))
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "number int, length int"
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        packed_rows = pack_by_class(pieces_df, 100).collect()
    actual_bins = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        actual_bins[row.sequence_id].append(row.number)
    assert {*map(tuple, closed_bins)} <= {*map(tuple, actual_bins.values())} and len(
        packed_rows
    ) == len(lengths)
    assert len(check_sequence_lengths(packed_rows, 100)) <= len(closed_bins) + len(
        open_bins
    )


def test_open_sequences_are_merged_hierarchically(spark, monkeypatch):
    monkeypatch.setattr(harmonic, "POOLED_WORKERS", 2)
    skewed_length_expr = "if(id % 3 = 0, 1, 1 + pmod(hash(id), 32)) AS length"
    pieces_df = spark.range(0, 9_000, numPartitions=24).selectExpr(
        "id", skewed_length_expr
    )
    packed_rows = pack_by_class(pieces_df, 64).collect()
    lengths_by_sequence = check_sequence_lengths(packed_rows, 64)
    level_counts = Counter(sequence_id >> 56 for sequence_id in lengths_by_sequence)
    assert sorted(row.id for row in packed_rows) == list(range(9_000))
    assert len(level_counts) > 2 and level_counts[0] > 0.85 * len(lengths_by_sequence)
    partial_or_mixed = [
        lengths
        for lengths in lengths_by_sequence.values()
        if {64 // length for length in lengths} != {len(lengths)}
    ]
    assert len(partial_or_mixed) <= len({64 // length for length in range(1, 33)})


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(f"page-{i}", row[1]) for i, row in enumerate(make_edge_case_rows())]
    docs = spark.createDataFrame(rows, "doc_id string, text string").coalesce(2)
    pieces_df = tokenize_and_split(
        docs, JsonVocabulary(PACKING_TOKENIZER), 200, end_id=0
    )
    packed_df = pack_by_class(
        pieces_df.selectExpr("*", "'mine' AS row", "'old' AS offset"), 200
    )
    sequences = dict(assemble_sequences(packed_df).drop("documents").collect())
    restored = defaultdict(bytes)
    for piece in sorted(packed_df.collect()):
        assert piece.row == "mine"
        restored[piece.doc_id] += sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
    assert restored == {
        doc_id: ids.tobytes() for doc_id, ids in reference_token_ids(rows)
    }


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [(n, np.arange(n, dtype="<u4").tobytes(), "old") for n in range(9)] + [
        (0, None, None)
    ]
    input_df = spark.createDataFrame(rows, "n int, ids binary, n_tokens string")
    padded_rows = with_padding(input_df, 8, pad_id=70_000).collect()
    assert (
        len(padded_rows) == len(rows)
        and with_padding(input_df.limit(0), 8, 0).collect() == []
    )
    for n, ids, n_tokens in padded_rows:
        padding = [] if n in (1, 2, 4, 8) else [70_000] * (8 - n)
        assert (np.frombuffer(ids, "<u4").tolist(), n_tokens) == (
            [*range(n), *padding],
            n,
        )
    with pytest.raises(Exception, match="over 7 tokens long"):
        with_padding(input_df, 7, 0).collect()


@pytest.mark.parametrize("length", ["0", "9", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="not from 1 to 8 tokens long"):
        pack_by_class(spark.range(1).selectExpr(f"id + {length} AS length"), 8)


def test_report_handles_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, "the<|endoftext|>end")]
    folder = write_corpus_tables(
        tmp_path, documents=documents(spark, rows, clashing=True)
    )
    packed_rows = harmonic_sequences(spark, folder).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(reference_pieces(rows))
    assert check_sequence_lengths(packed_rows, 1024)


def test_report_handles_empty_table(spark, tmp_path):
    folder = write_corpus_tables(tmp_path, documents=documents(spark, []))
    assert harmonic_sequences(spark, folder).collect() == []
    assert pack_by_class(spark.range(0).toDF("length"), 8).collect() == []


def test_sample_documents_need_under_one_percent_of_padding(spark, larger_folder):
    packed_rows = harmonic_sequences(spark, larger_folder).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(packed_rows):
        pieces_by_doc[row.doc_id].append(row)
    texts = [(row["doc_id"], row["text"]) for row in read_sample_rows(larger_folder)]
    for doc_id, ids in reference_token_ids(texts):
        boundaries = list(
            accumulate((row.length for row in pieces_by_doc[doc_id]), initial=0)
        )
        expected = [
            (start, end - start, zlib.crc32(ids[start:end]), len(ids))
            for start, end in pairwise(boundaries)
        ]
        assert [row[1:5] for row in pieces_by_doc[doc_id]] == expected and boundaries[
            -1
        ] == len(ids)
    assert sum(row.length for row in packed_rows) > 0.99 * 1024 * len(
        check_sequence_lengths(packed_rows, 1024)
    )
