import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from tests.llm.corpora import (
    write_corpus_tables,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from wakeledger.llm.alignment import (
    align_tokens,
    count_token_pairs,
    score_links,
    find_shared_boundaries,
)
from wakeledger.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, token_alignments
from wakeledger.llm.tables import resolve_tokenizer_path
from wakeledger.llm.vocabularies import JsonVocabulary, PieceVocabulary

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@cache
def libraries():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@cache
def vocabularies():
    return JsonVocabulary(PACKING_TOKENIZER, plain=True), PieceVocabulary(PIECE_MODEL)


def reference_tokens(text):
    """Encode the full text with both tokenizer libraries and return their ``(id, bytes)`` lists."""
    if not text:
        return [], []
    tokenizer, processor = libraries()
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    a_tokens = [
        (token_id, bytes(map(CHAR_TO_BYTE.get, token)))
        for token_id, token in zip(encoded.ids, encoded.tokens)
    ]
    b_tokens = []
    for token_id in processor.encode(text):
        piece = processor.id_to_piece(token_id)
        byte_match = re.fullmatch("<0x(..)>", piece)
        b_tokens.append(
            (
                token_id,
                (
                    bytes.fromhex(byte_match[1])
                    if byte_match
                    else piece.replace("▁", " ").encode()
                ),
            )
        )
    is_lossless = all(
        b"".join(token_bytes for _, token_bytes in side) == f" {text}".encode()
        for side in (a_tokens, b_tokens)
    )
    return (a_tokens, b_tokens) if is_lossless else ([], [])


def reference_alignment(text):
    """Compute alignment groups and links by mapping each byte to its token on both sides."""
    sides = reference_tokens(text)
    byte_to_token = [
        [i for i, (_, token_bytes) in enumerate(side) for _ in token_bytes]
        for side in sides
    ]
    links = [(sides[0][i][0], sides[1][j][0]) for i, j in set(zip(*byte_to_token))]
    boundaries = [
        {0, *accumulate(len(token_bytes) for _, token_bytes in side)} for side in sides
    ]
    groups = [
        [
            [token_id for token_id, _ in side[indices[start] : indices[end - 1] + 1]]
            for side, indices in zip(sides, byte_to_token)
        ]
        for start, end in pairwise(sorted(boundaries[0] & boundaries[1]))
    ]
    return groups, links


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_report(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text, *_ in rows]
    pair_counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in links),
            sum(pair_counts[pair] for pair in links),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups, links in aligned
    )


def make_edge_case_texts():
    parts = [
        *" \n\t\xa0　\x85\x00.,'aZ9é日\U0001f600�",
        "  ",
        "    ",
        "'s",
        "the",
        "ing",
    ]
    parts += ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "====", "\r\n"]
    texts = [
        "".join(parts[i] for i in indices) for indices in _random_indices(len(parts))
    ]
    return [*texts, " ", "a▁b", "▁", "a" * 5_001, " " * 700, "=" * 999]


def _random_indices(n_parts):
    return np.random.default_rng(0).integers(0, n_parts, (400, 20))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "a", "b", "ab"]), max_size=60), max_size=5
    )
)
def test_bisection_finds_all_shared_boundaries(texts):
    markers = [marker for text in texts if text for marker in [*text[:-1], "ab"]]
    a_ends, b_ends = (
        1 + np.flatnonzero([side in marker for marker in markers]) for side in "ab"
    )
    text_offsets = list(accumulate(map(len, texts), initial=0))
    is_shared = find_shared_boundaries(
        a_ends, b_ends, np.searchsorted(a_ends, text_offsets, side="right")
    )
    assert a_ends[is_shared].tolist() == sorted({*a_ends} & {*b_ends})


def test_million_misaligned_tokens_form_one_group():
    a_ends = np.arange(2, 2_000_001, 2)
    is_shared = find_shared_boundaries(
        a_ends, np.append(a_ends - 1, a_ends[-1]), np.array([0, len(a_ends)])
    )
    assert np.flatnonzero(is_shared).tolist() == [999_999]


def test_groups_and_links_match_reference_alignment(spark):
    texts = make_edge_case_texts()
    docs = documents(spark, texts).selectExpr(
        "'page-' || doc_id AS name", "text AS body"
    )
    for row in align_tokens(docs, *vocabularies(), "name", "body").collect():
        groups, links = reference_alignment(
            texts[int(row.doc_id.removeprefix("page-"))]
        )
        sides = (
            [ids[start:end] for start, end in pairwise([0, *boundaries])]
            for ids, boundaries in ((row.a_ids, row.a_cuts), (row.b_ids, row.b_cuts))
        )
        assert list(map(list, zip(*sides))) == groups and row.groups == format_groups(
            groups
        )
        assert {link[:2]: link.times for link in row.links} == Counter(links)


def test_skips_texts_changed_by_tokenizer_normalization(spark, tmp_path):
    model = model_format.ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "tidy.model").write_bytes(model.SerializeToString())
    docs = documents(spark, ["one space each", "two  spaces"])
    aligned_df = align_tokens(
        docs, vocabularies()[0], PieceVocabulary(f"{tmp_path}/tidy.model")
    )
    expected = [format_groups(reference_alignment("one space each")[0]), ""]
    assert [row.groups for row in sorted(aligned_df.collect())] == expected


@pytest.mark.parametrize("common_pairs", [0, 1, 10])
def test_scores_are_independent_of_broadcast_pair_count(spark, common_pairs):
    rows = [
        (1, [(7, 1, 5), (7, 2, 1)]),
        (2, [(7, 1, 1), (8, 1, 2)]),
        (3, [(8, 3, 1)]),
        (4, []),
    ]
    schema = "serial int, links array<struct<a_id: int, b_id: int, times: int>>"
    aligned_df = spark.createDataFrame(rows, schema).coalesce(2)
    expected_counts = [
        (7, 1, 2, True),
        (7, 2, 1, False),
        (8, 1, 1, True),
        (8, 3, 1, True),
    ]
    assert sorted(count_token_pairs(aligned_df).collect()) == expected_counts
    expected_scores = [(1, 6, 5, 11), (2, 3, 3, 4), (3, 1, 1, 1), (4, 0, 0, 0)]
    assert sorted(score_links(aligned_df, common_pairs).collect()) == expected_scores


def test_report_handles_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), *enumerate(make_edge_case_texts(), 100)]
    folder = write_corpus_tables(
        tmp_path, documents=documents(spark, rows, clashing=True)
    )
    assert Counter(
        map(tuple, token_alignments(spark, folder).collect())
    ) == reference_report(rows)


def test_report_handles_empty_input(spark, tmp_path):
    folder = write_corpus_tables(tmp_path, documents=documents(spark, []))
    assert token_alignments(spark, folder).collect() == []


def test_report_matches_reference_on_sample_documents(spark, sample_folder):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_folder)]
    report_df = token_alignments(spark, sample_folder)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert Counter(map(tuple, report_df.collect())) == reference_report(rows)
