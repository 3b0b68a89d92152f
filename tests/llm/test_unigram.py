from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from wakeledger.llm.queries import PIECE_MODEL, sentence_pieces
from wakeledger.llm.tables import resolve_tokenizer_path
from wakeledger.llm.trie import DoubleArrayTrie
from wakeledger.llm.unigram import Piece, UnigramModel, decode, encode, read_pieces

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind="byte") for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(PIECE_MODEL)


def encode_texts(model, texts):
    return next(model.encode([pa.array(texts, pa.string())]))


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)), st.text("ab\x00é", max_size=30)
)
def test_trie_search_matches_linear_scan(keys, text):
    entries = {key.encode(): n for n, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), value)
        for key, value in entries.items()
        for start in range(len(data))
        if data.startswith(key, start)
    )


def test_encode_prefers_most_likely_path_over_longest_match():
    scores = {"▁": -1, "a": -5, "b": -5, "c": -5, "▁ab": -3, "▁a": -2, "bc": -2}
    pieces = [*BYTE_PIECES, *(Piece(text, score) for text, score in scores.items())]
    (ids,) = encode_texts(UnigramModel(pieces), ["abc é"]).to_pylist()
    assert [pieces[token_id].text for token_id in ids] == [
        "▁a",
        "bc",
        "▁",
        "<0xC3>",
        "<0xA9>",
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=2, max_size=4), st.integers(-12, -1), max_size=12
    ),
    st.text("abé", min_size=1, max_size=10),
)
def test_encode_returns_highest_scoring_segmentation(multichar_scores, text):
    def enumerate_segmentations(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return [
            [p, *tail]
            for p in prefixes
            for tail in enumerate_segmentations(suffix[len(p) :])
        ] or [[]]

    scores = {"a": -4, "b": -3, "é": -5, **multichar_scores}
    pieces = [*BYTE_PIECES, *(Piece(piece, score) for piece, score in scores.items())]
    (ids,) = encode_texts(UnigramModel(pieces, leading_space=False), [text]).to_pylist()
    actual = [pieces[token_id].text for token_id in ids]
    candidates = enumerate_segmentations(text)
    assert actual in candidates
    assert sum(map(scores.get, actual)) == max(
        sum(map(scores.get, candidate)) for candidate in candidates
    )


def test_token_ids_match_sentencepiece_given_same_scores(model, sample_folder):
    proto = model_format.ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    proto.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for proto_piece, piece in zip(proto.pieces, read_pieces(PIECE_MODEL)[0]):
        proto_piece.score = piece.log_score
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    texts = sorted(
        {
            word
            for row in read_sample_rows(sample_folder)
            for word in row["text"].split(" ")
        }
    )
    texts += ["two  spaces and\ttabs\n", "日本語のテキスト 🦊 \U00010348"]
    # Ignore order: permutations of the same pieces tie, and SentencePiece's float32 rounding
    # breaks those ties arbitrarily.
    assert [sorted(ids) for ids in encode_texts(model, texts).to_pylist()] == [
        sorted(ids) for ids in reference_tokenizer.encode(texts)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n<0x41>"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(encode_texts(model, texts)).to_pylist() == texts


def test_encode_and_decode_handle_edge_case_rows(spark, model):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "'mine' AS ids"
    )
    rows = decode(encode(docs_df, model), model, text_col="decoded").collect()
    assert [row.decoded for row in rows] == [
        text or "" for _, text, *_ in make_edge_case_rows()
    ]
    assert rows[0].ids == rows[1].ids == []
    assert encode(documents(spark, []), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    input_rows = [(None,), ([1, 2],), ([0],), ([None, 10**6, -1],), ([3 + 0xFF],)]
    rows = decode(spark.createDataFrame(input_rows, "ids array<int>"), model).collect()
    assert [row.text for row in rows] == ["", "", "⁇ ", "⁇  ⁇  ⁇ ", "�"]


def test_all_sample_documents_round_trip(spark, sample_folder):
    rows = sentence_pieces(spark, sample_folder).collect()
    assert len(rows) == len(read_sample_rows(sample_folder)) and all(
        row.round_trip for row in rows
    )
