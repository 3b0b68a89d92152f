import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from wakeledger.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from wakeledger.llm.queries import document_languages

SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und schläft dann nicht mehr",
    "en": "the quick brown fox jumps over the lazy dog and then it would not sleep any more",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку и больше не спит",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    return fit_language_model(
        documents(spark, [*rows, (1, "123", "xx"), (2, "unlabelled", None)])
    )


def test_fit_rejects_too_many_languages(spark):
    docs = documents(spark, [(0, text, lang) for lang, text in SENTENCES.items()])
    assert fit_language_model(docs, most_languages=3).languages == list(SENTENCES)
    with pytest.raises(ValueError, match="lang names over 2 languages"):
        fit_language_model(docs, most_languages=2)


def test_viterbi_finds_optimal_label_sequence():
    def path_score(scores, labels):
        switches = sum(prev != curr for prev, curr in pairwise(labels))
        return sum(scores[label, i] for i, label in enumerate(labels)) - 3 * switches

    rng = np.random.default_rng(0)
    counts = rng.integers(0, 7, 60)
    scores = -rng.integers(0, 6, (3, counts.sum())).astype(np.float32)
    boundaries = np.cumsum(counts)[:-1]
    decoded_paths = np.split(viterbi_decode(scores, counts, 3.0), boundaries)
    for doc_scores, labels in zip(np.split(scores, boundaries, axis=1), decoded_paths):
        all_paths = product(range(3), repeat=len(labels))
        assert path_score(doc_scores, labels) == max(
            path_score(doc_scores, path) for path in all_paths
        )


def test_multilingual_text_is_split_into_spans(spark, model):
    parts = [
        SENTENCES["de"],
        f"{SENTENCES['en']} und {SENTENCES['en']}",
        "да",
        SENTENCES["de"],
    ]
    text = "  " + "\n".join(parts)
    row = identify_languages(documents(spark, ["über", text]), model).collect()[1]
    assert [text[span.start : span.end] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == ["de", "en", "ru", "de"]
    assert row.lang_pred == "de" and row.score == pytest.approx(0.5, abs=0.03)


def test_predictions_match_brute_force(spark, model):
    rng = np.random.default_rng(0)
    vocabulary = " ".join(SENTENCES.values()).split()
    word_lists = [rng.choice(vocabulary, 6).tolist() for _ in range(40)]
    docs = documents(spark, map(" ".join, word_lists))
    for words, row in zip(
        word_lists, identify_languages(docs, model, switch_penalty=2.9).collect()
    ):
        word_scores = model.word_scores(pa.array(words, pa.large_binary())).to_pylist()
        predictions_by_score = defaultdict(set)
        for labels in product(range(3), repeat=len(words)):
            switches = sum(prev != curr for prev, curr in pairwise(labels))
            path_score = (
                sum(scores[2 + label] for scores, label in zip(word_scores, labels))
                - 2.9 * switches
            )
            letter_counts = np.bincount(labels, list(map(len, words)))
            predictions_by_score[round(path_score, 3)].add(
                (model.languages[letter_counts.argmax()], switches + 1)
            )
        assert (row.lang_pred, len(row.spans)) in predictions_by_score[
            max(predictions_by_score)
        ]


def test_duplicate_training_rows_do_not_change_model(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            documents(spark, rows + [(1, "click here", "de")] * n_copies)
        )
        for n_copies in (1, 2_000)
    )
    assert np.array_equal(
        baseline_model.log_probabilities, model_with_duplicates.log_probabilities
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (9, "12 + 3 = 15 \U0001f600")], clashing=True
    )
    rows = identify_languages(docs.selectExpr("*", "'old' AS score"), model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [1, 2, 3, 9]
    assert [row.doc_id for row in rows if not row.spans and row.score == 0] == [
        1,
        2,
        3,
        7,
        9,
    ]
    assert (
        all(0 <= row.score <= 1 and row.verdict == "mine" for row in rows)
        and rows[5] == rows[6]
    )


def test_handles_empty_table(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert (
        identify_languages(documents(spark, ["text"]), empty_model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, larger_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(larger_folder)
    }
    rows = document_languages(spark, larger_folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
