"""Span-level language identification.

A word's script determines its candidate languages. Each candidate is scored with naive Bayes over
the word's character n-grams. Viterbi decoding then labels the words to maximize the total score,
minus a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_distinct,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wakeledger.llm.tables import (
    column,
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
)
from wakeledger.llm.words import (
    MemoizedFunction,
    Words,
    lengths_to_offsets,
    combined,
    to_list_array,
    parent_indices,
    slice_by_bytes,
    ranges,
)

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters share
# one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 1

# A language is considered to use a script if more than this fraction of its words are in it.
MIN_SCRIPT_FRACTION = 0.01

_LONGEST_GRAM = 4
_N_BUCKETS = 1 << 16
_SMOOTHING = 0.1

# The floor on a word's score, and the score used instead when its script rules out the language.
_WORST_SCORE, _RULED_OUT = -8.0, -1000.0

# Approximate limit on what a task scores at once, in bytes of text times number of languages.
_SCORING_CHUNK_SIZE = 40 << 20

_SPAN_FIELDS = ["start", "end", "lang"]
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


def _extract_features(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's letter count and script, and each n-gram's word index and hash bucket.

    Letters are lower-cased, and other characters are treated as word boundaries. The first letter
    determines the script.
    """
    lowered = pc.utf8_lower(words.cast(pa.large_string()))
    padded = "".join(f" {word} " for word in lowered.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, 0).astype(np.int64)
    word_idx = parent_indices(pc.utf8_length(lowered).to_numpy() + 2)

    n_letters = np.bincount(word_idx[is_letter], minlength=len(words))
    first_letter = np.append(code_points[is_letter], 0)[
        lengths_to_offsets(n_letters)[:-1]
    ]
    script = np.full(len(words), _N_SCRIPTS - 1)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            script[(first_letter >= first) & (first_letter <= last)] = script_id

    word_indices = []
    buckets = []
    ngram_hashes = np.ones_like(code_points)
    has_letter = is_letter
    for size in range(1, _LONGEST_GRAM + 1):
        last = slice(size - 1, None)
        first = slice(len(code_points[last]))
        ngram_hashes = combined(ngram_hashes[first], code_points[last])
        has_letter = has_letter[first] | is_letter[last]
        is_valid = has_letter & (word_idx[first] == word_idx[last])
        word_indices.append(word_idx[first][is_valid])
        buckets.append(ngram_hashes[is_valid] & (_N_BUCKETS - 1))
    return n_letters, script, np.concatenate(word_indices), np.concatenate(buckets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language. ``feature`` indexes the buckets, then the scripts."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            feature_counts = totals.setdefault(
                language, np.zeros(_N_BUCKETS + _N_SCRIPTS)
            )
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words, word_counts = Words(texts).strings().value_counts().flatten()
            for chunk in slice_by_bytes(words):
                n_letters, script, word_idx, bucket = _extract_features(words[chunk])
                weights = word_counts[chunk].to_numpy()
                feature_counts[:_N_BUCKETS] += np.bincount(
                    bucket, weights[word_idx], _N_BUCKETS
                )
                feature_counts[_N_BUCKETS:] += np.bincount(
                    script, weights * (n_letters > 0), _N_SCRIPTS
                )
    for language, feature_counts in totals.items():
        nonzero = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "feature": nonzero,
                "times": feature_counts[nonzero],
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model storing each language's n-gram bucket log probabilities and scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: pa.Array) -> pa.Array:
        """Return each word's letter count, known-script letter count and per-language scores.

        The best language scores 0. All languages score 0 if the word has no known-script letters.
        """
        n_letters, script, word_idx, bucket = _extract_features(words)
        scores = np.stack(
            [
                np.bincount(word_idx, log_probs[bucket], len(words))
                for log_probs in self.log_probabilities
            ]
        )
        is_candidate = self.written_in[:, script] & (n_letters > 0)
        is_known = is_candidate.any(axis=0)
        # Each letter appears in n-grams of every size, so normalize to count it once.
        relative_scores = (
            scores - np.where(is_candidate, scores, -np.inf).max(axis=0)
        ) / _LONGEST_GRAM
        scores = np.where(
            is_candidate,
            np.maximum(relative_scores, _WORST_SCORE),
            _RULED_OUT * is_known,
        )
        table = np.vstack([n_letters, n_letters * is_known, scores]).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(table.T.ravel(), len(table))


def fit_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 10_000,
    most_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    A language with more than ``texts_per_language`` distinct texts is downsampled to about that
    many by text hash. Duplicate texts count once. The model takes 256 kB per language and is
    serialized with the tasks, so more than ``most_languages`` labels raise ``ValueError`` before
    any feature counts are collected. Languages are never silently dropped.
    """
    df = limit_arrow_batch_size(labelled_docs).select(
        column(text_col).alias("text"), column(lang_col).alias("lang")
    )
    hash_fraction = shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts_df = df.groupBy("lang").agg(count_distinct(hash_fraction))
    text_counts = dict(sorted(text_counts_df.limit(most_languages + 1).collect()))
    if len(text_counts) > most_languages:
        raise ValueError(
            f"{lang_col} names over {most_languages} languages; raise most_languages"
        )
    feature_counts = np.zeros((len(text_counts), _N_BUCKETS + _N_SCRIPTS))
    if text_counts:
        language_idx = (
            array_position(lit(list(text_counts)), col("lang")).cast("int") - 1
        )
        totals_df = (
            df.select("text", language_idx.alias("language"))
            .filter(
                hash_fraction * get(lit(list(text_counts.values())), "language")
                <= texts_per_language
            )
            .distinct()
            .mapInArrow(
                _count_features, "language bigint, feature bigint, times double"
            )
            .groupBy("language", "feature")
            .sum("times")
        )
        language, feature, totals = (
            values.to_numpy() for values in totals_df.toArrow().columns
        )
        feature_counts[language, feature] = totals

    ngram_counts, script_counts = np.split(feature_counts, [_N_BUCKETS], axis=1)
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    # Use the same floor for all languages so unseen words are not biased to low-resource ones.
    log_probs = np.log(frequencies + _SMOOTHING / _N_BUCKETS).astype(np.float32)
    uses_script = script_counts > MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(list(text_counts), log_probs, uses_script)


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path through ``scores[language, word]`` for texts of ``word_counts`` words.

    Texts are decoded in lockstep, longest first, so the words of each time step are contiguous.
    Ties go to the language of the next word, or else to the first language.
    """
    n_active = len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1]
    step_offsets = lengths_to_offsets(n_active)
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    packed_idx = step_offsets[ranges(0, word_counts)] + np.repeat(
        length_rank, word_counts
    )
    order = np.empty_like(packed_idx)
    order[packed_idx] = np.arange(len(packed_idx))

    # Scores are relative to the best path, so switching from that path always scores -penalty.
    path_scores = scores.take(order, axis=1)
    previous = None
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))
    for start, end in step_ranges:
        current = path_scores[:, start:end]
        if start:
            current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    labels = path_scores.argmax(axis=0)
    no_switch = path_scores >= -penalty
    columns = np.arange(len(packed_idx))
    for (prev_start, _), (start, end) in zip(step_ranges[-2::-1], step_ranges[:0:-1]):
        step = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[step], next_labels, where=no_switch[next_labels, columns[step]]
        )
    return labels[packed_idx]


def _build_language_spans(
    words: Words, labels: np.ndarray, names: pa.Array, is_identified: np.ndarray
) -> pa.Array:
    """Return the same-language spans of each identified text, with code point offsets."""
    text_idx = parent_indices(words.counts)
    first = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_idx, prepend=-1))
    last = first + np.diff(first, append=len(labels)) - 1
    first, last = (
        first[is_identified[text_idx[first]]],
        last[is_identified[text_idx[first]]],
    )
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    text_start, start, end = (
        (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (
            words.edges[text_idx[first]],
            words.starts[first],
            words.ends[last],
        )
    )
    fields = [start - text_start, end - text_start, names.take(labels[first])]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS),
        np.searchsorted(first, words.bounds),
    )


def _predict_languages(
    texts: pa.Array, score_words: MemoizedFunction, languages: list[str], penalty: float
) -> pa.Array:
    words = Words(texts)
    n_texts = len(texts)
    n_languages = len(languages)
    table = (
        score_words(words.strings()).flatten().to_numpy().reshape(-1, n_languages + 2).T
    )
    n_letters = table[0]
    n_known = table[1]
    scores = table[2:]
    labels = viterbi_decode(scores, words.counts, penalty)
    text_idx = parent_indices(words.counts)

    letter_counts = np.bincount(
        text_idx * n_languages + labels, n_known, n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    predicted = letter_counts.argmax(axis=1)
    total_letters = np.bincount(text_idx, n_letters, n_texts)
    is_predicted = labels == predicted[text_idx]
    logits = np.stack(
        [
            np.bincount(text_idx, lang_scores * is_predicted, n_texts)
            for lang_scores in scores
        ]
    )
    odds = np.exp(logits - logits.max(axis=0))
    confidence = odds[predicted, np.arange(n_texts)] / odds.sum(axis=0)

    names = pa.array([*languages, UNDETERMINED])
    fields = {
        "lang_pred": names.take(np.where(total_letters > 0, predicted, n_languages)),
        "score": confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        "spans": _build_language_spans(words, labels, names, letter_counts.any(axis=1)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add each full text's language ``spans``, primary language and confidence score from 0 to 1.

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name.
    ``score`` is the fraction of all letters in those spans, times that language's probability over
    them. Each span has a ``start`` and exclusive ``end`` in code points, and a ``lang``. The three
    columns replace any existing columns of the same names.

    A text that is null or has no letters is labelled ``und``, with score 0 and no spans, as is
    every text if the model has no languages. A text entirely in unknown scripts gets the first
    language, with score 0. No shuffle is needed. Duplicate rows are preserved, and empty input
    yields an empty DataFrame.
    """
    if not model.languages:
        no_script = np.zeros((1, _N_SCRIPTS), bool)
        model = LanguageModel([UNDETERMINED], np.zeros((1, _N_BUCKETS)), no_script)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_words = MemoizedFunction(model.word_scores)
        for texts in batches:
            chunks = slice_by_bytes(texts, _SCORING_CHUNK_SIZE // len(model.languages))
            predictions = [
                _predict_languages(
                    texts[chunk], score_words, model.languages, switch_penalty
                )
                for chunk in chunks
            ]
            yield pa.concat_arrays(predictions)

    # Nondeterministic so Spark does not inline the UDF into a later filter and score texts twice.
    prediction = arrow_udf(predict_batches, _PREDICTION_SCHEMA).asNondeterministic()(
        column(text_col)
    )
    scored = pack_columns(limit_arrow_batch_size(docs), prediction.alias("verdict"))
    output_cols = ("lang_pred", "score", "spans")
    return unpack_columns(scored, {name: col("verdict")[name] for name in output_cols})
