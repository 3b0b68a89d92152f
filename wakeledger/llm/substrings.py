"""Find and remove duplicate passages in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are
partitioned by content. The *anchor* of a word window is the minimum hash of its shorter n-grams,
and consecutive windows with the same anchor form an *excerpt*. Identical windows have the same
anchor, so sharding by anchor means each excerpt is matched against only one index. Before any text
is shuffled:

- excerpts with a unique anchor are dropped, since none of their windows can be duplicates;
- identical excerpts are counted and deduplicated, so each is indexed once;
- excerpts with a skewed anchor are split into single windows, so that every shard fits in a task.

These optimizations never miss a repeat. Matching within a shard compares the actual words; only
the detection of identical excerpts relies on 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wakeledger.llm.fm_index import FMIndex
from wakeledger.llm.tables import (
    KEY_TYPE,
    select_keyed_texts,
    pack_columns,
    row_key,
    get_shuffle_partitions,
    staged,
    unpack_columns,
)
from wakeledger.llm.words import (
    Words,
    from_byte_buffer,
    combined,
    to_list_array,
    parent_indices,
    ranges,
    sliding_reduce,
)
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_EXCERPT_KEYS = ["anchor", "digest"]
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def _build_excerpts(batches: Batches, window: int) -> Batches:
    """Group each text's windows into excerpts, with every window in exactly one excerpt.

    An excerpt ends when its anchor leaves the window, even if the next anchor has the same hash.
    Identical windows therefore never share an excerpt, even in a text of one repeated word.
    """
    ngram_size = (window + 2) // 3
    max_windows = window - ngram_size + 1
    for batch in batches:
        words = Words(batch["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        text_idx = parent_indices(n_windows)
        window_starts = ranges(words.bounds[:-1], n_windows)
        ngram_hashes = sliding_reduce(combined, words.hashes(), ngram_size)
        anchors = sliding_reduce(np.minimum, ngram_hashes, max_windows)[window_starts]

        is_boundary = window_starts == words.bounds[text_idx]
        is_boundary[1:] |= (anchors[1:] != anchors[:-1]) | (
            anchors[:-1] == ngram_hashes[window_starts[:-1]]
        )
        first_window = np.flatnonzero(is_boundary)
        excerpt_sizes = np.diff(first_window, append=len(window_starts))

        digests = excerpt_sizes
        last_ngram = excerpt_sizes + max_windows - 2
        for offset in range(0, 2 * max_windows + ngram_size, ngram_size):
            digests = combined(
                digests,
                ngram_hashes[
                    window_starts[first_window] + np.minimum(offset, last_ngram)
                ],
            )
        yield pa.record_batch(
            {
                "anchor": anchors[first_window],
                "digest": digests,
                "key": batch["key"].take(text_idx[first_window]),
                "start": (
                    window_starts[first_window] - words.bounds[text_idx[first_window]]
                ).astype(np.int32),
                "n_windows": excerpt_sizes.astype(np.int32),
            }
        )


def _extract_passages(
    batches: Batches, window: int, batch_rows: int = 20_000
) -> Batches:
    """Extract the requested excerpts, splitting those with a skewed anchor into single windows."""
    for batch in batches:
        words, excerpts = Words(batch["text"]), batch["wanted"]
        anchor, digest, start, n_windows, copies, is_skewed = (
            field.to_numpy(zero_copy_only=False)
            for field in excerpts.flatten().flatten()
        )
        first_word = words.bounds[excerpts.value_parent_indices().to_numpy()] + start
        n_words = np.where(is_skewed, 1, n_windows) + np.int32(window - 1)
        n_passages = np.where(is_skewed, n_windows, 1)
        excerpt_idx = parent_indices(n_passages)
        shifts = ranges(0, n_passages).astype(np.int32)
        slice_words = words.cutter()
        for offset in range(0, len(excerpt_idx), batch_rows):
            indices = excerpt_idx[offset : offset + batch_rows]
            batch_shifts = shifts[offset : offset + batch_rows]
            yield pa.record_batch(
                {
                    "anchor": anchor[indices],
                    "digest": digest[indices],
                    "shift": batch_shifts,
                    "copies": copies[indices],
                    "crowded": is_skewed[indices],
                    "n_words": n_words[indices],
                    "words": slice_words(
                        first_word[indices] + batch_shifts, n_words[indices]
                    ),
                }
            )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Match a shard's passages against its FM-index and return repeats of ``window`` or more words."""
    words = Words(shard["words"].combine_chunks())
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    # A passage always matches itself, which only counts as a repeat if it represents several copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(symbols, words.bounds).matching_statistics(
        symbols, words.bounds, min_occurrences
    )
    match_starts = np.flatnonzero(
        (lengths >= window) & (np.diff(lengths, prepend=0) >= 0)
    )
    passage_idx = np.searchsorted(words.bounds, match_starts, "right") - 1
    return pa.table(
        {
            "home": shard["home"].take(passage_idx),
            "passage": shard["passage"].take(passage_idx),
            "skipped": (match_starts - words.bounds[passage_idx]).astype(np.int32),
            "length": lengths[match_starts],
        }
    )


@staged
def _recurring_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once."""
    schema = f"anchor bigint, digest bigint, key {KEY_TYPE}, start int, n_windows int"
    excerpts = materialize(
        texts.mapInArrow(partial(_build_excerpts, window=window), schema), "excerpts"
    )
    repeated_anchors = (
        excerpts.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return join_lookup(
        excerpts, materialize(repeated_anchors, "anchors"), ["anchor"], "inner"
    )


def _distinct_passages(
    texts: DataFrame, excerpts: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Deduplicate excerpts and return their words along with the shard key, ``home``."""
    distinct_excerpts = excerpts.groupBy(_EXCERPT_KEYS).agg(
        count("*").alias("copies"),
        F.min(struct("key", "start", "n_windows")).alias("one"),
    )
    distinct_excerpts = materialize(
        distinct_excerpts.select(*_EXCERPT_KEYS, "copies", "one.*"), "distinct"
    )
    skew_flags = distinct_excerpts.groupBy("anchor").agg(
        (count("*") > skew_threshold).alias("crowded")
    )
    fields = "anchor, digest, start, n_windows, copies, crowded IS NOT NULL AS crowded"
    excerpts_by_key = (
        join_lookup(
            distinct_excerpts,
            materialize(skew_flags.filter("crowded"), "crowded"),
            ["anchor"],
        )
        .groupBy("key")
        .agg(expr(f"collect_list(struct({fields})) AS wanted"))
    )
    schema = (
        "anchor bigint, digest bigint, shift int, copies bigint, crowded boolean, n_words int,"
        " words binary"
    )
    return (
        texts.join(excerpts_by_key, "key")
        .mapInArrow(partial(_extract_passages, window=window), schema)
        .withColumn("passage", xxhash64("words"))
        .withColumn("home", expr("if(crowded, passage, anchor)"))
    )


@staged
def _repeats(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return ``repeats``, an array of possibly overlapping word intervals, per affected ``key``."""
    excerpts = _recurring_excerpts(texts, window)
    # An anchor is skewed if its distinct excerpts could fill an eighth of a shard.
    skew_threshold = shard_words // (16 * window)
    passages = materialize(
        _distinct_passages(texts, excerpts, window, skew_threshold), "passages"
    )
    n_words = passages.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(n_words // shard_words + 1, get_shuffle_partitions(texts))
    matches = (
        passages.groupBy("home", "passage", "words")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("shard", pmod(xxhash64("home"), lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            "home bigint, passage bigint, skipped int, length int",
        )
    )
    passage_locations = passages.select("home", "passage", *_EXCERPT_KEYS, "shift")
    matches_by_excerpt = (
        join_lookup(
            passage_locations,
            materialize(matches, "matches"),
            ["home", "passage"],
            "inner",
        )
        .groupBy(_EXCERPT_KEYS)
        .agg(expr("collect_set(struct(shift + skipped AS skipped, length)) AS matches"))
    )
    interval_sql = "struct(start + skipped AS start, start + skipped + length AS end)"
    return (
        join_lookup(
            excerpts, materialize(matches_by_excerpt, "matches"), _EXCERPT_KEYS, "inner"
        )
        .select("key", "start", inline("matches"))
        .groupBy("key")
        .agg(expr(f"collect_set({interval_sql}) AS repeats"))
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the repeated word spans and their trailing whitespace from each text."""
    words = Words(texts)
    first_word = words.bounds[repeats.value_parent_indices().to_numpy()]
    start, end = (
        first_word + bound.to_numpy() for bound in repeats.flatten().flatten()
    )
    removed = np.flatnonzero(_coverage_mask(start, end, len(words.starts)))
    text_idx = np.searchsorted(words.bounds, removed, "right") - 1

    run_starts = np.flatnonzero(
        (np.diff(removed, prepend=-2) > 1) | (removed == words.bounds[text_idx])
    )
    start, end, text_idx = (
        removed[run_starts],
        removed[run_starts] + np.diff(run_starts, append=len(removed)),
        text_idx[run_starts],
    )
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.edges[text_idx + 1]
    )
    retained_bytes = words.data[
        ~_coverage_mask(words.starts[start], byte_ends, len(words.data))
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cumulative_bytes_removed = np.append(0, np.cumsum(byte_ends - words.starts[start]))[
        span_offsets
    ]
    span_bounds = [
        (bound - words.bounds[text_idx]).astype(np.int32) for bound in (start, end)
    ]
    return pa.StructArray.from_arrays(
        [
            from_byte_buffer(
                retained_bytes, words.edges - cumulative_bytes_removed
            ).cast(pa.string()),
            words.counts,
            np.diff(np.searchsorted(removed, words.bounds)),
            to_list_array(
                pa.StructArray.from_arrays(span_bounds, ["start", "end"]), span_offsets
            ),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 500_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns each row with its remaining text, its original ``n_words``, ``n_removed``, and the
    ``removed`` word intervals (0-based, end-exclusive). These overwrite existing columns of the same
    names. Words are matched exactly, against the original input. All occurrences are removed,
    including repeats within a document. ``shard_words`` controls the index size per task and does
    not affect the result.

    Texts without repeats are preserved byte for byte; null texts stay null and have zero words.
    Every row is a separate document, even if its id is null or duplicated, so all windows of a
    duplicate row count as repeats. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    repeats = _repeats(select_keyed_texts(docs, id_col, text_col), window, shard_words)
    text = col("row")[text_col]
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    remove_spans_udf = arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    cleaned = (
        pack_columns(docs, row_key(id_col, text_col))
        .join(repeats, "key", "left")
        .select("row", remove_spans_udf(text, "repeats").alias("cut"))
    )
    stats_cols = {
        name: col(f"cut.{name}") for name in ("n_words", "n_removed", "removed")
    }
    return unpack_columns(
        cleaned, {text_col: when(text.isNotNull(), col("cut.text")), **stats_cols}
    )
