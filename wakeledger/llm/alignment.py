"""Align two tokenizations of the same text for cross-tokenizer distillation.

A *shared boundary* is a byte offset where a token ends in both tokenizations. The tokens between
two adjacent shared boundaries form a *group*, whose two sides decode to the same bytes. A *link* is
a pair of tokens with overlapping byte ranges. An id pair that is linked in many documents is a good
translation of its first id.

Shared boundaries are found by divide and conquer. Each interval is split recursively at a shared
boundary near its midpoint, found by binary search over the second tokenizer's end offsets. An
interval that cannot be split is a group. Splitting is vectorized over all intervals at the same
depth in a batch of texts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from wakeledger.llm.tables import column, limit_arrow_batch_size, staged, unpack_columns
from wakeledger.llm.vocabularies import Vocabulary
from wakeledger.llm.words import (
    lengths_to_offsets,
    from_byte_buffer,
    to_list_array,
    parent_indices,
    slice_by_bytes,
    ranges,
    to_byte_buffer,
)
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Maximum number of id pairs to broadcast (about 60 MB).
MAX_FREQUENT_PAIRS = 1_000_000

# Separator after an id: within a side, between the two sides, between groups and at the end.
_SEPARATORS = (",", "|", ";", "")
_ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, groups string,"
    " links array<struct<a_id: int, b_id: int, times: int>>"
)


class Tokens:
    """Flattened tokens of a batch: token ``ids``, byte offset ``ends`` and per-text ``bounds``."""

    def __init__(self, ids: pa.ListArray, surfaces: pa.Array):
        self.ids = ids.flatten().to_numpy().astype(np.int32)
        self.bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
        data, offsets = to_byte_buffer(surfaces.take(self.ids))
        self.ends, self.spelled = offsets[1:], from_byte_buffer(
            data, offsets[self.bounds]
        )

    def keep(self, text_mask: np.ndarray) -> None:
        """Drop all tokens of the texts where ``text_mask`` is false."""
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        self.ids, self.ends = self.ids[token_mask], np.cumsum(
            np.diff(self.ends, prepend=0)[token_mask]
        )
        self.bounds = lengths_to_offsets(counts * text_mask)


def _find_middle_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the index of an A token ending on a shared boundary near each range's midpoint.

    The index is -1 for a range with no shared boundary.
    """
    boundaries = np.full(len(low), -1)
    pending = np.arange(len(low))
    radius = 0
    while len(pending):
        middle = (low + high) >> 1
        first = np.maximum(middle - radius, low)
        n_candidates = np.minimum(middle + radius + 1, high) - first
        candidates = ranges(first, n_candidates)
        ends = a_ends[candidates]
        is_shared = b_ends[np.searchsorted(b_ends, ends)] == ends
        boundaries[np.repeat(pending, n_candidates)[is_shared]] = candidates[is_shared]
        retry = np.flatnonzero((boundaries[pending] < 0) & (n_candidates < high - low))
        pending = pending[retry]
        low = low[retry]
        high = high[retry]
        radius = 2 * radius + 1
    return boundaries


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> np.ndarray:
    """Flag the A tokens that end a group. Both tokenizers must end each text at the same byte."""
    is_boundary = np.zeros(len(a_ends), bool)
    # An interval is represented by the tokens that end strictly inside it: all but its last.
    low, high = a_bounds[:-1], a_bounds[1:] - 1
    is_boundary[high[low <= high]] = True
    while (active := low < high).any():
        low, high = low[active], high[active]
        split = _find_middle_boundary(a_ends, b_ends, low, high)
        low, split, high = (values[split >= 0] for values in (low, split, high))
        is_boundary[split] = True
        low, high = (
            np.column_stack([low, split + 1]).ravel(),
            np.column_stack([split, high]).ravel(),
        )
    return is_boundary


def _format_groups(
    a: Tokens, b: Tokens, a_cuts: np.ndarray, b_cuts: np.ndarray, id_strings: pa.Array
):
    """Serialize each text's groups using ``id_strings``, a lookup of id-plus-separator strings."""
    a_sizes = np.diff(a_cuts, prepend=0)
    b_sizes = np.diff(b_cuts, prepend=0)
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    codes[np.arange(len(a.ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a.ids * len(
        _SEPARATORS
    )
    codes[np.arange(len(b.ids)) + np.repeat(a_cuts, b_sizes)] = b.ids * len(_SEPARATORS)
    bounds = a.bounds + b.bounds
    codes[a_cuts + b_cuts - b_sizes - 1] += 1
    codes[a_cuts + b_cuts - 1] += 2
    codes[bounds[1:][np.diff(bounds) > 0] - 1] += 1
    data, offsets = to_byte_buffer(id_strings.take(codes))
    return from_byte_buffer(data, offsets[bounds]).cast(pa.string())


def _build_links(
    a: Tokens, b: Tokens, is_boundary: np.ndarray, b_last: np.ndarray, id_bits: int
):
    """Count each text's linked id pairs, given the last B token that each A token overlaps."""
    b_first = np.append(0, b_last + is_boundary)[:-1]
    n_linked = b_last - b_first + 1
    a_keys = (parent_indices(np.diff(a.bounds)) << id_bits | a.ids) << id_bits
    keys = np.sort(np.repeat(a_keys, n_linked) | b.ids[ranges(b_first, n_linked)])
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts, keys, mask = (
        np.diff(run_starts, append=len(keys)),
        keys[run_starts],
        (1 << id_bits) - 1,
    )
    fields = [
        values.astype(np.int32)
        for values in (keys >> id_bits & mask, keys & mask, counts)
    ]
    bounds = np.searchsorted(keys, np.arange(len(a.bounds)) << 2 * id_bits)
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["a_id", "b_id", "times"]), bounds
    )


def _build_alignment_columns(
    a: Tokens, b: Tokens, id_strings: pa.Array, id_bits: int
) -> dict[str, pa.Array]:
    is_boundary = find_shared_boundaries(a.ends, b.ends, a.bounds)
    b_last = np.searchsorted(b.ends, a.ends)
    a_cuts = np.flatnonzero(is_boundary) + 1
    b_cuts = b_last[is_boundary] + 1
    bounds = np.searchsorted(a_cuts, a.bounds, side="right")
    text_indices = parent_indices(np.diff(bounds))
    return {
        "a_ids": to_list_array(a.ids, a.bounds),
        "b_ids": to_list_array(b.ids, b.bounds),
        "a_cuts": to_list_array(
            (a_cuts - a.bounds[text_indices]).astype(np.int32), bounds
        ),
        "b_cuts": to_list_array(
            (b_cuts - b.bounds[text_indices]).astype(np.int32), bounds
        ),
        "groups": _format_groups(a, b, a_cuts, b_cuts, id_strings),
        "links": _build_links(a, b, is_boundary, b_last, id_bits),
    }


def _align_batches(
    batches: Batches, sides: Sequence[tuple[Vocabulary, pa.Array]]
) -> Batches:
    encoders = [(vocabulary.encoder(), surfaces) for vocabulary, surfaces in sides]
    n_ids = max(len(surfaces) for _, surfaces in sides)
    formatted = (
        f"{token_id}{separator}"
        for token_id in range(n_ids)
        for separator in _SEPARATORS
    )
    id_strings = pa.array(formatted, pa.large_binary())
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        non_empty = np.diff(offsets) > 0
        data, offsets = np.insert(
            data, offsets[:-1][non_empty], 32
        ), offsets + lengths_to_offsets(non_empty)
        encoded = [(encode(data, offsets), surfaces) for encode, surfaces in encoders]
        for chunk in slice_by_bytes(prefixed := from_byte_buffer(data, offsets)):
            a, b = (Tokens(ids[chunk], surfaces) for ids, surfaces in encoded)
            is_lossless = np.array(
                pc.and_(
                    *(pc.equal(tokens.spelled, prefixed[chunk]) for tokens in (a, b))
                )
            )
            if not is_lossless.all():
                a.keep(is_lossless)
                b.keep(is_lossless)
            columns = _build_alignment_columns(a, b, id_strings, n_ids.bit_length())
            yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each space-prefixed text with two vocabularies and align the tokens without a shuffle.

    Returns ``doc_id``; ``a_ids`` and ``b_ids``; ``a_cuts`` and ``b_cuts``, the cumulative token
    count at the end of each group; ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``; and ``links``,
    the distinct overlapping ``a_id`` and ``b_id`` pairs with their occurrence count, ``times``.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte
    for byte. Every row is treated as a document, even if its id is null or duplicated, and ids may
    be of any type. Extra columns are ignored, and empty input produces empty output.
    """
    texts = limit_arrow_batch_size(docs).select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    sides = [(vocabulary, vocabulary.surfaces()) for vocabulary in (a, b)]
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {_ALIGNMENT_SCHEMA}"
    return texts.mapInArrow(partial(_align_batches, sides=sides), schema)


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Build the translation table of linked ``a_id`` and ``b_id`` pairs with their ``n_documents``.

    ``is_best`` flags the pairs with the highest document frequency for their ``a_id``. Counts are
    partially aggregated before the shuffle, and each id has at most one row per entry of the other
    vocabulary.
    """
    counts = aligned.select(inline("links")).groupBy("a_id", "b_id").count()
    is_best = col("count") == F.max("count").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", is_best).withColumnRenamed(
        "count", "n_documents"
    )


def _frequent_pair_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``max_pairs`` pairs meet."""
    n_pairs = 0
    for n_bits, n in sorted(
        counts.groupBy(length(F.bin("n_documents"))).count().collect()
    )[::-1]:
        n_pairs += n
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


@staged
def score_links(
    aligned: DataFrame, common_pairs: int = MAX_FREQUENT_PAIRS
) -> DataFrame:
    """Replace the ``links`` column of aligned rows with scores based on corpus-wide frequency.

    Adds ``n_links``, ``n_best`` (links whose pair ``is_best``) and ``count_sum`` (the sum of
    ``n_documents`` over the links), all 0 for a row without links. Other columns are preserved, or
    overwritten if they have one of these names.

    Up to ``common_pairs`` of the most frequent pairs are broadcast, which resolves nearly every
    link map-side. Only links of the remaining pairs are shuffled, and none can be a hot key.
    """
    passthrough = struct(*(column(name) for name in aligned.columns if name != "links"))
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize(
        aligned.select(passthrough.alias("row"), row_id, "links"), "aligned"
    )
    pair_key = "shiftleft(bigint(a_id), 32) + b_id AS pair"
    counts = materialize(
        count_token_pairs(rows).selectExpr(pair_key, "n_documents", "is_best"), "pairs"
    )
    is_frequent = col("n_documents") >= _frequent_pair_threshold(counts, common_pairs)

    # Aggregate each row's resolved links under a per-row placeholder key that matches no pair.
    partial_scores = (
        rows.select("serial", inline("links"))
        .selectExpr("serial", pair_key, "bigint(times) AS times")
        .join(broadcast(counts.filter(is_frequent)), "pair", "left")
        .groupBy("serial", expr("if(n_documents IS NULL, pair, ~serial) AS pair"))
        .agg(
            expr("sum(times) AS times"),
            expr("sum(times * int(is_best)) AS n_best"),
            expr("sum(times * n_documents) AS count_sum"),
        )
    )
    scores = (
        partial_scores.join(counts.filter(~is_frequent), "pair", "left")
        .groupBy("serial")
        .agg(
            expr("sum(times) AS n_links"),
            expr("sum(nvl(n_best, times * int(is_best))) AS n_best"),
            expr("sum(nvl(count_sum, times * n_documents)) AS count_sum"),
        )
    )
    score_cols = {name: coalesce(name, lit(0)) for name in scores.columns[1:]}
    return unpack_columns(
        rows.select("row", "serial").join(scores, "serial", "left"), score_cols
    )
