"""Tokenize documents and pack them into training sequences, splitting only when necessary.

Pieces of equal length are interchangeable, so the whole corpus is solved as one bin-packing problem
over its length histogram (see ``bin_packing``). Pieces are then numbered in order of length, and
each number maps to one slot in the plan. The result does not depend on the partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    when,
)

from wakeledger.llm.bin_packing import plan_bins
from wakeledger.llm.ordering import with_running_totals
from wakeledger.llm.tables import (
    column,
    limit_arrow_batch_size,
    integer_id,
    pack_columns,
    unpack_columns,
)
from wakeledger.llm.vocabularies import JsonVocabulary, Vocabulary
from wakeledger.llm.words import (
    lengths_to_offsets,
    from_byte_buffer,
    parent_indices,
    ranges,
    to_byte_buffer,
)
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]


def _pieces(
    batches: Batches, vocabulary: Vocabulary, length: int, end_id: int
) -> Batches:
    encode = vocabulary.encoder()
    for batch in batches:
        ids = encode(*to_byte_buffer(batch["text"]))
        offsets = ids.offsets.to_numpy().astype(np.int64)
        tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )

        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // length)
        doc_idx = parent_indices(n_pieces)
        piece_idx = ranges(0, n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * length
        start = np.maximum(end - length, 0)
        payload = from_byte_buffer(
            tokens.view(np.uint8), 4 * lengths_to_offsets(end - start)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": payload.cast(pa.binary()),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize with a ``tokenizers`` file, append ``end_id``, and split texts over ``length``.

    Returns ``doc_id``, a 0-based ``piece``, its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32 values. Only a document's first piece can be under full length.

    A null or empty text yields only ``end_id``. Every row is a document, even if its id is null or
    duplicated. Extra columns are ignored, and empty input gives empty output.
    """
    texts = limit_arrow_batch_size(docs).select(
        integer_id(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    return texts.mapInArrow(
        partial(
            _pieces, vocabulary=JsonVocabulary(tokenizer), length=length, end_id=end_id
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _plan_assignments(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Map ranges of piece indices to ranges of sequences, with the piece count per sequence."""
    next_index = lengths_to_offsets(counts).tolist()
    next_sequence = 0
    assignments = []
    for pattern, n_bins in sorted(plan_bins(counts).items(), reverse=True):
        offset = 0
        for size, n_per_bin in pattern:
            first = next_index[size]
            next_index[size] += n_bins * n_per_bin
            assignments.append(
                (size, first, next_index[size], n_per_bin, next_sequence, offset)
            )
            offset += size * n_per_bin
        next_sequence += n_bins
    return assignments


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces have a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Equal lengths are ordered by ``doc_id`` and ``piece``, and
    duplicate rows each get their own slot. Extra columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input gives empty output.

    The data collected and broadcast is bounded by ``capacity``: one count and a few patterns per
    length.
    """
    sort_cols = (
        col("length").cast("long").alias("length"),
        col("doc_id"),
        col("piece"),
    )
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize(pack_columns(pieces, *sort_cols, row_id), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces are not from 1 to {capacity} tokens long")
        counts[length] = count

    plan_cols = ("length", "first", "until", "times", "first_sequence", "first_offset")
    plan = pa.table(
        list(
            np.array(_plan_assignments(counts), np.int64).reshape(-1, len(plan_cols)).T
        ),
        plan_cols,
    )
    numbered, _ = with_running_totals(
        rows.drop("row"), ["length", "doc_id", "piece", "serial"]
    )
    assignments = (
        numbered.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter("before >= first AND before < until")
        .selectExpr(
            "serial",
            "first_sequence + (before - first) div times AS sequence_id",
            "first_offset + (before - first) % times * length AS offset",
        )
    )
    new_cols = {name: col(name) for name in ("sequence_id", "offset")}
    return unpack_columns(rows.join(assignments, "serial"), new_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and ``documents``.

    ``documents`` lists each piece's ``offset``, ``length`` and ``doc_id``, for attention masks.
    """
    parts = expr(
        "sort_array(collect_list(struct(offset, length, doc_id, ids))) AS parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id)) AS documents",
        )
    )
