"""Harmonic bin packing of token sequences (Lee and Lee, 1985), with no global view of the corpus.

A piece is in size class ``k`` if it is longer than ``1 / (k + 1)`` of the capacity and at most
``1 / k``, so any ``k`` pieces of that class fit into one sequence. Each task keeps one open
sequence per class and closes it at its ``k``-th piece, without shuffling those pieces. Only the
pieces left over at the end, less than one sequence per class and task, are repartitioned and packed
again.

With arbitrary piece lengths, a class can waste up to half of the capacity. Documents are therefore
split into pieces whose lengths are near the upper bound of their class.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    repeat,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from wakeledger.llm.tables import (
    column,
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
)
from wakeledger.llm.vocabularies import Vocabulary
from wakeledger.llm.words import (
    lengths_to_offsets,
    from_byte_buffer,
    parent_indices,
    ranges,
    to_byte_buffer,
)
from wakeledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Fan-in per level: one task repacks the worst-case leftovers of about this many tasks.
POOLED_WORKERS = 64

# Bit fields of a sequence id, from low to high: index within the partition, partition id, level.
_WORKER_SHIFT, _LEVEL_SHIFT = 28, 56


def plan_piece_lengths(capacity: int, slack: float) -> list[list[int]]:
    """Return the piece lengths to split each length below ``capacity`` into, longest first.

    A piece length is allowed if a sequence of such pieces leaves at most a ``slack`` fraction of
    its capacity unused. Always taking the longest allowed piece corresponds to the greedy expansion
    of a fraction into unit fractions.
    """
    splits, longest = [[]], 1
    for length in range(1, capacity):
        if capacity % length <= slack * capacity:
            longest = length
        splits.append([longest, *splits[length - longest]])
    return splits


def _split_batches(
    batches: Batches, vocabulary: Vocabulary, capacity: int, end_id: int, slack: float
) -> Batches:
    encode = vocabulary.encoder()
    splits = pa.array(plan_piece_lengths(capacity, slack), pa.list_(pa.int64()))
    for batch in batches:
        token_ids = encode(*to_byte_buffer(batch["text"]))
        doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
        stream = np.insert(token_ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )

        n_tokens = np.diff(doc_offsets) + 1
        n_full = n_tokens // capacity
        tail_splits = splits.take(n_tokens % capacity)
        n_partial = tail_splits.value_lengths().to_numpy()
        lengths = np.insert(
            tail_splits.flatten(),
            np.repeat(lengths_to_offsets(n_partial)[:-1], n_full),
            capacity,
        )
        doc_idx = parent_indices(n_full + n_partial)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_offsets[:-1] - lengths_to_offsets(n_tokens)[doc_idx],
                "length": lengths,
                "ids": from_byte_buffer(stream.view(np.uint8), 4 * piece_offsets).cast(
                    pa.binary()
                ),
                "doc_tokens": n_tokens[doc_idx],
            }
        )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    slack: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full sequences and shorter pieces.

    Returns ``doc_id``, the piece's ``start`` in its document, its ``length``, its ``ids`` as
    little-endian uint32 values, and ``doc_tokens``. Remainders are split by ``plan_piece_lengths``,
    so padding is at most a ``slack`` fraction of any closed sequence. With ``slack >= 0.5``, only
    documents longer than ``capacity`` are split.

    A null or empty text yields only ``end_id``. Every row is a separate document, even if its id is
    null or duplicated, and ids may be of any type. Other columns are ignored, and empty input
    yields an empty DataFrame.
    """
    if capacity < 1 or slack < 0:
        raise ValueError(
            "a sequence holds at least one token, and the slack is not negative"
        )
    texts = limit_arrow_batch_size(docs).select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    return texts.mapInArrow(
        partial(
            _split_batches,
            vocabulary=vocabulary,
            capacity=capacity,
            end_id=end_id,
            slack=slack,
        ),
        f"doc_id {dict(texts.dtypes)['doc_id']}, start bigint, length bigint, ids binary,"
        " doc_tokens bigint",
    )


def _assign_sequences(
    pieces: pa.RecordBatch, is_start: np.ndarray, first_id: int
) -> pa.RecordBatch:
    """Add ``sequence_id`` and ``offset`` to pieces that are ordered by sequence.

    ``is_start`` marks the first piece of each sequence.
    """
    sequence_idx = np.cumsum(is_start) - 1
    offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    assigned = pieces.append_column("sequence_id", pa.array(first_id + sequence_idx))
    return assigned.append_column(
        "offset", pa.array(offsets - offsets[is_start][sequence_idx])
    )


def _pack_first_fit(
    pieces: pa.RecordBatch, capacity: int, first_id: int
) -> pa.RecordBatch:
    """Pack the final leftover pieces with first-fit, regardless of size class."""
    free_space = np.full(len(pieces), capacity)
    sequences = np.zeros(len(pieces), np.int64)
    for i, length in enumerate(pieces["length"].to_pylist()):
        sequences[i] = np.argmax(free_space >= length)
        free_space[sequences[i]] -= length
    order = np.argsort(sequences, kind="stable")
    return _assign_sequences(
        pieces.take(order), np.diff(sequences[order], prepend=-1) > 0, first_id
    )


def _pack_partition(
    batches: Batches, capacity: int, level: int, is_last: bool
) -> Batches:
    """Pack the pieces of one partition by size class.

    Leftover pieces are emitted last with a null ``sequence_id`` and ``offset``, or packed with
    first-fit if ``is_last`` is set.
    """
    next_id = level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _WORKER_SHIFT
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        classes = capacity // pieces["length"].to_numpy()
        order = np.argsort(classes, kind="stable")
        class_counts = np.bincount(classes)
        classes = classes[order]
        rank_in_class = ranges(0, class_counts)
        is_closed = rank_in_class // classes < class_counts[classes] // classes
        is_start = (rank_in_class % classes == 0)[is_closed]
        yield _assign_sequences(pieces.take(order[is_closed]), is_start, next_id)
        next_id = next_id + int(is_start.sum())
        pending = [pieces.take(order[~is_closed])]
    for pieces in pending:
        nulls = pa.nulls(len(pieces), pa.int64())
        unassigned = pieces.append_column("sequence_id", nulls).append_column(
            "offset", nulls
        )
        yield _pack_first_fit(pieces, capacity, next_id) if is_last else unassigned


def pack_by_class(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A ``length`` outside 1 to ``capacity`` fails the job. Duplicate rows are packed separately.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    Empty input yields an empty DataFrame.

    Which pieces share a sequence depends on the input partitioning. The result is materialized,
    with each sequence's pieces adjacent, so losing an executor cannot change it.
    """
    length = col("length").cast("long")
    length_error = raise_error(f"a piece is not from 1 to {capacity} tokens long")
    validated_length = when(length.between(1, capacity), length).otherwise(length_error)
    pending = pack_columns(
        limit_arrow_batch_size(pieces), validated_length.alias("length")
    )
    schema = StructType(list(pending.schema.toNullable()))
    schema = schema.add("sequence_id", "long").add("offset", "long")
    n_classes = len({capacity // length for length in range(1, capacity + 1)})

    assigned_dfs, n_partitions = [], None
    while n_partitions != 0:
        pack = partial(
            _pack_partition,
            capacity=capacity,
            level=len(assigned_dfs),
            is_last=n_partitions == 1,
        )
        observation = Observation()
        leftover_tokens = expr("sum(if(offset IS NULL, length, 0)) AS n_left")
        packed = materialize(
            pending.mapInArrow(pack, schema).observe(observation, leftover_tokens),
            "sequences",
        )
        assigned_dfs.append(packed.filter("offset IS NOT NULL"))
        n_partitions = math.ceil(
            (observation.get["n_left"] or 0) / (POOLED_WORKERS * n_classes * capacity)
        )
        pending = (
            packed.filter("offset IS NULL")
            .select("row", "length")
            .repartition(n_partitions or 1)
        )
    new_columns = {name: col(name) for name in ("sequence_id", "offset")}
    return unpack_columns(reduce(DataFrame.union, assigned_dfs), new_columns)


def with_padding(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Pad the ``ids`` from ``packing.assemble_sequences`` to ``capacity`` with ``pad_id``.

    Adds the unpadded length as ``n_tokens``. A sequence whose length is a power of two is left
    unpadded, to be batched with others of that length. Null ids are treated as empty, and a
    sequence longer than ``capacity`` fails the job. Other columns and duplicate rows are preserved,
    and empty input yields an empty DataFrame.
    """
    token_ids = coalesce("ids", lit(b""))
    n_tokens = (F.length(token_ids) / 4).cast("int")
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), capacity - n_tokens)
    )
    padded = (
        when(
            n_tokens > capacity,
            raise_error(f"a sequence is over {capacity} tokens long"),
        )
        .when(bit_count(n_tokens) == 1, token_ids)
        .otherwise(concat(token_ids, padding))
    )
    return sequences.withColumns({"ids": padded, "n_tokens": n_tokens})
