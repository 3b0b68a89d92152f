"""Read byte ranges of large binary files on any file system that Spark supports.

Spark reads a binary file in a single task, but splits a text file across tasks and preserves the
raw bytes of each line. Files are therefore read as text, using a delimiter (``mark``) that occurs
often in their format. Each task rejoins its lines and splits them into chunks, whose file offsets
are derived from the cumulative sizes of the tasks' blocks. Ranges are then fetched with a join.
"""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wakeledger.operators.scaling import split_by_bloom_filter
from wakeledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads stored rows in batches of 4,096, which is 64 MB at this chunk size.
PIECE_BYTES = 16 << 10

_CHUNKS_PER_BATCH = 256
_BLOCK = ["file", "file_size", "block"]
_RANGE = ["file", "start", "end"]
_CHUNK_SCHEMA = "file string, file_size bigint, block bigint, at bigint, n_bytes bigint, data binary"


class ByteRangeFile:
    """File-like view of a fetched range. Reads use absolute offsets and must start in the range."""

    def __init__(self, file_size: int, chunks: list[dict]):
        chunks = sorted(chunks, key=itemgetter("at"))
        self._size = file_size
        self._start = chunks[0]["at"] if chunks else 0
        self._data = b"".join(chunk["data"] for chunk in chunks)

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, at: int) -> bytes:
        return self._data[at - self._start : min(at + length, self._size) - self._start]


def _rejoin_lines(lines: Iterable[bytes], mark: bytes) -> Iterator[bytes]:
    buffer = bytearray()
    for line in lines:
        buffer += line + mark
        while len(buffer) > PIECE_BYTES:
            yield bytes(buffer[:PIECE_BYTES])
            del buffer[:PIECE_BYTES]
    yield bytes(buffer)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], mark: bytes
) -> Iterator[pa.RecordBatch]:
    """Split each block into chunks, with ``at`` as the chunk's offset within the block."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for block_key, block_rows in groupby(rows, itemgetter(*_BLOCK)):
        chunks = enumerate(_rejoin_lines((row["line"] for row in block_rows), mark))
        chunk_rows = (
            (*block_key, index * PIECE_BYTES, len(data), data) for index, data in chunks
        )
        while batch_rows := list(islice(chunk_rows, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), [*_BLOCK, "at", "n_bytes", "data"]
            )


def _compute_block_offsets(chunks: DataFrame, mark: bytes) -> DataFrame:
    """Compute each block's file offset (``origin``), validating that blocks sum to the file size.

    The text reader strips a leading byte-order mark, and the last line may have had no delimiter.
    """
    preceding_bytes = "sum(n_bytes) OVER (PARTITION BY file ORDER BY block) - n_bytes"
    is_complete = f"n_read + n_dropped - file_size IN (0, {len(mark)})"
    error_sql = (
        "raise_error(printf('read %d of the %d bytes of %s', n_read, file_size, file))"
    )
    return (
        chunks.groupBy(_BLOCK)
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .withColumn("n_read", expr("sum(n_bytes) OVER (PARTITION BY file)"))
        .withColumn("n_dropped", expr(f"if(n_read < file_size, {len(BOM_UTF8)}, 0)"))
        .selectExpr(
            *_BLOCK,
            f"if({is_complete}, n_dropped + {preceding_bytes}, {error_sql}) AS origin",
        )
    )


class ChunkedFiles:
    """Files matching a glob pattern, read once in parallel and stored as chunks in scratch storage.

    The delimiter ``mark`` must be one ASCII character or two distinct ones. A task buffers all
    bytes between two delimiters, which averages 64 kB in compressed data.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str, mark: str):
        lines = spark.read.text(
            folder, lineSep=mark, pathGlobFilter=pattern
        ).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "binary(value) AS line",
        )
        chunks = materialize(
            lines.mapInArrow(
                partial(_split_into_chunks, mark=mark.encode()), _CHUNK_SCHEMA
            ),
            "pieces",
        )
        blocks = materialize(_compute_block_offsets(chunks, mark.encode()), "blocks")
        self._files = blocks.filter("block = 0")
        bom_chunks = self._files.filter("origin > 0").select(
            "file", "block", lit(BOM_UTF8)
        )
        chunks_with_offsets = chunks.join(blocks, _BLOCK).selectExpr(
            "file", "origin + at AS at", "data"
        )
        self._pieces = chunks_with_offsets.union(bom_chunks).withColumn(
            "page", expr(f"at div {PIECE_BYTES}")
        )

    def fetch(self, ranges: DataFrame, n_tasks: int) -> DataFrame:
        """Add the ``ByteRangeFile`` inputs to rows of ``file``, ``start`` and exclusive ``end``.

        Ranges may overlap, repeat or lie past the end of the file, but each must fit in one row.
        They are split into ``n_tasks`` partitions, and the outer join prevents their bytes from
        being broadcast. A Bloom filter drops most unneeded chunks before the shuffle.
        """
        first_page, last_page = (
            f"greatest(least({offset}, file_size), 0) div {PIECE_BYTES}"
            for offset in (f"start - {PIECE_BYTES}", "end")
        )
        distinct_ranges = ranges.select(_RANGE).repartition(n_tasks, *_RANGE).distinct()
        page = expr(f"explode(sequence({first_page}, {last_page}))")
        pages = distinct_ranges.join(self._files, "file").withColumn("page", page)
        _, candidate_chunks = split_by_bloom_filter(
            self._pieces, pages, ["file", "page"]
        )
        fetched_ranges = (
            pages.join(candidate_chunks, ["file", "page"], "left")
            .repartition(n_tasks, *_RANGE)
            .groupBy(_RANGE)
            .agg(
                F.max("file_size").alias("file_size"),
                expr(
                    "collect_list(struct(at, data)) FILTER (WHERE at IS NOT NULL) AS pieces"
                ),
            )
        )
        return ranges.join(fetched_ranges, _RANGE, "right")
