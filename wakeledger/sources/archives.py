"""Read and write ZIP archives of ``<kind>/<id>.json`` files, the life-cycle data exchange format.

Archives of any size are read in parallel. The central directory is read in blocks into a DataFrame
of members, which is filtered and partitioned by offset. Each task then fetches only the byte ranges
of the members in its partition.
"""

import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    try_url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeledger.sources.byte_ranges import ByteRangeFile, ChunkedFiles
from wakeledger.sources.document_schemas import SCHEMA_MARKER_NAME, SCHEMA_MARKER_TEXT
from wakeledger.sources.documents import to_arrow_uri, document_path
from wakeledger.sources.scratch import materialize
from wakeledger.sources.zip_ranges import (
    MAX_MEMBER_BYTES,
    MAX_ENTRY_BYTES,
    MAX_HEADER_BYTES,
    MAX_TAIL_BYTES,
    READ_AHEAD_BYTES,
    CentralDirectory,
    Member,
    ZipMemberReader,
    find_central_directory,
    read_central_directory_block,
    walk_directory,
)
from wakeledger.vocabulary import ENTITY_KINDS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The writer rolls over to a new archive when either limit is reached.
DOCUMENTS_PER_ARCHIVE = 50_000
BYTES_PER_ARCHIVE = 256 << 20

# Split size: contiguous bytes of central directory or compressed members assigned to one task.
RANGE_BYTES = READ_AHEAD_BYTES

# The glob pattern for archives, and the signature prefix of every ZIP record.
_PATTERN, _RECORD_MARK = "*.zip", "PK"

_BATCH_ROWS, _BATCH_BYTES = 10_000, 8 << 20
_ARCHIVE_COLUMNS = ["archive", "exported_at"]
_DIRECTORY_SCHEMA = ", ".join(f"{name} bigint" for name in CentralDirectory._fields)
_MEMBER_SCHEMA = ", ".join(
    ["path string", *(f"{name} bigint" for name in Member._fields[1:])]
)
_TEXT_SCHEMA = "path string, doc_json string, damage string"

File = pa.NativeFile | ByteRangeFile
ArchiveProcessor = Callable[[File, Iterable[dict]], Iterable[tuple]]
ArchiveWorkItem = tuple[tuple, File, Iterable[dict]]


def write_archives(
    documents: DataFrame,
    folder: str,
    label: str,
    per_archive: int = DOCUMENTS_PER_ARCHIVE,
    archive_bytes: int = BYTES_PER_ARCHIVE,
) -> None:
    """Write rows of ``kind``, ``entity_id`` and ``doc_json`` to ``<label>-*.zip`` archives.

    Each task streams its partition into archives that include the schema marker, rolling over
    after ``per_archive`` documents or ``archive_bytes``. Archives are named after the partition and
    renamed into place, so a retried task overwrites its earlier output.
    """
    target_uri = to_arrow_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        fs.create_dir(root)
        entries = (
            entry
            for batch in batches
            for entry in zip(batch["path"], batch["doc_json"])
        )
        for archive_index, first_entry in enumerate(entries):
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with (
                fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream,
                zipfile.ZipFile(
                    stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
                ) as archive,
            ):
                archive.writestr(SCHEMA_MARKER_NAME, SCHEMA_MARKER_TEXT)
                for count, (path, text) in enumerate(chain([first_entry], entries), 1):
                    archive.writestr(path.as_py(), text.as_buffer().to_pybytes())
                    if count >= per_archive or stream.tell() >= archive_bytes:
                        break
            name = (
                f"{label}-{TaskContext.get().partitionId():05d}-{archive_index:04d}.zip"
            )
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"archive": [name]})

    document_files = documents.select(document_path().alias("path"), "doc_json")
    document_files.mapInArrow(write_partition, "archive string").write.format(
        "noop"
    ).mode("append").save()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, str))
        if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema)


def _iter_opened_archives(rows: Iterator[dict], uri: str) -> Iterator[ArchiveWorkItem]:
    """Group a partition's rows by archive and open each archive once."""
    fs, root = FileSystem.from_uri(uri)
    for archive_key, archive_rows in groupby(rows, itemgetter(*_ARCHIVE_COLUMNS)):
        with fs.open_input_file(f"{root}/{archive_key[0]}") as file:
            yield archive_key, file, archive_rows


def _iter_fetched_ranges(ranges: Iterator[dict]) -> Iterator[ArchiveWorkItem]:
    for row in ranges:
        range_file = ByteRangeFile(row["file_size"], row["pieces"])
        yield (row["file"], row["exported_at"]), range_file, row["rows"]


def _get_num_tasks(spark: SparkSession) -> int:
    """Return the task count for DataFrames that look small but reference many bytes per row."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def _filter_document_members(members: DataFrame) -> DataFrame:
    """Keep members matching ``<kind>/<id>.json`` at any depth, and add kind and ID columns."""
    parts = (
        regexp_extract("path", r"([^/\\]*)[/\\]([^/\\]*)\.json\z", n) for n in (1, 2)
    )
    kind, stem = parts
    entity_cols = {"entity_id": coalesce(try_url_decode(stem), stem), "kind": kind}
    return members.withColumns(entity_cols).where(col("kind").isin(*ENTITY_KINDS))


def _read_member_texts(file: File, members: Iterable[Member]) -> Iterator[tuple]:
    reader = ZipMemberReader(file)
    for member in members:
        try:
            yield member.path, reader.content(member).decode(
                "utf-8-sig", "replace"
            ), None
        except zipfile.BadZipFile as error:
            yield member.path, None, str(error)


def _supports_range_reads(spark: SparkSession, folder: str) -> bool:
    try:
        FileSystem.from_uri(to_arrow_uri(spark, folder))
    except (pa.ArrowException, OSError):
        return False
    return True


class Archives:
    """Reader for a folder of ZIP archives. The split size, ``range_bytes``, never affects results.

    If PyArrow supports the file system, tasks read their byte ranges directly. Otherwise, Spark
    first reads the files in full, also in parallel, and joins each range to the chunks it needs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
    ):
        self._spark = spark
        self._folder = folder
        self._range_bytes = range_bytes
        can_read_ranges = _supports_range_reads(spark, folder)
        self._pieces = (
            None
            if can_read_ranges
            else ChunkedFiles(spark, folder, _PATTERN, _RECORD_MARK)
        )

    def _apply(
        self,
        processor: ArchiveProcessor,
        rows: DataFrame,
        start_sql: str,
        end_sql: str,
        output_ddl: str,
    ) -> DataFrame:
        """Apply ``processor``, which may read bytes ``start_sql`` to ``end_sql`` for each row."""
        folder = self._folder
        n_tasks = _get_num_tasks(self._spark)
        schema = StructType.fromDDL(
            f"archive string, exported_at timestamp, {output_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)
        rows = rows.selectExpr(f"greatest({start_sql}, 0) AS position", "*")
        split_index = expr(f"position div {self._range_bytes}")
        if self._pieces is None:
            iter_work_items = partial(
                _iter_opened_archives, uri=to_arrow_uri(self._spark, folder)
            )
            partition_id = pmod(F.hash("archive") + split_index, lit(n_tasks)).cast(
                "int"
            )
            rows = rows.repartitionById(n_tasks, partition_id).sortWithinPartitions(
                "archive", "position"
            )
        else:
            ranges = rows.groupBy(
                col("archive").alias("file"), "exported_at", split_index
            ).agg(
                expr("min(position) AS start"),
                expr(f"max({end_sql}) AS end"),
                sort_array(collect_list(struct(rows.columns))).alias("rows"),
            )
            iter_work_items, rows = _iter_fetched_ranges, self._pieces.fetch(
                ranges, n_tasks
            )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for archive_key, file, archive_rows in iter_work_items(
                row for batch in batches for row in batch.to_pylist()
            ):
                try:
                    yield from (
                        (*archive_key, *row) for row in processor(file, archive_rows)
                    )
                except zipfile.BadZipFile as error:
                    raise zipfile.BadZipFile(
                        f"{folder}/{archive_key[0]}: {error}"
                    ) from None

        return rows.mapInArrow(
            lambda batches: _to_record_batches(
                process_partition(batches), arrow_schema
            ),
            schema,
        )

    def _directories(self) -> DataFrame:
        archives = self._spark.read.format("binaryFile").load(
            self._folder, pathGlobFilter=_PATTERN
        )
        archives = archives.selectExpr(
            "substring_index(path, '/', -1) AS archive",
            "modificationTime AS exported_at",
            "length",
        )
        tail_range = f"length - {MAX_TAIL_BYTES}", "length"
        directories = self._apply(
            lambda file, _: [find_central_directory(file)],
            archives,
            *tail_range,
            _DIRECTORY_SCHEMA,
        )
        return materialize(directories.where("start < end"), "directories")

    def _entries(self) -> DataFrame:
        """Read the entries of every central directory, processing its blocks in parallel."""
        range_bytes = self._range_bytes
        directories = self._directories()

        def read_speculatively(file: File, blocks: Iterable[dict]) -> Iterator[Member]:
            for block in blocks:
                directory = CentralDirectory(*map(block.get, CentralDirectory._fields))
                yield from read_central_directory_block(
                    file, directory, block["block"], range_bytes
                )

        def read_sequentially(file: File, _) -> Iterator[Member]:
            return chain.from_iterable(walk_directory(file, range_bytes))

        block_starts = expr(f"explode(sequence(start, end - 1, {range_bytes}))")
        block_range = "block", f"block + {range_bytes + MAX_ENTRY_BYTES}"
        entries = self._apply(
            read_speculatively,
            directories.withColumn("block", block_starts),
            *block_range,
            _MEMBER_SCHEMA,
        )
        entries = materialize(entries, "entries")

        # For contiguous entries, XOR cancels every boundary except the directory's start and end.
        checksum = expr("bit_xor(xxhash64(entry) ^ xxhash64(next_entry)) AS seams")
        mismatched = directories.join(
            entries.groupBy("archive").agg(checksum), "archive", "left"
        )
        mismatched = mismatched.where("NOT seams <=> xxhash64(start) ^ xxhash64(end)")
        if mismatched.isEmpty():
            return entries
        full_range = f"least(start, end - {MAX_TAIL_BYTES})", f"end + {MAX_TAIL_BYTES}"
        fallback_entries = materialize(
            self._apply(read_sequentially, mismatched, *full_range, _MEMBER_SCHEMA),
            "entries",
        )
        return entries.join(mismatched, "archive", "left_anti").unionByName(
            fallback_entries
        )

    def members(self) -> DataFrame:
        """List the documents in the archives using only their central directories.

        Each row has ``archive``, ``kind``, ``entity_id``, ``size`` and the columns ``read`` needs.
        Duplicate paths within an archive, such as a re-added file, resolve to the last entry. An
        archive without a valid central directory fails the job.
        """
        latest = max_by(struct(*Member._fields[1:]), "entry").alias("latest")
        deduplicated = self._entries().groupBy(*_ARCHIVE_COLUMNS, "path").agg(latest)
        return _filter_document_members(
            deduplicated.select(*_ARCHIVE_COLUMNS, "path", "latest.*")
        )

    def read(self, members: DataFrame) -> DataFrame:
        """Read ``doc_json`` for the given ``members`` without decompressing any others.

        If a member cannot be extracted, ``doc_json`` is null and ``damage`` holds the error.
        """

        def extract_members(file: File, rows: Iterable[dict]) -> Iterator[tuple]:
            return _read_member_texts(
                file, (Member(*map(row.get, Member._fields)) for row in rows)
            )

        within_size_limit = f"greatest(size, packed_size) <= {MAX_MEMBER_BYTES}"
        end_sql = (
            f"offset + {MAX_HEADER_BYTES} + if({within_size_limit}, packed_size, 0)"
        )
        requested = members.select(*_ARCHIVE_COLUMNS, *Member._fields)
        return _filter_document_members(
            self._apply(extract_members, requested, "offset", end_sql, _TEXT_SCHEMA)
        )


def read_archives(
    spark: SparkSession, folder: str, repo: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a folder's archives into the entities table schema, plus ``archive`` and ``damage``.

    Each document's ``exported_at`` is the modification time of its archive.
    """
    archives = Archives(spark, folder, range_bytes)
    columns = (
        "entity_id",
        "kind",
        "repo",
        "exported_at",
        "doc_json",
        "archive",
        "damage",
    )
    return (
        archives.read(archives.members()).withColumn("repo", lit(repo)).select(*columns)
    )
