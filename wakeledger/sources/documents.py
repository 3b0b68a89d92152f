"""Read and write JSON documents, stored in one folder per kind.

Documents are written either as JSON Lines or as individual ``<kind>/<id>.json`` files.
Both layouts store each document on a single line, so they share one reader.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    split_part,
    try_url_decode,
    url_decode,
    url_encode,
)

from wakeledger.sources import files
from wakeledger.sources.document_schemas import (
    EXCHANGE_COUNT,
    ID,
    SCHEMA_MARKER_NAME,
    SCHEMA_MARKER_TEXT,
)
from wakeledger.sources.schemas import to_ddl
from wakeledger.vocabulary import ENTITY_KINDS

# Each compressed file is read by a single task, so cap its size regardless of the release size.
DOCUMENTS_PER_FILE = 20_000


def write_schema_marker(spark: SparkSession, folder: str) -> None:
    files.create_text_atomically(
        spark, f"{folder}/{SCHEMA_MARKER_NAME}", SCHEMA_MARKER_TEXT
    )


def write_lines(documents: DataFrame, folder: str, compression: str) -> None:
    """Write ``doc_json`` to a new folder as JSON Lines. Values must not contain line breaks.

    Process documents are highly repetitive, so even the fastest gzip level gives 20x compression.
    """
    spark = documents.sparkSession
    writer = documents.select("doc_json").write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.option("maxRecordsPerFile", DOCUMENTS_PER_FILE).text(
        folder, compression=compression
    )
    for part_file in files.list_names(spark, folder):
        files.move(
            spark,
            f"{folder}/{part_file}",
            f"{folder}/{part_file.replace('.txt', '.json')}",
        )


def _to_single_line(column: str) -> Column:
    """Replace line breaks with spaces. Safe because valid JSON has them only between tokens."""
    return regexp_replace(column, r"[\r\n]+", " ")


def write_texts(documents: DataFrame, folder: str) -> None:
    """Write ``doc_json`` as JSON Lines partitioned by ``kind``, preserving document content."""
    spark = documents.sparkSession
    staging_dir = files.new_folder(spark, f"{folder}/_texts-")
    lines_df = documents.select("kind", _to_single_line("doc_json"))
    lines_df.write.mode("append").partitionBy("kind").text(staging_dir)
    for kind in ENTITY_KINDS:
        for part_file in files.list_names(spark, f"{staging_dir}/kind={kind}"):
            target_path = f"{folder}/{kind}/{part_file.removesuffix('.txt')}.json"
            files.move(spark, f"{staging_dir}/kind={kind}/{part_file}", target_path)
    files.discard(spark, staging_dir)


def document_path() -> Column:
    """Build ``<kind>/<id>.json``, escaping the ID to prevent hidden files and path traversal."""
    escaped_id = regexp_replace(url_encode("entity_id"), r"\A\.", "%2E")
    return concat(
        "kind", lit("/"), regexp_replace(escaped_id, r"\A_", "%5F"), lit(".json")
    )


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a PyArrow file system URI, for tasks that write files directly."""
    return re.sub(r"\As3a:", "s3:", files.qualify_path(spark, folder)).removeprefix(
        "file:"
    )


def write_document_files(documents: DataFrame, folder: str) -> None:
    """Write one file per row of ``kind``, ``entity_id`` and ``doc_json``.

    Each file is written to a temporary path and renamed, so retries and speculative tasks are safe.
    """
    target_uri = to_arrow_uri(documents.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(target_uri)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            for kind in batch["kind"].unique():
                fs.create_dir(f"{root}/{kind}")
            for path, text in zip(batch["path"], batch["text"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{path}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files_df = documents.select(
        "kind", document_path().alias("path"), _to_single_line("doc_json").alias("text")
    )
    files_df.mapInArrow(write_files, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def read_nested(
    spark: SparkSession, folders: list[str], fields: Mapping[str, str]
) -> DataFrame:
    """Read ``@id`` and the given fields from stored documents. A malformed line fails the job."""
    return spark.read.schema(to_ddl({**ID, **fields})).json(folders, mode="FAILFAST")


def _kind_from_file_path() -> Column:
    return split_part("_metadata.file_path", lit("/"), lit(-2))


def read_headers(
    spark: SparkSession, folder: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read the ``kind``, ``entity_id`` and given fields of each stored document."""
    kind_dirs = [
        f"{folder}/{kind}"
        for kind in files.list_names(spark, folder)
        if kind in ENTITY_KINDS
    ]
    return read_nested(spark, kind_dirs, fields).select(
        _kind_from_file_path().alias("kind"), col("`@id`").alias("entity_id"), *fields
    )


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the kind, ID, name and exchange count of every document in an output folder."""
    return read_headers(spark, folder, {"name": "string", **EXCHANGE_COUNT}).selectExpr(
        "kind",
        "entity_id",
        "name",
        "bigint(coalesce(array_size(exchanges), 0)) AS n_exchanges",
    )


def read_library_folder(spark: SparkSession, folder: str, repo: str) -> DataFrame:
    """Read a library exported as ``<kind>/<id>.json`` files into rows of the entities table.

    Contents are loaded as is, even if malformed. ``exported_at`` is the file's modification time.
    """
    raw_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # The file name is URL-encoded twice: by ``document_path`` and again as part of a URI.
    stem = regexp_replace("_metadata.file_name", r"\.json\z", "")
    return raw_df.select(
        coalesce(try_url_decode(url_decode(stem)), stem).alias("entity_id"),
        _kind_from_file_path().alias("kind"),
        lit(repo).alias("repo"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("doc_json"),
    ).filter(col("kind").isin(*ENTITY_KINDS))
