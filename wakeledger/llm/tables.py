"""How the operators take in tables of documents, and hand their findings back to the rows."""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    raise_error,
    split,
    struct,
    when,
    xxhash64,
)

from wakeledger.session import set_conf_if_missing, preferring
from wakeledger.sources.scratch import create_scratch_folder, scratch_scope, write_table

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# A task's working arrays take some twenty times the text of a batch.
BATCH_BYTES = "4m"

_BITMAP_WORDS = 1 << 20


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return array_remove(split(coalesce(text, lit("")), r"[ \t-\r]"), "")


def resolve_tokenizer_path(name: str) -> str:
    """A vocabulary file by its path, or by its name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Bound the bytes that the session hands to Python at once, unless the user has done so."""
    set_conf_if_missing(
        rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    return rows


def integer_id(id_col: str) -> Column:
    """An id as a long. One that is neither null nor an integer fails the job, and says so."""
    given = column(id_col)
    complaint = concat(lit(f"{id_col} must hold integers, not "), given.cast("string"))
    return coalesce(
        given.try_cast("long"), when(given.isNotNull(), raise_error(complaint))
    )


def row_key(id_col: str, text_col: str) -> Column:
    """What ties a finding to its row, even where ids are null or repeated."""
    doc_id = integer_id(id_col).alias("doc_id")
    return struct(doc_id, xxhash64(column(text_col)).alias("text_hash")).alias("key")


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the ``key`` and ``text`` of each row, so that no other column is read or can clash."""
    return limit_arrow_batch_size(docs).select(
        row_key(id_col, text_col), column(text_col).alias("text")
    )


def join_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Join some rows to their texts by ``key``, turning most other texts away before the shuffle.

    The keys are hashed into a bitmap of fixed size, which is broadcast. Beyond tens of millions of
    keys it fills up and lets all texts pass, which costs a shuffle but changes no result.
    """
    word = pmod(xxhash64("key"), lit(_BITMAP_WORDS))
    bit = expr("shiftleft(1L, pmod(hash(key), 64))")
    bitmap = wanted.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    marked = (word == col("word")) & (col("bits").bitwiseAND(bit) != 0)
    return texts.join(broadcast(bitmap), marked, "left_semi").join(wanted, "key")


def pack_columns(rows: DataFrame, *working: Column) -> DataFrame:
    """All the caller's columns in one struct, ``row``, out of the way of the working columns."""
    return rows.select(struct("*").alias("row"), *working)


def unpack_columns(rows: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """The caller's columns again. Each change replaces the column of its name, or is added."""
    row = col("row")
    for name, value in changes.items():
        row = row.withField(_quote_identifier(name), value)
    return rows.select(row.alias("row")).select("row.*")


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step of several passes write its result to the shared folder, and leave nothing else.

    The shuffle files of a pass go as soon as its table is written, so that the disk holds the
    largest pass and not their sum. A lost executor costs the pass that was running.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, step.__name__.strip("_"))
        cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        with scratch_scope(spark), preferring(spark, cleanup, True):
            return write_table(step(rows, *args, **kwargs), f"{folder}/rows")

    return run


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
