"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and its result is written to Parquet before
the next stage starts. Every stage except the last preserves its input columns.

The first stage drops rows whose text is null or has no letters, and the second drops duplicate
rows. When run on its own, each stage also accepts such rows, as well as null ids, extra columns and
empty input, and handles them as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from wakeledger.llm.jaccard import drop_near_duplicates
from wakeledger.llm.language import fit_language_model, identify_languages
from wakeledger.llm.packing import pack_pieces, tokenize_into_pieces
from wakeledger.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_documents,
)
from wakeledger.llm.secret_scan import LIVE_STATUSES, find_secrets, redact_secrets
from wakeledger.llm.substrings import remove_repeats
from wakeledger.llm.tables import pack_columns, staged, unpack_columns
from wakeledger.sources import files

# Below 0.5 to keep bilingual documents, where the dominant language covers at least half the text.
MIN_LANGUAGE_SCORE = 0.45


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting other columns in a struct so operator columns cannot collide."""
    packed_df = pack_columns(docs, col("doc_id"), col("text"))
    return packed_df.withColumn("row", col("row").withField("text", F.length("text")))


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the ``docs`` columns with the new text. Update ``n_chars`` if its length changed."""
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(length != col("row.text"), length).otherwise(
            col("row.n_chars")
        )
    return unpack_columns(packed_df, updates)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, using a model trained on the labelled documents.

    A null ``lang`` only excludes a row from training. If there is no training data, only documents
    without any letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_extra_columns(docs), model)
    return _restore_columns(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard cutoff 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word spans and drop any documents that become empty as a result."""
    deduplicated_df = remove_repeats(_pack_extra_columns(docs), window=35)
    return _restore_columns(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact potentially live credentials without dropping any documents.

    Placeholders, labelled digests and example credentials shared by many sources are not redacted.
    Earlier stages remove the duplicates that identify an example, so occurrences in the folder's
    raw documents are counted too.
    """
    has_raw_docs = files.exists(spark, f"{sf_dir}/documents.parquet")
    findings = find_secrets(
        docs, witnesses=read_documents(spark, sf_dir) if has_raw_docs else None
    )
    findings = findings.filter(col("verdict").isin(*LIVE_STATUSES))
    return _restore_columns(redact_secrets(_pack_extra_columns(docs), findings), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces, each with its token ids and training sequence position."""
    pieces = tokenize_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


@staged
def _stage_result(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _stage_result(docs, stage, sf_dir)
    return docs
