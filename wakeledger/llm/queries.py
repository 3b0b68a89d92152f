"""Compact reports that run each operator on a folder's full table with production settings.

Reports contain counts and digests instead of text, so two runs can be compared cheaply.

Unless noted otherwise, a report covers every row, even if its id is null or duplicated, and treats
null text as empty. Extra columns are ignored, and empty input gives empty output.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from wakeledger.llm import filter_audit, unigram
from wakeledger.llm.alignment import align_tokens, score_links
from wakeledger.llm.harmonic import pack_by_class, tokenize_and_split
from wakeledger.llm.jaccard import find_duplicate_clusters
from wakeledger.llm.language import fit_language_model, identify_languages
from wakeledger.llm.neighbours import nearest_neighbours
from wakeledger.llm.packing import pack_pieces, tokenize_into_pieces
from wakeledger.llm.secret_scan import LIVE_STATUSES, RULES, find_secrets
from wakeledger.llm.sharding import assign_hilbert_shards
from wakeledger.llm.substrings import remove_repeats
from wakeledger.llm.tables import row_key, split_words
from wakeledger.llm.vocabularies import JsonVocabulary, PieceVocabulary
from wakeledger.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named report."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def sentence_pieces(
    spark: SparkSession, folder: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode to the original text."""
    model = unigram.UnigramModel.from_file(model_file)
    return unigram.round_trip(read_documents(spark, folder), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == _text_or_empty()).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-document effect of removing all 35-word spans repeated in the corpus."""
    text_digest = sha2(array_join(split_words(col("text")), " "), 256)
    return remove_repeats(
        read_documents(spark, folder).select("doc_id", "text"), 35
    ).select("doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight equal-count shards, clustered by language, source and size."""
    metadata = read_documents(spark, folder).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        materialize(metadata, "sized"), ["lang", "source", "size"], 8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 on four-word shingles."""
    return find_duplicate_clusters(
        read_documents(spark, folder), shingle_words=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100.

    Null, zero and non-finite vectors are excluded. Only vectors of equal dimension are compared.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and by a verdict based on their spread across sources.

    Each source is treated as an owner and each of its documents as a repository. Every row is
    reported with the secrets in its own text, even if its id is null or duplicated; null text has
    none. The span of a base kind covers the full match, so an assignment's starts at the keyword.
    """
    docs = read_documents(spark, folder)
    base_kinds = [rule.kind for rule in RULES if not rule.tentative]
    start = when(col("kind").isin(base_kinds), col("match_start")).otherwise(
        col("start")
    )
    findings_agg = expr(
        "sort_array(collect_list(struct(start, rule, end, kind, verdict))) AS found"
    )
    findings = (
        find_secrets(docs).withColumn("start", start).groupBy("key").agg(findings_agg)
    )

    def filter_findings(field: str, *values: str) -> Column:
        return coalesce(
            F.filter("found", lambda finding: finding[field].isin(*values)), array()
        )

    def count_findings(name: str, field: str, *values: str) -> Column:
        return size(filter_findings(field, *values)).cast("long").alias(f"n_{name}")

    def format_spans(kinds: list[str]) -> Column:
        matching = filter_findings("kind", *kinds)
        formatted = transform(
            matching, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    doc_findings = docs.select(row_key("doc_id", "text")).join(findings, "key", "left")
    return doc_findings.select(
        "key.doc_id",
        *(count_findings(kind, "kind", kind) for kind in base_kinds),
        sha2(format_spans(base_kinds), 256).alias("base_sha256"),
        format_spans([rule.kind for rule in RULES]).alias("spans"),
        count_findings("live", "verdict", *LIVE_STATUSES),
        count_findings("example", "verdict", "example"),
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Report the position of each document piece in packed 1,024-token training sequences."""
    docs = read_documents(spark, folder)
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of documents held out."""
    docs = read_documents(spark, folder)
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 5 == 0)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def token_alignments(
    spark: SparkSession,
    folder: str,
    tokenizer: str = PACKING_TOKENIZER,
    model_file: str = PIECE_MODEL,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, scoring how typical the links are.

    Every row is reported. Rows without tokens get zeros and an empty digest.
    """
    vocabularies = JsonVocabulary(tokenizer, plain=True), PieceVocabulary(model_file)
    aligned = align_tokens(read_documents(spark, folder), *vocabularies).selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "bigint(size(a_cuts)) AS n_groups",
        "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
        "links",
    )
    return score_links(aligned).selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def harmonic_sequences(
    spark: SparkSession, folder: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Report the position of each piece in 1,024-token sequences packed by size class.

    Every row is a document terminated by token id 0. Null text is treated as empty.
    """
    docs = read_documents(spark, folder)
    vocabulary = JsonVocabulary(tokenizer)
    pieces = tokenize_and_split(docs, vocabulary, SEQUENCE_TOKENS, end_id=0).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_by_class(pieces, SEQUENCE_TOKENS)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five quality filters remove from each source, for all 120 filter orderings.

    Every row is counted. A null text or source is treated as empty, and unlabelled rows are neither
    good nor toxic.
    """
    failure_conditions = {
        "A": filter_audit.too_short(_text_or_empty()),
        "B": filter_audit.too_repetitive(_text_or_empty()),
        "C": filter_audit.too_many_capitals(_text_or_empty()),
        "D": filter_audit.has_symbols(_text_or_empty()),
    }
    filter_results = filter_audit.with_labels(
        filter_audit.evaluate_filters(
            read_documents(spark, folder), failure_conditions, copy_filter="E"
        ),
        spark.read.parquet(f"{folder}/labels.parquet"),
        good=col("quality") == 1,
        toxic=col("toxic") == 1,
    )
    return filter_audit.audit_orders(
        filter_results, [*failure_conditions, "E"], ["good", "toxic"]
    )
