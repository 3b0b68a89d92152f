"""Streaming ingestion of library exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from wakeledger.operators.entities import with_parsed_document
from wakeledger.sources.inputs import Source
from wakeledger.sources.scratch import materialize
from wakeledger.sources.store import Store
from wakeledger.streaming.feeds import process_feed_or_backfill, create_store_writer
from wakeledger.vocabulary import ENTITY_KEY, EXPORT_KEY


def keep_catalog(exports: DataFrame, out: str) -> DataStreamWriter:
    """Upsert each entity's latest document into ``catalog`` and invalid rows into ``quarantine``.

    Streaming state holds the latest valid export per entity, so batch cost does not grow with
    history. Invalid exports are grouped by their full export key, which deduplicates them.
    """
    parsed_df = with_parsed_document(exports, {"name": "string", "version": "string"})
    quarantine_key = expr(
        "if(fault IS NULL, NULL, struct(repo, exported_at)) AS broken"
    )
    newest_first = expr(
        "struct(-unix_micros(exported_at), repo,"
        " exported_at, doc.name, doc.version, doc_json, fault)"
    )
    latest_df = parsed_df.groupBy(*ENTITY_KEY, quarantine_key).agg(
        F.min(newest_first).alias("export")
    )
    export_fields = ("repo", "exported_at", "name", "version", "doc_json", "fault")

    def build_changes(batch_df: DataFrame, _: Store) -> dict[str, DataFrame]:
        df = materialize(batch_df, "exports")
        invalid_df = df.filter("fault IS NOT NULL").selectExpr(
            *exports.columns, "fault AS reason"
        )
        return {
            "catalog": df.filter("fault IS NULL").drop("fault"),
            "quarantine": invalid_df,
        }

    updates_df = latest_df.select(
        *ENTITY_KEY, *(f"export.{name}" for name in export_fields)
    )
    return create_store_writer(
        updates_df,
        out,
        {"catalog": ENTITY_KEY, "quarantine": EXPORT_KEY},
        build_changes,
    )


def stream_library_sync(
    spark: SparkSession, source: Source, out: str | None = None, feed: str | None = None
) -> DataFrame:
    """Update the entity catalog from a stream of exports and return it without ``doc_json``."""
    store = process_feed_or_backfill(spark, source, "entities", keep_catalog, out, feed)
    return store.read("catalog").drop("doc_json")
