"""File-based streaming sources and an exactly-once foreachBatch sink."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from wakeledger.sources import files
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.schemas import TABLES, to_ddl
from wakeledger.sources.scratch import create_scratch_folder, scratch_scope
from wakeledger.sources.store import Store

# Tiered compaction factor: this many layers at one tier are compacted into one at the next. This
# keeps the layer count low for long-running streams while rewriting each row only a few times.
FOLDED_LAYERS = 16

ChangesBuilder = Callable[[DataFrame, Store], Mapping[str, DataFrame]]
StreamWriterFactory = Callable[[DataFrame, str], DataStreamWriter]


def read_feed_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the given input table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


def get_output_store(spark: SparkSession, out: str) -> Store:
    """Return the table store under a stream's output folder."""
    return Store(spark, f"{out}/tables")


def create_store_writer(
    stream_df: DataFrame,
    out: str,
    keys: Mapping[str, Sequence[str]],
    build_changes: ChangesBuilder,
) -> DataStreamWriter:
    """Create a writer that commits ``build_changes(batch_df, store)`` to the tables under ``out``.

    Each commit records its batch ID, making writes idempotent. If the stream stops after the
    commit but before checkpointing, the batch that Spark replays is detected and skipped.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{out}/checkpoint"
    store = Store(spark, f"{out}/tables", keys)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        if store.progress.keys() - {stream_id}:
            raise RuntimeError(
                f"the tables in {out} were filled from another checkpoint"
            )
        if batch_id <= store.progress.get(stream_id, -1):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            store.write(build_changes(batch_df, store), {stream_id: batch_id})
            n_batches = batch_id + 1
            while n_batches % FOLDED_LAYERS == 0:
                store.compact(newest=FOLDED_LAYERS)
                n_batches //= FOLDED_LAYERS

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill_stream(
    df: DataFrame,
    table: str,
    out: str,
    keep: StreamWriterFactory,
    n_deliveries: int = 3,
) -> None:
    """Backfill a stream from a full table, hash-partitioned into unordered deliveries.

    Deliveries are moved into ``<out>/feed``, where more files can be added later. The stream
    processes all available data and stops after each delivery, so rerunning an interrupted or
    completed backfill resumes where it left off.
    """
    spark = df.sparkSession
    pending_dir = f"{out}/waiting"
    feed = f"{out}/feed"
    if not files.exists(spark, pending_dir):
        delivery_id = pmod(xxhash64(*df.columns), lit(n_deliveries))
        staging_dir = files.new_folder(spark, f"{out}/_deliveries-")
        writer = df.withColumn("delivery", delivery_id).write.mode("append")
        writer.partitionBy("delivery").parquet(staging_dir)
        if not files.list_names(spark, staging_dir):
            df.write.parquet(f"{staging_dir}/delivery=0")
        files.move(spark, staging_dir, pending_dir)

    deliveries = files.list_names(spark, pending_dir)
    for name in deliveries:
        files.move(spark, f"{pending_dir}/{name}", f"{feed}/{name}")
        run_available_now(keep(read_feed_stream(spark, feed, table), out))
    if not deliveries:
        run_available_now(keep(read_feed_stream(spark, feed, table), out))


def process_feed_or_backfill(
    spark: SparkSession,
    source: Source,
    table: str,
    keep: StreamWriterFactory,
    out: str | None,
    feed: str | None,
) -> Store:
    """Process available files in ``feed``, or backfill from the source table if no feed is set."""
    out = out or create_scratch_folder(spark, "stream")
    if feed:
        run_available_now(keep(read_feed_stream(spark, feed, table), out))
    else:
        backfill_stream(open_inputs(spark, source)[table], table, out, keep)
    return get_output_store(spark, out)
