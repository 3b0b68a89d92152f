"""Alternative release outputs: flat CSV files and a resumable document export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    left,
    lit,
    pmod,
    row_number,
    sequence,
    width_bucket,
    xxhash64,
)

from wakeledger.functions.text import slug
from wakeledger.operators.exchanges import EXCHANGE_COLUMNS
from wakeledger.operators.scaling import join_small_lookup, materialize_lookup
from wakeledger.operators.scenarios import with_process_id
from wakeledger.plans.model import Model
from wakeledger.plans.release import Release
from wakeledger.session import run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources import files
from wakeledger.sources.csv import DIALECT, csv_writer
from wakeledger.sources.document_schemas import EXCHANGE_COUNT
from wakeledger.sources.documents import read_nested
from wakeledger.sources.inputs import Source
from wakeledger.sources.scratch import materialize, create_scratch_folder
from wakeledger.sources.store import Manifest
from wakeledger.vocabulary import SCENARIO_KEY

# Fits within spreadsheet row limits, and bounds the work of the task that reads each file back.
ROWS_PER_CSV_FILE = 1_000_000

# Target number of flows per window partition when assigning bit positions.
_FLOWS_PER_BLOCK = 100_000

# Input tables re-read on every export attempt. The first attempt snapshots the others.
_LIVE_TABLES = (
    "vessels",
    "ship_types",
    "service_loads",
    "emission_factors",
    "pollutants",
    "crosswalk",
    "templates",
)


def _build_partitioned_exchanges(model: Model) -> DataFrame:
    """Build the exchange table with a ``ship`` partition column, sorted by it within each task.

    Only the scenarios are sorted. Spark eliminates a sort below a join unless ``observe`` is called
    on it, and the writer would then have to sort, and spill, all the exchanges.
    """
    partition_value = concat_ws(
        "-", left(slug("ship_type"), lit(60)), F.hex(xxhash64("ship_type"))
    )
    activities = model.spread_activities(model.scenarios).withColumn(
        "ship", partition_value
    )
    sorted_activities = activities.sortWithinPartitions("ship").observe(
        "scenarios", count(lit(1))
    )
    return model.fan_out(sorted_activities).select(*EXCHANGE_COLUMNS, "ship")


def write_exchange_csv(model: Model, folder: str) -> DataFrame:
    """Write the exchange table as CSV partitioned by ship type, and return a scan of the files.

    Partition names combine the ship type's slug with a hash of its exact value, so that similar
    names do not collide on any file system. The ship type itself is stored in the files.
    Uncompressed, the table is hundreds of times the size of its runs, so the configured
    ``compression`` is applied when it has more than ``ROWS_PER_CSV_FILE`` rows.
    """
    exchanges = _build_partitioned_exchanges(model)
    is_large = model.count_exchanges(model.scenarios) > ROWS_PER_CSV_FILE
    codec = model.settings.publishing.compression if is_large else "none"
    writer = (
        csv_writer(exchanges)
        .partitionBy("ship")
        .option("zlib.compress.level", "BEST_SPEED")
    )
    writer.save(folder, compression=codec, maxRecordsPerFile=ROWS_PER_CSV_FILE)

    reader = model.spark.read.schema(exchanges.select(EXCHANGE_COLUMNS).schema).options(
        **DIALECT
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST", recursiveFileLookup=True)


def _with_flow_bits(exchanges: DataFrame, common_flows: DataFrame) -> DataFrame:
    """Assign each flow a unique ``bit`` in a bitmap ``word``, keyed by the word's lowest flow UUID.

    Flows in ``common_flows`` are packed 64 to a word. Every other flow gets its own word.
    """
    flow_index = row_number().over(Window.partitionBy("block").orderBy("flow_uuid")) - 1
    flows = common_flows.select("flow_uuid").dropna().distinct()
    block = pmod(F.hash("flow_uuid"), lit(flows.count() // _FLOWS_PER_BLOCK + 1))
    flow_bits = flows.withColumn("block", block).withColumn("place", flow_index)
    flow_bits = flow_bits.selectExpr(
        "flow_uuid",
        "min(flow_uuid) OVER (PARTITION BY block, place div 64) AS word",
        "shiftleft(1L, place % 64) AS bit",
    )
    return join_small_lookup(
        exchanges, materialize_lookup(flow_bits), ["flow_uuid"], "left"
    ).withColumns({"word": expr("nvl(word, flow_uuid)"), "bit": expr("nvl(bit, 1L)")})


def _aggregate_flow_totals(exchanges: DataFrame, common_flows: DataFrame) -> DataFrame:
    """Compute exact counts and sums by ship type and flow in a single pass.

    Each process or origin is shuffled once with a bitmap of its flows, rather than once per flow.
    ``common_flows`` affects performance only, not the result.
    """
    group_keys = ["ship_type", "flow_uuid"]
    bitmap_keys = ["ship_type", "word"]
    dimensions = ["flow_uuid", "process_id", "origin"]
    encoded = _with_flow_bits(exchanges.fillna("", group_keys), common_flows)
    aggregated = encoded.groupingSets(
        [[*bitmap_keys, name] for name in dimensions], *bitmap_keys, *dimensions
    ).agg(
        bit_or("bit").alias("bits"),
        count("*").alias("n_rows"),
        count_if(col("amount") == 0).alias("n_zero"),
        F.sum("amount").alias("total_amount"),
    )
    aggregated = materialize(aggregated, "flow-totals")
    distinct_counts = (
        aggregated.groupBy(*bitmap_keys, "bits")
        .agg(
            count("process_id").alias("n_processes"), count("origin").alias("n_origins")
        )
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter("getbit(bits, place) = 1")
        .groupBy(*bitmap_keys, expr("shiftleft(1L, place)").alias("bits"))
        .agg(*(F.sum(name).alias(name) for name in ("n_processes", "n_origins")))
    )
    totals = aggregated.filter("flow_uuid IS NOT NULL").join(
        distinct_counts, [*bitmap_keys, "bits"]
    )
    return totals.select(
        *group_keys, "n_rows", "n_processes", "n_origins", "n_zero", "total_amount"
    )


def export_exchange_csv(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Export the exchange table as CSV and return the files' totals by ship type and flow."""
    model = Model(spark, source, settings)
    exported = write_exchange_csv(
        model, f"{out or create_scratch_folder(spark, 'csv')}/exchanges"
    )
    return _aggregate_flow_totals(exported, model.exchange_rates)


class ResumableExport:
    """A single attempt to export process documents in work units, resuming any earlier attempt.

    The first attempt range-partitions the scenarios by process ID and stores them under ``out``, so
    that each unit reads only its own partition. A unit is committed once the manifest records it.
    Resuming with different settings or lookups raises an error, since it would mix two releases.
    """

    def __init__(self, model: Model, out: str, n_units: int = 16):
        self._release = Release(model)
        self._manifest = Manifest(model.spark, out)
        state = self._manifest.state
        if state.get("settings", repr(model.settings)) != repr(model.settings):
            raise ValueError(f"the export in {out} was started with other settings")
        self.attempt = state.get("attempts", 0) + 1
        if not state:
            plan_units = partial(self._plan, n_units)
            initial_state, checksums = run_concurrently(
                model.spark, plan_units, self._checksums
            )
            self._manifest.commit(**initial_state, checksums=checksums)
        elif not state["complete"]:
            checksums = self._checksums()
            if state.get("checksums", checksums) != checksums:
                raise ValueError(f"the export in {out} was started with other lookups")
            self._manifest.commit(attempts=self.attempt)

    def _checksums(self) -> dict[str, str]:
        release = self._release.prepare("citations", "prose")
        tables = {name: release.model.inputs[name] for name in _LIVE_TABLES}
        tables |= {
            "fuel_links": release.model.fuel_links,
            "citations": release.citations,
        }
        row_hashes = (
            table.selectExpr(
                f"'{name}' AS name", "xxhash64(to_json(struct(*))) AS hash"
            )
            for name, table in tables.items()
        )
        checksum = F.sum(col("hash").cast("decimal(20)")).cast("string")
        return dict(
            reduce(DataFrame.union, row_hashes).groupBy("name").agg(checksum).collect()
        )

    def _plan(self, n_units: int) -> dict:
        model = self._release.model
        manifest = self._manifest
        range_key = expr("bigint(conv(right(process_id, 12), 16, 10))")
        min_key, max_key = (
            with_process_id(model.runs).agg(F.min(range_key), F.max(range_key)).first()
        )
        unit = width_bucket(range_key, lit(min_key), lit(max_key) + 1, n_units)
        folder = manifest.new_folder("scenarios-")
        scenarios = self._release.located.withColumn("unit", unit)
        scenarios.write.mode("append").partitionBy("unit").parquet(
            manifest.path(folder)
        )
        return {
            "settings": repr(model.settings),
            "attempts": self.attempt,
            "scenarios": folder,
            "units": files.list_names(model.spark, manifest.path(folder)),
            "finished": {},
            "complete": False,
        }

    @property
    def pending(self) -> list[str]:
        """Units not yet committed by any attempt."""
        state = self._manifest.state
        return [unit for unit in state["units"] if unit not in state["finished"]]

    def documents(self, unit: str) -> DataFrame:
        model = self._release.model
        manifest = self._manifest
        scenarios = model.spark.read.parquet(
            manifest.path(f"{manifest.state['scenarios']}/{unit}")
        )
        layout = self._release.lay_out(
            scenarios, scenarios.select(SCENARIO_KEY), scenarios
        )
        return self._release.process_rows(layout)

    def stage(self, unit: str, documents: DataFrame) -> str:
        """Write a unit's documents to an uncommitted staging folder and return the folder name."""
        prefix = f"units/{unit.removeprefix('unit=')}/attempt-{self.attempt}-"
        folder = f"{self._manifest.new_folder(prefix)}/processes"
        self._release.write_processes(documents, self._manifest.path(folder))
        return folder

    def write_unit(self, unit: str) -> None:
        folder = self.stage(unit, self.documents(unit))
        self._manifest.commit(
            finished={**self._manifest.state["finished"], unit: folder}
        )

    def finish(self) -> None:
        """Write the pending units, then mark the export complete."""
        for unit in self.pending:
            self.write_unit(unit)
        if not self._manifest.state["complete"]:
            self._manifest.commit(complete=True)


def list_exported_folders(spark: SparkSession, out: str) -> list[str]:
    """List the document folders of a completed export, excluding any uncommitted output."""
    manifest = Manifest(spark, out)
    if not manifest.state.get("complete"):
        raise FileNotFoundError(f"{out} holds no complete export")
    return [manifest.path(folder) for folder in manifest.state["finished"].values()]


def resume_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    n_units: int = 16,
) -> DataFrame:
    """Start or resume a process export, and list each document with the attempt that wrote it."""
    out = out or create_scratch_folder(spark, "export")
    ResumableExport(Model(spark, source, settings), out, n_units).finish()
    exported = read_nested(
        spark, list_exported_folders(spark, out), {"name": "string", **EXCHANGE_COUNT}
    )
    return exported.selectExpr(
        "`@id` AS process_id",
        "name",
        "bigint(size(exchanges)) AS n_exchanges",
        "int(split_part(split_part(_metadata.file_path, '/', -3), '-', 2)) AS attempt",
    )
