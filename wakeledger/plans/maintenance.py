"""Update stored results incrementally, without a full recompute."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wakeledger.operators.entities import get_current_documents
from wakeledger.operators.exchanges import sum_elementary_grams
from wakeledger.operators.scaling import join_lookup
from wakeledger.operators.scenarios import (
    complete_runs,
    get_distinct_scenarios,
    with_process_id,
)
from wakeledger.plans.model import Model
from wakeledger.plans.release import Release
from wakeledger.session import parallel_map, run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.document_schemas import EXCHANGE_COUNT
from wakeledger.sources.inputs import Inputs, Source, list_input_tables
from wakeledger.sources.scratch import materialize, create_scratch_folder
from wakeledger.sources.store import Store
from wakeledger.vocabulary import ENTITY_KEY, ROUTE_KEY, VESSEL_KEY

# Lookup tables that can be revised, mapped to the scenario columns used as their join keys.
REVISABLE_TABLE_KEYS = {
    "routes": ROUTE_KEY,
    "origins": ["origin"],
    "vessels": VESSEL_KEY,
    "ship_types": ["ship_type"],
    "service_loads": VESSEL_KEY,
    "emission_factors": ["fuel"],
}


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of inserted, deleted or updated rows, using null-safe comparison."""
    combined = old_df.withColumn("side", lit(-1)).unionByName(
        new_df.withColumn("side", lit(1))
    )
    changed_rows = (
        combined.groupBy(old_df.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
    )
    return changed_rows.select(*keys).distinct()


class ExchangeStore:
    """A stored exchange table, together with the table of runs it was computed from.

    Stored amounts are rounded and cannot be incremented. The runs table allows an affected process
    to be recomputed from all of its runs, and tracks which runs have already been ingested.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root, keys={"exchanges": ["process_id"]})

    @property
    def version(self) -> int:
        return self._store.version

    def exchanges(self) -> DataFrame:
        return self._store.read("exchanges")

    def runs(self) -> DataFrame:
        return self._store.read("runs")

    def changes(self, since: int) -> DataFrame:
        """Return each stored process's change type since a version, with its old and new grams."""
        aggregations = (
            count("*").alias("n_exchanges"),
            sum_elementary_grams().alias("grams"),
        )
        return self._store.summarize(
            "exchanges", *aggregations, since=since
        ).selectExpr(
            "process_id",
            "action",
            "now.n_exchanges",
            "before.grams AS old_g",
            "now.grams AS new_g",
        )

    def add_runs(self, model: Model, runs: DataFrame) -> None:
        """Merge complete runs that have not been ingested yet, in a single commit."""
        new_runs = runs_to_compute = with_process_id(complete_runs(runs)).drop(
            "process_name"
        )
        if "runs" in self._store:
            new_runs = materialize(
                new_runs.join(self.runs(), "run_id", "left_anti"), "fresh"
            )
            if new_runs.isEmpty():
                return
            affected_processes = new_runs.select("process_id").distinct()
            existing_runs = join_lookup(
                self.runs(), affected_processes, ["process_id"], "left_semi"
            )
            runs_to_compute = materialize(existing_runs, "earlier").unionByName(
                new_runs
            )
        self._store.write(
            {
                "runs": new_runs,
                "exchanges": model.exchanges(get_distinct_scenarios(runs_to_compute)),
            }
        )

    def revise(self, model: Model, revised: Mapping[str, DataFrame]) -> None:
        """Recompute the processes that depend on a changed lookup row, in a single commit.

        ``model`` holds the lookups used to build the stored table, ``revised`` their new versions.
        """
        if not revised or revised.keys() - REVISABLE_TABLE_KEYS.keys():
            raise ValueError(
                f"revise one or more of {sorted(REVISABLE_TABLE_KEYS)}, not {sorted(revised)}"
            )
        runs = self.runs()

        def find_affected_runs(table: str) -> DataFrame:
            changed_keys = find_changed_keys(
                model.inputs[table], revised[table], REVISABLE_TABLE_KEYS[table]
            )
            return join_lookup(
                runs,
                materialize(changed_keys, "changed"),
                REVISABLE_TABLE_KEYS[table],
                "left_semi",
            )

        affected_processes = reduce(
            DataFrame.unionByName,
            parallel_map(model.spark, find_affected_runs, revised),
        )
        affected_processes = materialize(
            affected_processes.select("process_id").distinct(), "affected"
        )
        stale_scenarios = get_distinct_scenarios(
            join_lookup(runs, affected_processes, ["process_id"], "left_semi")
        )
        self._store.write(
            {"exchanges": model.revised(revised).exchanges(stale_scenarios)}
        )


def upsert_new_runs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    since: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the runs submitted at or after ``since`` into the exchange store.

    Earlier and undated runs are stored first, unless ``out`` already contains them. Returns each
    process marked as ``inserted``, ``updated`` or ``unchanged``.
    """
    model = Model(spark, source, settings)
    store = ExchangeStore(spark, out or create_scratch_folder(spark, "ledger"))
    is_new = coalesce(col("submitted_at") >= since, lit(False))
    store.add_runs(model, model.inputs.runs.filter(~is_new))
    base_version = store.version
    store.add_runs(model, model.inputs.runs.filter(is_new))
    return (
        store.changes(base_version)
        .drop("old_g")
        .withColumnRenamed("new_g", "elementary_g")
    )


def refresh_revised_lookups(
    spark: SparkSession,
    source: Source,
    revised: Mapping[str, DataFrame] | str,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Update the stored exchanges of ``source`` to reflect revised lookups.

    ``revised`` maps table names to their new versions, or is a folder containing only those tables.
    Returns each affected process with its emissions in grams before and after the update.
    """
    if isinstance(revised, str):
        inputs = Inputs.from_folder(spark, revised)
        revised = {table: inputs[table] for table in list_input_tables(spark, revised)}
    model = Model(spark, source, settings)
    store = ExchangeStore(spark, out or create_scratch_folder(spark, "ledger"))
    store.add_runs(model, model.inputs.runs)
    base_version = store.version
    store.revise(model, revised)
    return store.changes(base_version).filter("action = 'updated'").drop("action")


def open_library(spark: SparkSession, root: str) -> Store:
    """Open a library store, whose ``documents`` table is keyed by kind and id."""
    return Store(spark, root, keys={"documents": ENTITY_KEY})


def merge_into_library(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Upsert a release into the stored library in a single commit, and list the merged library.

    A new library is seeded with the current entities. A released document fully replaces the stored
    one with the same kind and id (``overwritten``) or is ``inserted``; all others are ``kept``.
    """
    model = Model(spark, source, settings)
    library = open_library(spark, out or create_scratch_folder(spark, "library"))

    def initialize_library() -> None:
        if "documents" not in library:
            current_docs = get_current_documents(
                model.inputs.entities, {"name": "string", **EXCHANGE_COUNT}
            )
            count_expr = "bigint(coalesce(array_size(doc.exchanges), 0)) AS n_exchanges"
            library.write(
                {
                    "documents": current_docs.selectExpr(
                        *ENTITY_KEY, "doc.name", count_expr, "doc_json"
                    )
                }
            )

    documents, _ = run_concurrently(
        spark, Release(model, shared=True).documents, initialize_library
    )
    base_version = library.version
    library.write({"documents": documents})

    aggregations = (
        F.max(col_name).alias(col_name) for col_name in ("name", "n_exchanges")
    )
    summary = library.summarize("documents", *aggregations, since=base_version)
    action_labels = {"updated": "overwritten", "unchanged": "kept"}
    return summary.select(*ENTITY_KEY, "action", "now.*").replace(
        action_labels, subset="action"
    )
