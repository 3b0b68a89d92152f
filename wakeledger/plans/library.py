"""Views and audits of the life-cycle library that a release is merged into."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from wakeledger.functions.identifiers import TRANSPORT_PREFIX
from wakeledger.functions.quality import parse_scores
from wakeledger.functions.text import below_top_category
from wakeledger.operators.entities import (
    current,
    get_latest_versions,
    with_parsed_document,
)
from wakeledger.operators.library import (
    REFERRING_FIELDS,
    exchange_fields,
    flatten_exchanges,
    flatten_flow_properties,
    get_flow_quality_scale,
    count_flow_usage,
    is_mass_emission,
    input_provider_ids,
    referenced_ids,
    standard_flow_id,
)
from wakeledger.operators.lookup import get_library
from wakeledger.operators.scaling import (
    broadcast_if_small,
    with_optimization_barrier,
    join_lookup,
    materialize_lookup,
)
from wakeledger.operators.scenarios import with_process_id
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.document_schemas import fields_of
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import ELEMENTARY_FLOW, ENTITY_KEY, EXPORT_KEY


def library_exchanges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exchanges of the library's current processes, with amounts per unit of product."""
    return flatten_exchanges(open_inputs(spark, source).entities).drop("repo")


def flow_unit_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the library's flow properties for converting between mass, volume and energy."""
    return flatten_flow_properties(open_inputs(spark, source).entities)


def exchange_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the library's exchanges by repository, quality indicator and score.

    Names and labels come from the flow quality system referenced by the templates.
    """
    inputs = open_inputs(spark, source)
    dq_entries = col("doc.exchanges.dqEntry").alias("entries")
    counts = (
        current(inputs.entities, "processes", exchange_fields("dqEntry"), dq_entries)
        .select("entity_id", "repo", explode("entries").alias("entry"))
        .select("entity_id", "repo", posexplode(parse_scores(col("entry"))))
        .groupBy("repo", expr("pos + 1 AS indicator"), expr("col AS score"))
        .agg(
            count("*").alias("n_exchanges"),
            count_distinct("entity_id").alias("n_processes"),
        )
    )
    quality_scale = materialize_lookup(
        get_flow_quality_scale(inputs.templates, get_library(inputs))
    )
    return counts.join(
        broadcast_if_small(quality_scale), "indicator", "left"
    ).selectExpr(
        "repo",
        "indicator",
        "score",
        "indicator_name",
        "get(filter(scores, s -> s.position = score), 0).label AS score_label",
        "n_exchanges",
        "n_processes",
    )


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find references from current processes to ``absent`` or ``unreadable`` targets.

    A target counts as unreadable only if none of its versions is usable.
    """
    documents = with_parsed_document(
        open_inputs(spark, source).entities, REFERRING_FIELDS
    )
    parsed = materialize(
        documents.select(*EXPORT_KEY, "fault", referenced_ids().alias("ids")), "parsed"
    )
    targets = parsed.groupBy(ENTITY_KEY).agg(expr("bool_or(fault IS NULL) AS usable"))

    def explode_references(processes: DataFrame) -> DataFrame:
        ids_by_kind = processes.selectExpr(
            "entity_id AS process_id", "explode(ids) AS (kind, ids)"
        )
        return ids_by_kind.selectExpr(
            "process_id", "kind", "explode(array_compact(ids)) AS entity_id"
        )

    process_versions = parsed.filter("kind = 'processes' AND fault IS NULL").drop(
        "kind"
    )
    references = (
        explode_references(get_latest_versions(process_versions))
        .groupBy("process_id", *ENTITY_KEY)
        .count()
    )
    return (
        join_lookup(
            references,
            targets,
            ENTITY_KEY,
            keys_from=explode_references(process_versions),
        )
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "process_id",
            "kind AS target_kind",
            "entity_id AS target_id",
            "count AS n_refs",
            "if(usable IS NULL, 'absent', 'unreadable') AS reason",
        )
    )


def flow_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find elementary flows whose id differs from the one derived from their name and context.

    ``is_duplicate`` is true when the library also has a flow with the expected id.
    """
    entities = open_inputs(spark, source).entities
    fields = fields_of("flows", "name", "category", "flowType")
    flows = current(
        entities, "flows", fields, "doc.name", standard_flow_id().alias("expected_id")
    )
    flows = materialize(flows, "flows")
    mismatched_flows = flows.filter("entity_id != expected_id").selectExpr(
        "entity_id AS flow_uuid", "name", "expected_id"
    )
    existing_ids = flows.selectExpr("entity_id AS expected_id", "true AS is_duplicate")
    return (
        join_lookup(mismatched_flows, existing_ids, ["expected_id"])
        .join(count_flow_usage(entities), "flow_uuid", "left")
        .select(*mismatched_flows.columns, "is_duplicate", "n_exchanges")
        .fillna({"is_duplicate": False, "n_exchanges": 0})
    )


def crosswalk_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each crosswalk target as missing, renamed, moved or ok in the library."""
    inputs = open_inputs(spark, source)
    targets = inputs.crosswalk.dropna(subset="target_uuid")
    target_ids = targets.selectExpr("'flows' AS kind", "target_uuid AS entity_id")
    flows = (
        get_library(inputs)
        .among(target_ids, ["flows"], fields_of("flows", "name", "category"))
        .select(
            col("entity_id").alias("target_uuid"),
            lit(True).alias("found"),
            col("doc.name").alias("library_name"),
            below_top_category(col("doc.category")).alias("library_context"),
        )
    )

    def has_mismatch(field: str) -> Column:
        expected = col(f"target_{field}")
        return bool_or(
            expected.isNotNull() & ~expected.eqNullSafe(col(f"library_{field}"))
        )

    status = (
        when(count("found") == 0, "missing")
        .when(has_mismatch("name"), "renamed")
        .when(has_mismatch("context"), "moved")
        .otherwise("ok")
    )
    usage = count_flow_usage(inputs.entities).selectExpr(
        "flow_uuid AS target_uuid", "n_processes"
    )
    usage = usage.join(broadcast_if_small(targets), "target_uuid", "left_semi")
    return (
        targets.join(flows, "target_uuid", "left")
        .groupBy("target_uuid")
        .agg(
            count("*").alias("n_entries"),
            F.max("library_name").alias("library_name"),
            status.alias("status"),
        )
        .join(usage, "target_uuid", "left")
        .fillna({"n_processes": 0})
    )


def stale_transport_processes(spark: SparkSession, source: Source) -> DataFrame:
    """Find earlier transport processes that a merge would not overwrite, with consumer counts."""
    model = Model(spark, source)
    fields = {
        **fields_of("processes", "name", "processDocumentation"),
        **exchange_fields("isInput", "defaultProvider"),
    }
    processes = current(
        model.inputs.entities,
        "processes",
        fields,
        "doc.name",
        col("doc.processDocumentation.validUntil").alias("valid_until"),
        input_provider_ids().alias("providers"),
    )
    processes = materialize(processes, "processes")
    consumer_counts = (
        processes.select("entity_id", explode("providers").alias("process_id"))
        .filter("entity_id != process_id")
        .groupBy("process_id")
        .agg(count("*").alias("n_users"))
    )
    released_ids = with_optimization_barrier(
        with_process_id(model.runs).select("process_id")
    ).distinct()
    return (
        processes.filter(col("name").startswith(TRANSPORT_PREFIX))
        .selectExpr("entity_id AS process_id", "repo", "name", "valid_until")
        .join(released_ids, "process_id", "left_anti")
        .join(consumer_counts, "process_id", "left")
        .fillna({"n_users": 0})
    )


def release_diff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare old and new grams of each emission for the processes a release would overwrite."""
    model = Model(spark, source, settings)
    stored_emissions = flatten_exchanges(model.inputs.entities, keep_empty=True).select(
        "process_id",
        when(is_mass_emission(), col("flow_uuid")).alias("flow_uuid"),
        expr("coalesce(amount, 0) * if(unit = 'kg', 1000, 1) AS old_g"),
    )
    stored_emissions = materialize(stored_emissions, "stored-emissions")
    stored_ids = stored_emissions.select("process_id").distinct()
    scenarios = with_optimization_barrier(
        with_process_id(model.scenarios).drop("process_name")
    )
    scenarios = materialize(
        scenarios.join(stored_ids, "process_id", "left_semi"), "overwritten"
    )

    old_emissions = stored_emissions.dropna(subset="flow_uuid").join(
        scenarios, "process_id", "left_semi"
    )
    new_emissions = model.exchanges(scenarios.drop("process_id"))
    new_emissions = new_emissions.filter(col("flow_type") == ELEMENTARY_FLOW)
    new_emissions = new_emissions.selectExpr(
        "process_id", "flow_uuid", "amount AS new_g"
    )
    return (
        old_emissions.unionByName(new_emissions, allowMissingColumns=True)
        .groupBy("process_id", "flow_uuid")
        .agg(F.sum("old_g").alias("old_g"), F.sum("new_g").alias("new_g"))
        .selectExpr(
            "process_id",
            "flow_uuid",
            "if(old_g IS NULL, 'added', if(new_g IS NULL, 'removed', 'both')) AS status",
            "old_g",
            "new_g",
            "try_divide(new_g, old_g) AS ratio",
        )
    )
