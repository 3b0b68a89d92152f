"""Prepare the library for linking: repair flow and provider references, and resolve units."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit

from wakeledger.functions.splicing import patch_references
from wakeledger.operators.entities import current, get_current_documents
from wakeledger.operators.library import (
    exchange_fields,
    flatten_exchanges,
    standard_flow_id,
)
from wakeledger.operators.scaling import (
    join_lookup,
    join_small_lookup,
    materialize_lookup,
)
from wakeledger.operators.units import build_unit_lookup
from wakeledger.session import run_concurrently
from wakeledger.sources.document_schemas import fields_of, struct_of
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.schemas import TABLES
from wakeledger.sources.scratch import materialize, create_scratch_folder, write_table
from wakeledger.vocabulary import ENTITY_KEY, PRODUCT_FLOW


def resolve_exchange_units(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each library exchange's unit in the target database and convert its amount.

    Amounts are converted to the flow's reference unit. If that fails, ``status`` gives the reason:
    the unit or flow is unknown, the flow lacks the unit's property, or a factor is missing or zero.
    """
    inputs = open_inputs(spark, source)
    flow_properties = expr(
        "transform(doc.flowProperties, p -> struct(p.flowProperty.`@id` AS id, p.conversionFactor))"
    )
    fields = fields_of("flows", "flowProperties")
    flows = current(inputs.entities, "flows", fields, flow_properties.alias("measures"))
    flows = flows.selectExpr("entity_id AS flow_uuid", "measures", "true AS known_flow")
    exchanges = flatten_exchanges(inputs.entities).select(
        "process_id", "seq", "flow_uuid", "unit", "amount"
    )
    exchanges, flows = run_concurrently(
        spark,
        partial(materialize, exchanges, "exchanges"),
        partial(materialize, flows, "flows"),
    )
    with_flows = join_lookup(exchanges, flows, ["flow_uuid"])
    converted_amount = "amount * unit_factor / measure.conversionFactor"
    status = """CASE
        WHEN unit_id IS NULL THEN 'unknown_unit'
        WHEN known_flow IS NULL THEN 'unknown_flow'
        WHEN measure IS NULL THEN 'wrong_property'
        WHEN nvl(unit_factor, 0) = 0 OR nvl(measure.conversionFactor, 0) = 0 THEN 'no_factor'
        ELSE 'ok'
    END"""
    return (
        join_small_lookup(
            with_flows,
            materialize_lookup(build_unit_lookup(inputs.units)),
            ["unit"],
            "left",
        )
        .withColumn(
            "measure", expr("get(filter(measures, m -> m.id = property_id), 0)")
        )
        .withColumn("status", expr(status))
        .selectExpr(
            "process_id",
            "seq",
            "unit_id",
            "property_id",
            "status",
            f"if(status = 'ok', {converted_amount}, NULL) AS ref_amount",
        )
    )


def _find_required_repairs(library: DataFrame) -> DataFrame:
    """Return one row per exchange and required ``repair``, with the old and new ids."""
    flows, processes = (
        library.filter(col("kind") == kind) for kind in ("flows", "processes")
    )
    exchanges = processes.selectExpr(
        "entity_id", "posexplode(exchanges) AS (place, e)"
    ).selectExpr(
        "entity_id",
        "place",
        "e.flow.`@id` AS flow_uuid",
        "e.defaultProvider.`@id` AS provider_id",
        f"e.isInput AND e.flow.flowType = '{PRODUCT_FLOW}' AS is_bought",
    )

    nonstandard_flows = flows.filter("entity_id != standard_id").selectExpr(
        "entity_id AS flow_uuid", "standard_id AS new_id"
    )
    duplicate_flows = join_lookup(
        nonstandard_flows,
        flows.selectExpr("entity_id AS new_id"),
        ["new_id"],
        "left_semi",
    )
    flow_repairs = join_lookup(
        exchanges, materialize(duplicate_flows, "twins"), ["flow_uuid"], "inner"
    )

    producers = (
        processes.withColumn(
            "made", expr("filter(exchanges, e -> e.isQuantitativeReference)")
        )
        .selectExpr("entity_id", "name", "if(size(made) = 1, made[0], NULL) AS made")
        .filter("made.amount > 0 AND made.isInput IS NOT TRUE")
        .groupBy(col("made.flow.`@id`").alias("flow_uuid"))
        .agg(expr("min(struct(entity_id AS new_id, name AS new_name)) AS maker"))
    )
    provider_ids = processes.selectExpr("entity_id AS provider_id")
    unmatched_inputs = join_lookup(
        exchanges.filter("is_bought"), provider_ids, ["provider_id"], "left_anti"
    )
    provider_repairs = join_lookup(
        unmatched_inputs,
        materialize(producers, "makers"),
        ["flow_uuid"],
        "left",
        exchanges,
    )
    return provider_repairs.selectExpr(
        "entity_id", "place", "'provider' AS repair", "provider_id AS old_id", "maker.*"
    ).union(
        flow_repairs.selectExpr(
            "entity_id", "place", "'flow'", "flow_uuid", "new_id", "NULL"
        )
    )


def repair_library(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write a copy of the current library with its references repaired, and return the repairs.

    ``flow``: an exchange whose flow duplicates a standard flow is remapped to the standard flow.
    ``provider``: a product input without a current provider is assigned the product's producer with
    the smallest id; ``new_id`` is null if there is none. All other document content is unchanged.
    The library is written to ``entities.parquet`` under ``out``, for other jobs to use as a source.
    """
    fields = {**fields_of("flows", "name", "category", "flowType"), **exchange_fields()}
    columns = list(TABLES["entities"])
    library = get_current_documents(open_inputs(spark, source).entities, fields).select(
        *columns, "doc.name", "doc.exchanges", standard_flow_id().alias("standard_id")
    )
    library = materialize(library, "library")
    repairs = _find_required_repairs(library).groupBy(
        lit("processes").alias("kind"), "entity_id"
    )
    repair_list = expr(
        "collect_list(struct(place, repair, old_id, new_id, new_name)) AS repairs"
    )
    repairs = materialize(repairs.agg(repair_list), "repairs")

    documents = library.select(columns)
    patched_json = patch_references("doc_json", "repairs")
    repaired = documents.join(repairs, ENTITY_KEY).withColumn("doc_json", patched_json)
    written = write_table(
        repaired.select(columns).unionByName(
            documents.join(repairs, ENTITY_KEY, "left_anti")
        ),
        f"{out or create_scratch_folder(spark, 'repaired')}/entities.parquet",
    )
    stored_exchanges = from_json(
        "doc_json", struct_of({"exchanges": "array<string>"})
    ).exchanges
    json_path = """if(repair = 'flow', "$.flow['@id']", "$.defaultProvider['@id']")"""
    return (
        written.join(repairs, ENTITY_KEY)
        .select("entity_id", "repairs", stored_exchanges.alias("stored"))
        .select("entity_id", "stored", inline("repairs"))
        .selectExpr(
            "entity_id AS process_id",
            "place + 1 AS seq",
            "repair",
            "old_id",
            f"if(new_id IS NULL, NULL, get_json_object(stored[place], {json_path})) AS new_id",
        )
    )
