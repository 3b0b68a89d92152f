"""Flattened views of the library's nested process and flow documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from wakeledger.functions.identifiers import name_uuid
from wakeledger.functions.text import below_top_category
from wakeledger.operators.entities import current
from wakeledger.operators.links import link_citations
from wakeledger.operators.lookup import Library
from wakeledger.sources.document_schemas import ID, fields_of, list_of, struct_of
from wakeledger.vocabulary import ELEMENTARY_FLOW

# Exchange fields used in calculations; display names and free text are skipped during parsing.
_EXCHANGE = {
    "amount": "double",
    "isInput": "boolean",
    "isQuantitativeReference": "boolean",
    "flow": struct_of({**ID, "flowType": "string"}),
    "unit": struct_of({"name": "string"}),
    "defaultProvider": struct_of(ID),
    "dqEntry": "string",
}

REFERRING_FIELDS = {
    "exchanges": list_of({"flow": struct_of(ID), "defaultProvider": struct_of(ID)}),
    "location": struct_of(ID),
    "processDocumentation": struct_of(
        {"dataDocumentor": struct_of(ID), "sources": list_of(ID)}
    ),
}


def exchange_fields(*names: str) -> dict[str, str]:
    """Return the schema of a process's exchange array, pruned to ``names`` if any are given."""
    return {
        "exchanges": list_of({name: _EXCHANGE[name] for name in names or _EXCHANGE})
    }


def input_provider_ids() -> Column:
    """Return the distinct provider ids of a parsed process's input exchanges."""
    return expr(
        "array_distinct(array_compact(filter(doc.exchanges, e -> e.isInput).defaultProvider.`@id`))"
    )


def flatten_exchanges(entities: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode current processes into one row per exchange.

    ``per_unit`` is the amount per unit of product. It is null unless the process has exactly one
    reference exchange, with a nonzero amount. With ``keep_empty``, a process without exchanges
    gets one placeholder row.
    """
    processes = current(entities, "processes", exchange_fields(), "doc.exchanges")
    reference_amounts = expr("filter(exchanges, e -> e.isQuantitativeReference).amount")
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded = (
        processes.withColumn("products", reference_amounts)
        .withColumn("output", when(size("products") == 1, get("products", 0)))
        .select(
            "entity_id", "repo", "output", explode_fn("exchanges").alias("place", "e")
        )
    )
    return exploded.selectExpr(
        "entity_id AS process_id",
        "repo",
        "place + 1 AS seq",
        "e.flow.`@id` AS flow_uuid",
        "e.flow.flowType AS flow_type",
        "e.unit.name AS unit",
        "e.amount",
        "coalesce(e.isInput, false) AS is_input",
        "coalesce(e.isQuantitativeReference, false) AS is_reference",
        "e.defaultProvider.`@id` AS provider_id",
        "e.dqEntry AS dq_entry",
        "try_divide(e.amount, output) AS per_unit",
    )


def is_mass_emission() -> Column:
    """Return whether a flattened exchange is an elementary output in g or kg with a flow id."""
    return expr(
        f"flow_type = '{ELEMENTARY_FLOW}' AND NOT is_input"
        " AND unit IN ('g', 'kg') AND flow_uuid IS NOT NULL"
    )


def flatten_flow_properties(entities: DataFrame) -> DataFrame:
    """Explode current flows into one row per property, with its amount per kg in ``per_kg``."""
    fields = fields_of("flows", "flowProperties")
    flows = current(
        entities, "flows", fields, col("doc.flowProperties").alias("properties")
    )
    mass = expr(
        "get(filter(properties, p -> p.flowProperty.refUnit = 'kg'), 0).conversionFactor"
    )
    exploded = flows.withColumn("mass", mass).select(
        "entity_id", "mass", posexplode("properties").alias("place", "p")
    )
    return exploded.selectExpr(
        "entity_id AS flow_uuid",
        "place + 1 AS seq",
        "p.flowProperty.name AS property_name",
        "p.flowProperty.refUnit AS unit",
        "p.conversionFactor AS factor",
        "coalesce(p.isRefFlowProperty, false) AS is_reference",
        "try_divide(p.conversionFactor, mass) AS per_kg",
    )


def standard_flow_id() -> Column:
    """Derive a parsed elementary flow's id from its name and context; null for other flows."""
    context = below_top_category(col("doc.category"))
    is_eligible = expr(f"doc.flowType = '{ELEMENTARY_FLOW}' AND doc.name IS NOT NULL")
    return when(
        is_eligible & context.isNotNull(), name_uuid("doc.name", context, lit("kg"))
    )


def count_flow_usage(entities: DataFrame) -> DataFrame:
    """Count the exchanges and distinct current processes that use each flow."""
    flow_ids = col("doc.exchanges.flow.`@id`").alias("flow_ids")
    processes = current(entities, "processes", exchange_fields("flow"), flow_ids)
    return (
        processes.select("entity_id", explode("flow_ids").alias("flow_uuid"))
        .groupBy("flow_uuid")
        .agg(
            count("*").alias("n_exchanges"),
            count_distinct("entity_id").alias("n_processes"),
        )
    )


def referenced_ids() -> Column:
    """Map each entity kind to the ids referenced by a process parsed with ``REFERRING_FIELDS``."""
    return expr("""map(
            'flows', doc.exchanges.flow.`@id`,
            'processes', doc.exchanges.defaultProvider.`@id`,
            'locations', array(doc.location.`@id`),
            'actors', array(doc.processDocumentation.dataDocumentor.`@id`),
            'sources', doc.processDocumentation.sources.`@id`
        )""")


def get_flow_quality_scale(templates: DataFrame, library: Library) -> DataFrame:
    """Return the cited flow quality system's indicators with their position, name and ``scores``.

    Indicators are deduplicated by position, keeping the first. ``has_uncertainties`` indicates
    whether the system declares the uncertainty factors of its scores to be valid.
    """
    citation = templates.filter(
        "field_group = 'dq_systems' AND field_name = 'flow_dq_system'"
    )
    dq_system = link_citations(citation, library)
    fields = fields_of("dq_systems", "indicators", "hasUncertainties")
    doc = from_json("doc_json", struct_of(fields))
    indicators = posexplode(doc.indicators).alias("place", "entry")
    return (
        dq_system.select(
            indicators, doc.hasUncertainties.eqNullSafe(True).alias("has_uncertainties")
        )
        .groupBy(col("entry.position").alias("indicator"), "has_uncertainties")
        .agg(min_by("entry", "place").alias("entry"))
        .selectExpr("* EXCEPT (entry)", "entry.name AS indicator_name", "entry.scores")
    )
