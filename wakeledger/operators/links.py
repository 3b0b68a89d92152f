"""Resolve names in manually maintained tables to library entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from wakeledger.functions.numbers import coalesce_one
from wakeledger.operators.lookup import Library
from wakeledger.operators.scaling import broadcast_if_small
from wakeledger.session import run_concurrently

# Template groups whose body references an entity of that kind by name or, for locations, by id.
_CITED_BY_NAME = ("sources", "actors", "dq_systems")
_CITED_BY_ID = ("locations",)


def link_fuels(fuel_map: DataFrame, library: Library) -> DataFrame:
    """Look up each mapped fuel's product flow and provider in the mapping's target repository.

    Only current names are matched, and ties resolve to the smallest id. Unmatched ids are null.
    """
    lookup_keys = fuel_map.selectExpr(
        "source_name",
        "target_repo AS repo",
        "stack(2, 'flows', target_name, 'processes', provider) AS (kind, name)",
    )
    candidates = (
        library.named(
            lookup_keys.drop("source_name"),
            ["flows", "processes"],
            {"category": "string"},
        )
        .select("kind", "entity_id", "repo", "doc.name", "doc.category")
        .join(broadcast_if_small(lookup_keys), ["kind", "repo", "name"])
    )
    flow_id = when(col("kind") == "flows", col("entity_id"))
    resolved = candidates.groupBy("source_name").agg(
        F.min(flow_id).alias("flow_uuid"),
        min_by("category", flow_id).alias("context"),
        F.min(when(col("kind") == "processes", col("entity_id"))).alias("provider_id"),
    )
    return fuel_map.join(resolved, "source_name", "left").select(
        col("source_name").alias("fuel"),
        "flow_uuid",
        col("target_name").alias("name"),
        "context",
        col("target_unit").alias("unit"),
        coalesce_one("conversion_factor").alias("conversion_factor"),
        "provider_id",
    )


def link_citations(templates: DataFrame, library: Library) -> DataFrame:
    """Resolve each citation in the templates to an entity and its ``doc_json``.

    ``n_matches`` counts candidates across all repositories; the one with the smallest id is
    selected. Unmatched citations are kept with null entity columns.
    """
    citations = templates.selectExpr("field_group AS kind", "field_name", "body")
    by_name, by_id = (
        col("kind").isin(*kinds) for kinds in (_CITED_BY_NAME, _CITED_BY_ID)
    )
    names = citations.filter(by_name).selectExpr("kind", "body AS name")
    ids = citations.filter(by_id).selectExpr("kind", "body AS entity_id")
    fields = {"name": "string", "@type": "string", "version": "string"}
    name_matches, id_matches = run_concurrently(
        templates.sparkSession,
        lambda: library.named(names, _CITED_BY_NAME, fields),
        lambda: library.among(ids, _CITED_BY_ID, fields),
    )
    body = when(by_id, col("entity_id")).otherwise(col("doc.name")).alias("body")
    entity_type = col("doc")["@type"].alias("entity_type")
    entity_struct = struct(
        "entity_id", entity_type, "doc.name", "doc.version", "doc_json"
    )
    resolved = (
        name_matches.union(id_matches)
        .groupBy("kind", body)
        .agg(
            count("*").alias("n_matches"),
            min_by(entity_struct, "entity_id").alias("entity"),
        )
    )
    joined = citations.filter(by_name | by_id).join(resolved, ["kind", "body"], "left")
    return joined.selectExpr(
        "kind", "field_name", "nvl(n_matches, 0) AS n_matches", "entity.*"
    )
