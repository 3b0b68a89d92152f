"""Extract the subset of the library that a release depends on, for import alongside it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wakeledger.operators.graph import compute_shortest_paths
from wakeledger.operators.library import (
    REFERRING_FIELDS,
    exchange_fields,
    referenced_ids,
)
from wakeledger.operators.links import link_citations, link_fuels
from wakeledger.operators.lookup import Library, StoredLibrary
from wakeledger.operators.scaling import join_lookup, materialize_lookup
from wakeledger.plans.ingest import get_or_create_catalogs
from wakeledger.plans.publishing import Draft
from wakeledger.session import run_concurrently
from wakeledger.sources.document_schemas import fields_of
from wakeledger.sources.documents import (
    read_headers,
    write_document_files,
    write_schema_marker,
    write_texts,
)
from wakeledger.sources.inputs import Inputs, Source, open_inputs
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import ENTITY_KEY, ENTITY_KINDS


def get_release_references(inputs: Inputs, library: Library) -> DataFrame:
    """Return the kind and ID of each fuel, provider and citation the manual tables reference."""
    fuels, citations = run_concurrently(
        inputs.fuel_map.sparkSession,
        lambda: link_fuels(inputs.fuel_map, library),
        lambda: link_citations(inputs.templates, library),
    )
    fuel_refs = fuels.selectExpr(
        "stack(2, 'flows', flow_uuid, 'processes', provider_id)"
    )
    return materialize_lookup(
        citations.select(ENTITY_KEY).union(fuel_refs).dropna().distinct()
    )


def resolve_dependencies(roots: DataFrame, library: Library) -> DataFrame:
    """Return the kind and ID of each entity reachable from ``roots``, with its minimum ``hops``.

    Only provider references can form chains of unbounded depth, so the traversal uses provider IDs
    alone. Other references are read only for the reachable processes.
    """
    providers = expr("array_distinct(doc.exchanges.defaultProvider.`@id`) AS providers")
    edges = library.current(
        "processes", exchange_fields("defaultProvider"), providers
    ).selectExpr(
        "explode(array_compact(providers)) AS node", "entity_id AS via", "1 AS weight"
    )
    start_nodes = roots.filter("kind = 'processes'").selectExpr(
        "entity_id AS node", "0 AS source"
    )
    paths = compute_shortest_paths(edges, start_nodes.withColumn("cost", lit(0)))
    reachable = paths.selectExpr(
        "'processes' AS kind", "node AS entity_id", "cost AS hops"
    )

    process_refs = library.current(
        "processes", REFERRING_FIELDS, referenced_ids().alias("ids")
    )
    dependencies = (
        join_lookup(process_refs, reachable.drop("kind"), ["entity_id"], "inner")
        .selectExpr("explode(ids) AS (kind, ids)", "hops")
        .selectExpr("kind", "explode(ids) AS entity_id", "hops + 1")
    )
    source_id = col("doc.source.`@id`").alias("source_id")
    dq_systems = library.current(
        "dq_systems", fields_of("dq_systems", "source"), source_id
    )
    dq_systems = join_lookup(
        dq_systems, roots.filter("kind = 'dq_systems'"), ["entity_id"], "left_semi"
    )
    return (
        roots.selectExpr(*ENTITY_KEY, "0 AS hops")
        .union(dependencies)
        .union(dq_systems.selectExpr("'sources'", "source_id", "1"))
        .dropna()
        .groupBy(ENTITY_KEY)
        .agg(F.min("hops").alias("hops"))
    )


def extract_background_library(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    file_per_document: bool = False,
) -> DataFrame:
    """Publish a release's fuels, providers and citations with their transitive dependencies.

    A process depends on its flows, providers, location, documentor and sources, and a data quality
    system on its source. Dependencies are resolved to any depth and across repositories. Documents
    are copied unchanged into a separate release under ``out`` (see ``published_folder``), then read
    back to build the result. IDs missing from the library are returned with ``found`` set to false
    and also listed in the ``reports`` folder.

    All lookups use the source's stored catalogs. If there are none, they are built first in one
    scan of the exports; run ``scan_entities`` beforehand to reuse them in other jobs.
    """
    inputs = open_inputs(spark, source)
    library = StoredLibrary(get_or_create_catalogs(inputs))
    dependencies = materialize(
        resolve_dependencies(get_release_references(inputs, library), library), "needed"
    )

    draft = Draft(spark, out, "background")
    entities = library.among(dependencies, ENTITY_KINDS, {}).select(
        *ENTITY_KEY, "repo", "doc_json"
    )
    part_name, write_fn = (
        ("files", write_document_files) if file_per_document else ("lines", write_texts)
    )
    documents = materialize(draft.watch(part_name, entities), "documents")
    run_concurrently(
        spark,
        lambda: write_fn(documents, draft.folder),
        lambda: draft.report(
            missing_entities=dependencies.join(documents, ENTITY_KEY, "left_anti")
        ),
    )
    write_schema_marker(spark, draft.folder)

    published = read_headers(
        spark, draft.publish(), {"name": "string", "version": "string"}
    )
    published = published.join(documents.select(*ENTITY_KEY, "repo"), ENTITY_KEY)
    return dependencies.join(
        published.withColumn("found", lit(True)), ENTITY_KEY, "left"
    ).selectExpr(
        *ENTITY_KEY, "hops", "found IS TRUE AS found", "repo", "name", "version"
    )
