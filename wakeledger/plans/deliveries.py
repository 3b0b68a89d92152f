"""Incrementally update a stored library from a delivery of zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wakeledger.operators.scaling import join_lookup
from wakeledger.plans.ingest import get_or_create_catalogs, parse_exports
from wakeledger.session import run_concurrently
from wakeledger.sources.archives import Archives
from wakeledger.sources.catalogs import Catalogs
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize, create_scratch_folder
from wakeledger.vocabulary import ENTITY_KEY, EXPORT_KEY, ENTITY_KINDS

# Unique key of an archive member, also used as the sort order for picking the latest one.
_MEMBER_COLUMNS = ["exported_at", "archive", "path"]


def compare_members(members: DataFrame, library: Catalogs) -> DataFrame:
    """Flag whether each member's entity is in the library, and whether size and checksum match."""
    checksums = library.entities().selectExpr(
        *ENTITY_KEY,
        "struct(crc32(doc_json) AS crc, bigint(octet_length(doc_json)) AS size) AS held",
    )
    return join_lookup(
        members, materialize(checksums, "checksums"), ENTITY_KEY
    ).selectExpr(
        *members.columns,
        "held IS NOT NULL AS is_known",
        "held <=> struct(crc, size) AS is_same",
    )


def _determine_import_actions(compared: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the import ``action`` and latest readable archive member for each incoming entity."""
    candidates = compared.select(
        *ENTITY_KEY, *_MEMBER_COLUMNS, "is_known", "is_same", expr("is_same AS usable")
    )
    parse_results = parsed.selectExpr(
        *ENTITY_KEY, *_MEMBER_COLUMNS, "false", "false", "fault IS NULL"
    )
    latest_member = expr(
        f"max(struct({', '.join(_MEMBER_COLUMNS)}, is_same)) FILTER (WHERE usable) AS last"
    )
    action_expr = """CASE
        WHEN last IS NULL THEN 'broken'
        WHEN last.is_same THEN 'unchanged'
        WHEN is_known THEN 'overwritten'
        ELSE 'inserted'
    END"""
    entities = (
        candidates.union(parse_results)
        .groupBy(ENTITY_KEY)
        .agg(latest_member, F.max("is_known").alias("is_known"))
    )
    return entities.selectExpr(
        *ENTITY_KEY,
        f"{action_expr} AS action",
        *(f"last.{key}" for key in _MEMBER_COLUMNS),
    )


def import_archives(
    spark: SparkSession,
    source: Source,
    archives: str,
    repo: str = "delivery",
    out: str | None = None,
    unpack_all: bool = False,
) -> DataFrame:
    """Upsert documents from the ``archives`` folder into the library and report the changes.

    Most documents do not change between database versions. A member whose size and CRC-32 in the
    archive directory match the stored text is marked ``unchanged`` without being extracted or
    parsed. About one edit in four billion preserves both; set ``unpack_all`` to extract everything.
    Other entities are ``inserted`` or ``overwritten`` under ``repo``, or marked ``broken`` if none
    of their members is readable, in which case the existing version is kept. The latest archive
    takes precedence.

    New catalogs and a quarantine go to ``out``, as in ``scan_entities``. The old ones are kept.
    """
    out, inputs = out or create_scratch_folder(spark, "imported"), open_inputs(
        spark, source
    )
    delivery = Archives(spark, archives)
    old_catalogs, members = run_concurrently(
        spark, lambda: get_or_create_catalogs(inputs), delivery.members
    )
    is_unchanged = col("is_same") & lit(not unpack_all)
    compared = materialize(
        compare_members(members, old_catalogs).withColumn("is_same", is_unchanged),
        "members",
    )
    raw_documents = delivery.read(compared.filter("NOT is_same")).withColumn(
        "repo", lit(repo)
    )
    parsed = parse_exports(raw_documents)
    actions = materialize(_determine_import_actions(compared, parsed), "decisions")
    changes = materialize(
        actions.filter("action IN ('inserted', 'overwritten')"), "changes"
    )

    def merge_catalog(kind: str) -> DataFrame:
        unchanged = old_catalogs[kind].join(changes, ENTITY_KEY, "left_anti")
        upserts = parsed.filter(col("kind") == kind).join(
            changes, _MEMBER_COLUMNS, "left_semi"
        )
        return unchanged.union(upserts.select(unchanged.columns)).sortWithinPartitions(
            "entity_id"
        )

    quarantined = parsed.filter("fault IS NOT NULL")
    quarantined = quarantined.selectExpr(
        *EXPORT_KEY, "doc_json", "nvl(damage, fault) AS reason", "archive"
    )
    new_catalogs, _ = run_concurrently(
        spark,
        lambda: Catalogs.write(
            spark, out, {kind: merge_catalog(kind) for kind in ENTITY_KINDS}
        ),
        lambda: quarantined.write.parquet(f"{out}/quarantine"),
    )
    names = new_catalogs.select(*ENTITY_KEY, "name")
    return actions.select(*ENTITY_KEY, "action").join(names, ENTITY_KEY, "left")
