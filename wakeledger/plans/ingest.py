"""Load manually maintained CSV files and exported JSON documents into typed tables."""

from collections import ChainMap
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from wakeledger.operators.entities import (
    get_latest_versions,
    get_latest_with_version_count,
    with_parsed_document,
)
from wakeledger.session import parallel_map, run_concurrently
from wakeledger.sources import files
from wakeledger.sources.catalogs import Catalogs
from wakeledger.sources.csv import find_csv_errors
from wakeledger.sources.document_schemas import fields_of
from wakeledger.sources.inputs import Inputs, Source, open_inputs
from wakeledger.sources.schemas import TABLES
from wakeledger.sources.scratch import materialize, create_scratch_folder, write_table
from wakeledger.sources.worksheets import ECA_ORIGINS, SHEETS, read_worksheets
from wakeledger.vocabulary import EXPORT_KEY, ENTITY_KINDS

MANUAL_TABLES = tuple(SHEETS)

_HEADER_FIELD_COLUMNS = {
    "@type": "entity_type",
    "name": "name",
    "category": "category",
    "version": "version",
    "lastChange": "last_change",
}


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and character counts and sums for each column in ``tables``.

    Columns are unpivoted into rows and pre-aggregated by value, so each table is scanned once.
    """

    def value_struct_expr(name: str, data_type: str) -> str:
        field = {"string": "text", "double": "number"}.get(data_type, "whole")
        value = f"unix_micros(`{name}`)" if data_type == "timestamp" else f"`{name}`"
        field_values = {"text": "NULL", "number": "NULL", "whole": "NULL", field: value}
        cast_template = "string({text}) AS text, double({number}) AS number, bigint({whole}) AS whole"
        return (
            f"struct('{name}' AS column_name, {cast_template.format(**field_values)})"
        )

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        struct_exprs = ", ".join(value_struct_expr(*column) for column in df.dtypes)
        unpivoted = df.selectExpr(f"inline(array({struct_exprs}))", "1 AS copies")
        # Add a zero-count placeholder per column so that empty tables still appear in the profile.
        placeholders = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(df.columns)).alias("column_name"), lit(0).alias("copies")
        )
        combined = unpivoted.unionByName(placeholders, allowMissingColumns=True)
        return combined.withColumn("table_name", lit(table_name))

    values = reduce(
        DataFrame.unionByName, (unpivot_table(*entry) for entry in tables.items())
    )
    return (
        values.groupBy("table_name", "column_name", "text", "number", "whole")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "is_null", expr("text IS NULL AND number IS NULL AND whole IS NULL")
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("sum(if(is_null, copies, 0)) AS n_null"),
            expr("count_if(NOT is_null) AS n_distinct"),
            expr("sum(copies * length(text)) AS n_chars"),
            expr("sum(copies * number) AS total"),
        )
    )


def load_csv_inputs(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    tables: Sequence[str] = MANUAL_TABLES,
) -> DataFrame:
    """Convert CSV inputs to typed ``<table>.parquet`` under ``out``, and profile the loaded tables.

    A missing column or an unparseable value fails the job. Any other job can use ``out`` as input.
    """
    inputs, out = open_inputs(spark, source), out or create_scratch_folder(
        spark, "tables"
    )
    loaded = parallel_map(
        spark, lambda name: write_table(inputs[name], f"{out}/{name}.parquet"), tables
    )
    return profile_columns(dict(zip(tables, loaded)))


def audit_csv_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Report all errors in a folder's CSV tables, unlike loading, which fails on the first.

    Each error includes its table, ``file``, ``record`` number (the header is record 1) and
    ``fault``: one of ``missing_column``, ``other_headings``, ``ragged_row``,
    ``unreadable_value`` or ``unclosed_quote``. Tables without errors will load successfully.
    """
    table_names = [
        name for name in TABLES if files.exists(spark, f"{source}/{name}.csv")
    ]
    if not table_names:
        raise FileNotFoundError(f"{source} holds no input table as CSV")

    def find_table_errors(name: str) -> DataFrame:
        errors = find_csv_errors(spark, f"{source}/{name}.csv", TABLES[name])
        return errors.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, parallel_map(spark, find_table_errors, table_names))


def load_worksheets(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    eca_origins: Sequence[str] = ECA_ORIGINS,
) -> DataFrame:
    """Convert a folder of analysts' worksheets to typed tables under ``out``, and profile them.

    ``eca_origins`` lists the origins in an emission control area, unless the worksheets define them.
    """
    return load_csv_inputs(spark, read_worksheets(spark, source, eca_origins), out)


def parse_exports(entities: DataFrame) -> DataFrame:
    """Parse each document once and materialize the fields of all entity kinds, plus ``fault``."""
    parsed = with_parsed_document(entities, ChainMap(*map(fields_of, ENTITY_KINDS)))
    return materialize(parsed.select(*entities.columns, "fault", "doc.*"), "parsed")


def store_library(parsed: DataFrame, folder: str) -> Catalogs:
    """Write each entity's latest valid version to the catalog for its kind."""

    def build_catalog(kind: str) -> DataFrame:
        versions = parsed.filter(col("fault").isNull() & (col("kind") == kind))
        return get_latest_versions(
            versions.select(*EXPORT_KEY, *fields_of(kind), "doc_json")
        )

    return Catalogs.write(
        parsed.sparkSession,
        folder,
        {kind: build_catalog(kind) for kind in ENTITY_KINDS},
    )


def get_or_create_catalogs(inputs: Inputs) -> Catalogs:
    """Return the inputs' stored catalogs, or build temporary ones from the exports if missing."""
    if inputs.catalogs:
        return inputs.catalogs
    parsed = parse_exports(inputs.entities)
    return store_library(parsed, create_scratch_folder(parsed.sparkSession, "library"))


def scan_entities(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Load an exported library into typed catalogs, and list its current entities.

    Under ``out``, ``catalog/<kind>`` stores each entity's latest valid version, both as raw JSON and
    in that kind's declared schema, and ``quarantine`` stores unparseable rows with a reason. Other
    jobs can use ``out`` as their library to look up names and IDs without re-parsing the exports.
    """
    out = out or create_scratch_folder(spark, "entities")
    parsed = parse_exports(open_inputs(spark, source).entities)
    quarantined = parsed.filter("fault IS NOT NULL").selectExpr(
        *EXPORT_KEY, "doc_json", "fault AS reason"
    )
    run_concurrently(
        spark,
        lambda: store_library(parsed, out),
        lambda: quarantined.write.parquet(f"{out}/quarantine"),
    )

    valid = parsed.filter("fault IS NULL")
    latest = get_latest_with_version_count(
        valid.select(*EXPORT_KEY, *_HEADER_FIELD_COLUMNS).withColumnsRenamed(
            _HEADER_FIELD_COLUMNS
        )
    )
    return latest.select(*EXPORT_KEY, *_HEADER_FIELD_COLUMNS.values(), "n_versions")
