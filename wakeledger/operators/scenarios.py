"""Deduplicate submitted runs into scenarios and derive their identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from wakeledger.functions.identifiers import (
    name_uuid,
    process_name,
    reference_flow_name,
)
from wakeledger.settings import Publishing
from wakeledger.vocabulary import SCENARIO_KEY


def is_complete() -> Column:
    """Return a predicate that checks that a run's ports, fuel and vessel are all non-null."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in SCENARIO_KEY))


def complete_runs(runs: DataFrame) -> DataFrame:
    """Return the id and scenario key of each complete run."""
    return runs.filter(is_complete()).select("run_id", *SCENARIO_KEY)


def get_distinct_scenarios(runs: DataFrame) -> DataFrame:
    """Return one row per scenario with ``n_runs``, the number of times it was submitted."""
    return (
        runs.filter(is_complete()).groupBy(SCENARIO_KEY).agg(count("*").alias("n_runs"))
    )


def scenario_hash() -> Column:
    """Hash the scenario key for repartitioning.

    Given the key columns directly, Spark would reuse the aggregation's few, large partitions.
    """
    return xxhash64(*SCENARIO_KEY)


def with_process_id(df: DataFrame) -> DataFrame:
    """Add ``process_name`` and ``process_id``. Subtypes and case variants share an id."""
    processes = df.withColumn("process_name", process_name())
    return processes.withColumn("process_id", name_uuid("process_name"))


def with_product(processes: DataFrame, publishing: Publishing) -> DataFrame:
    """Add the reference flow's ``product_name`` and ``product_uuid``, based on ``process_name``."""
    return processes.withColumn(
        "product_name", reference_flow_name("process_name")
    ).withColumn(
        "product_uuid", name_uuid("product_name", lit(publishing.flow_context))
    )


def with_identity(df: DataFrame, publishing: Publishing) -> DataFrame:
    """Add the names and ids of the process and its reference flow."""
    return with_product(with_process_id(df), publishing)
