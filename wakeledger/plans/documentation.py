"""Process documentation for a release: attributes, rendered texts and citations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from wakeledger.operators.links import link_citations
from wakeledger.operators.lookup import get_library
from wakeledger.operators.metadata import (
    constant_attribute_exprs,
    load_text_templates,
    get_token_values,
    with_exchange_counts,
    with_rendered_texts,
)
from wakeledger.operators.scaling import with_optimization_barrier
from wakeledger.operators.scenarios import with_process_id
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs


def process_attributes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attributes that are constant within each process, for use in text templates.

    A process that merges two subtypes has no subtype, and one without emissions has no capacity.
    """
    model = Model(spark, source, settings)
    scenarios = with_process_id(model.with_vessel(model.scenarios))
    return (
        with_exchange_counts(scenarios, model.exchange_rates)
        .groupBy("process_id")
        .agg(*map(expr, constant_attribute_exprs()), count("*").alias("n_scenarios"))
    )


def process_metadata(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render every text template with each process's vessel, route, fuel and settings."""
    inputs = open_inputs(spark, source)
    attributes = process_attributes(spark, inputs, settings)
    rendered = with_rendered_texts(
        attributes, load_text_templates(inputs.templates), settings
    )
    texts = with_optimization_barrier(rendered.select("process_id", "texts"))
    return texts.select("process_id", explode("texts").alias("field_name", "rendered"))


def unresolved_tokens(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List tokens left unresolved after rendering, by field, and count the affected processes."""
    tokens = get_token_values(settings)
    token_checks = ", ".join(
        f"if(contains(rendered, '{token}'), '{token}', NULL)" for token in tokens
    )
    return (
        process_metadata(spark, source, settings)
        .filter(col("rendered").contains("["))
        .withColumn("token", expr(f"explode(array({token_checks}))"))
        .filter(col("token").isNotNull())
        .groupBy("field_name", "token")
        .agg(
            count("*").alias("n_processes"),
            F.min("process_id").alias("first_process_id"),
        )
    )


def resolve_references(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each cited source, actor, data quality system and location to its library entity."""
    inputs = open_inputs(spark, source)
    return link_citations(inputs.templates, get_library(inputs)).drop("doc_json")
