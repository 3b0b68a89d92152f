"""Suggest library flows for unmapped pollutants and fuels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
    substring_index,
    when,
    xxhash64,
)

from wakeledger.functions.text import (
    below_top_category,
    plain_form,
    normalize_cas_number,
    strip_zone_tag,
)
from wakeledger.operators.entities import current
from wakeledger.operators.exchanges import get_crosswalk_entries, get_emission_cells
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import broadcast_if_small, materialize_lookup
from wakeledger.plans.model import Model
from wakeledger.session import run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.document_schemas import fields_of
from wakeledger.sources.inputs import Source
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import ELEMENTARY_FLOW, PRODUCT_FLOW

SOURCE_KEY = ["source_kind", "source_name", "source_context"]

# Priors learned from existing mappings, as (source column, target column, maximum penalty). A flow
# whose target value never occurs with the source value loses that fraction of its score.
MAPPING_PRIORS = (
    ("source_context", "flow_context", 0.1),
    ("leg", "flow_context", 0.1),
    ("source_kind", "repo", 0.1),
)

# Down-weight names that match only without their qualifier, as in "Gas oil, at terminal".
UNQUALIFIED_WEIGHT = 0.95


def _trigrams(name: str) -> Column:
    """Return the distinct trigrams of a normalized name padded with start and end markers."""
    padded = concat(lit("^"), plain_form(name), lit("$"))
    return array_distinct(regexp_extract_all(padded, lit("(?=(.{3}))"), 1))


def _cas_number_token(code: str) -> Column:
    """Return a CAS number as a single token, or null for other codes."""
    digits = normalize_cas_number(code)
    return when(digits.isNotNull(), array(concat(lit("CAS "), digits)))


def _formula_token(text: str) -> Column:
    """Return a chemical formula as a single token, since a near match is a different substance."""
    return array(concat(lit("formula "), text))


def _load_library_flows(entities: DataFrame) -> DataFrame:
    flow_type = col("doc.flowType")
    source_kind = when(flow_type == ELEMENTARY_FLOW, "pollutant").when(
        flow_type == PRODUCT_FLOW, "fuel"
    )
    flows = current(
        entities,
        "flows",
        fields_of(
            "flows", "name", "category", "flowType", "cas", "formula", "synonyms"
        ),
        source_kind.alias("source_kind"),
        col("doc.name").alias("flow_name"),
        below_top_category(col("doc.category")).alias("flow_context"),
        "doc.cas",
        "doc.formula",
        "doc.synonyms",
    )
    return materialize(flows.withColumnRenamed("entity_id", "flow_uuid"), "flows")


def _get_declared_mappings(model: Model) -> DataFrame:
    """Return each pollutant-context pair and each fuel, with its target flow and name, if any."""
    sources = get_emission_cells(model.cell_factors, model.settings)
    sources = sources.select(
        "pollutant", "source_context", lit(True).alias("needed")
    ).distinct()
    entries = get_crosswalk_entries(model.inputs.crosswalk)
    pollutants = sources.join(
        entries, ["pollutant", "source_context"], "full"
    ).selectExpr(
        "'pollutant' AS source_kind",
        "pollutant AS source_name",
        "source_context",
        "needed",
        "flow_uuid",
        "name AS target_name",
    )
    distinct_fuels = model.inputs.emission_factors.select("fuel").distinct()
    fuels = distinct_fuels.join(model.fuel_links, "fuel", "full").selectExpr(
        "'fuel'", "fuel", "''", "true", "flow_uuid", "name"
    )
    return materialize_lookup(pollutants.union(fuels))


def _build_search_terms(
    unmapped: DataFrame, declared_mappings: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Tokenize the names, target names and codes that share an unmapped source's normalized name."""
    sources = unmapped.select(
        "source_kind", "source_name", plain_form("source_name").alias("plain")
    )
    mapping_tokens = array(
        _trigrams("source_name"),
        _formula_token("source_name"),
        _trigrams("target_name"),
    )
    pollutant_tokens = array(
        _trigrams("pollutant"), _cas_number_token("pollutant_code")
    )
    species = plain_form(strip_zone_tag(col("pollutant")))
    tokens_by_name = (
        declared_mappings.select(
            "source_kind", plain_form("source_name"), explode(mapping_tokens)
        )
        .union(pollutants.select(lit("pollutant"), species, explode(pollutant_tokens)))
        .toDF("source_kind", "plain", "tokens")
    )
    return (
        sources.distinct()
        .join(tokens_by_name.distinct(), ["source_kind", "plain"])
        .withColumns({"clue": xxhash64("tokens"), "clue_size": size("tokens")})
        .selectExpr("* EXCEPT (plain, tokens)", "explode(tokens) AS token")
    )


def _compute_similarities(flows: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Compute the best weighted Dice similarity for each source-flow pair that shares a token."""
    flow_cols = ["flow_uuid", "flow_name", "flow_context", "repo"]
    names_expr = f"""concat(
        array(
            struct(flow_name AS text, 1D AS weight),
            struct(substring_index(flow_name, ', ', 1) AS text, {UNQUALIFIED_WEIGHT}D AS weight)
        ),
        transform(split(coalesce(synonyms, ''), ';'), s -> struct(s AS text, 1D AS weight))
    )"""
    name_tokens = flows.selectExpr("*", f"inline({names_expr})").withColumn(
        "tokens", _trigrams("text")
    )
    codes = explode(array(_cas_number_token("cas"), _formula_token("formula")))
    code_tokens = flows.withColumn("weight", lit(1.0)).withColumn("tokens", codes)
    flow_tokens = (
        name_tokens.unionByName(code_tokens, allowMissingColumns=True)
        .repartition("flow_uuid")
        .groupBy("source_kind", *flow_cols, "tokens")
        .agg(F.max("weight").alias("weight"))
        .withColumns({"label": xxhash64("tokens"), "size": size("tokens")})
        .selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")
    )
    return (
        flow_tokens.join(broadcast_if_small(search_terms), ["source_kind", "token"])
        .groupBy("source_kind", "source_name", *flow_cols, "label", "clue")
        .agg(expr("count(1) * max(2 * weight / (size + clue_size)) AS similarity"))
        .groupBy("source_kind", "source_name", *flow_cols)
        .agg(F.round(F.max("similarity"), 6).alias("similarity"))
    )


def _with_score(candidates: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add ``score``: the similarity, penalized for contexts and repos rare in existing mappings."""
    leg = substring_index("source_context", "/", -1)
    candidates = candidates.withColumn("leg", leg)
    mapped = mapped.withColumn("leg", leg)
    prior_weight = lit(1.0)
    for source_col, target_col, max_penalty in MAPPING_PRIORS:
        normalized_count = col("count") / F.max("count").over(
            Window.partitionBy(source_col)
        )
        counts = mapped.groupBy(source_col, target_col).count()
        prior = counts.select(
            source_col, target_col, normalized_count.alias(f"by_{source_col}")
        )
        candidates = candidates.join(
            broadcast_if_small(prior), [source_col, target_col], "left"
        )
        prior_weight -= max_penalty * (1 - coalesce(f"by_{source_col}", lit(0.0)))
    return candidates.withColumn("score", col("similarity") * prior_weight)


def suggest_flow_mappings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    per_source: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return the top-ranked library flows for each unmapped pollutant-context pair and fuel.

    A source is unmapped if it resolves to no current flow. It is compared with all flows' names,
    synonyms, formulas and CAS numbers. Existing mappings provide its aliases, the typical context
    for its leg, and the repositories in use. A source with no candidates keeps one row with a null
    flow, indicating that a new flow is needed.
    """
    model = Model(spark, source, settings)
    flows, declared_mappings = run_concurrently(
        spark,
        lambda: _load_library_flows(model.inputs.entities),
        lambda: _get_declared_mappings(model),
    )
    mapped = materialize_lookup(
        flows.drop("source_kind").join(
            broadcast_if_small(declared_mappings), "flow_uuid"
        )
    )
    unmapped = materialize_lookup(
        declared_mappings.filter("needed")
        .select(SOURCE_KEY)
        .distinct()
        .join(mapped, SOURCE_KEY, "left_anti")
    )

    similarities = _compute_similarities(
        flows,
        materialize_lookup(
            _build_search_terms(unmapped, declared_mappings, model.inputs.pollutants)
        ),
    )
    candidates = similarities.filter(col("similarity") >= min_similarity).join(
        broadcast_if_small(unmapped), ["source_kind", "source_name"]
    )
    order_by = [desc("score"), "flow_uuid"]
    top_candidates = top_k_per_group(
        _with_score(candidates, mapped), SOURCE_KEY, order_by, per_source, "rank"
    )
    return unmapped.join(top_candidates, SOURCE_KEY, "left").select(
        *SOURCE_KEY,
        "rank",
        "flow_uuid",
        "flow_name",
        "flow_context",
        "repo",
        "similarity",
        "score",
    )
