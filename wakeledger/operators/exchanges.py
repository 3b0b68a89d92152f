"""Compute each scenario's input and output exchanges per tonne-kilometre.

Flow mapping, unit conversion, data quality scoring and aggregation all run on the small factor
table, producing one row of 24 rates per fuel and exchange. Scenarios are then joined on fuel. Each
joined row is a complete exchange, so no aggregation is needed after the fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    sha2,
    try_divide,
    when,
)

from wakeledger.functions.cells import weighted_kwh
from wakeledger.functions.identifiers import name_uuid
from wakeledger.functions.numbers import coalesce_one, coalesce_zero, round_significant
from wakeledger.functions.quality import (
    RELIABILITY,
    TIMELINESS,
    downgrade_scores,
    format_scores,
)
from wakeledger.functions.text import context_path
from wakeledger.operators.factors import kg_per_kwh, pivot_rates
from wakeledger.operators.scaling import broadcast_if_small, join_small_lookup
from wakeledger.settings import Corrections, Publishing, Settings
from wakeledger.vocabulary import (
    ELEMENTARY_FLOW,
    PRODUCT_FLOW,
    SCENARIO_KEY,
    SECONDARY,
    TONNE_KM,
)

# Columns that describe an exchange, independent of its scenario, process and amount.
DESCRIPTORS = [
    "flow_uuid",
    "name",
    "context",
    "description",
    "flow_type",
    "unit",
    "is_reference",
    "is_input",
    "provider_id",
    "dqi",
]
EXCHANGE_COLUMNS = [*SCENARIO_KEY, "process_id", *DESCRIPTORS, "amount"]


def get_crosswalk_entries(crosswalk: DataFrame) -> DataFrame:
    """Return crosswalk rows whose source unit is kg, defaulting null targets to source values."""
    return crosswalk.filter(col("source_unit") == "kg").select(
        col("source_name").alias("pollutant"),
        "source_context",
        col("target_uuid").alias("flow_uuid"),
        coalesce("target_name", "source_name").alias("name"),
        coalesce("target_context", "source_context").alias("context"),
        coalesce("target_unit", "source_unit").alias("unit"),
        coalesce_one("conversion_factor").alias("conversion_factor"),
    )


def get_emission_cells(cells: DataFrame, settings: Settings) -> DataFrame:
    """Filter out fuel consumption factors and add the crosswalk join key ``source_context``."""
    emissions = cells.filter(col("pollutant") != settings.fuel_pollutant)
    return emissions.withColumn("source_context", context_path("zone", "leg"))


def map_cells_to_flows(
    cells: DataFrame, crosswalk: DataFrame, settings: Settings
) -> DataFrame:
    """Map per-cell emission factors to standard flows, with one row per crosswalk match.

    Unmatched factors keep their source values and get a null ``flow_uuid``.
    """
    entries = broadcast_if_small(get_crosswalk_entries(crosswalk))
    joined = get_emission_cells(cells, settings).join(
        entries, ["pollutant", "source_context"], "left"
    )
    defaults = {
        "name": "pollutant",
        "context": "source_context",
        "unit": "'kg'",
        "conversion_factor": 1,
    }
    return joined.withColumns(
        {key: expr(f"nvl({key}, {value})") for key, value in defaults.items()}
    )


def elementary_terms(
    cells: DataFrame, crosswalk: DataFrame, settings: Settings
) -> DataFrame:
    """Build elementary flow terms, in grams, from the cell factors that map to a flow id.

    Derived species get worse data quality scores than measured factors.
    """
    scores = settings.publishing.flow_scores
    derived_dqi = format_scores(downgrade_scores(scores, RELIABILITY, TIMELINESS))
    mapped = map_cells_to_flows(cells, crosswalk, settings).filter(
        "flow_uuid IS NOT NULL"
    )
    return mapped.withColumns(
        {
            "description": col("zone_tag"),
            "flow_type": lit(ELEMENTARY_FLOW),
            "unit": lit("g"),
            "is_reference": lit(False),
            "is_input": lit(False),
            "provider_id": lit(None).cast("string"),
            "dqi": when(col("em_flag") == SECONDARY, derived_dqi).otherwise(
                format_scores(scores)
            ),
            "units_per_kg": col("conversion_factor") * 1000,
        }
    )


def fuel_terms(
    cells: DataFrame, fuel_links: DataFrame, settings: Settings
) -> DataFrame:
    """Convert fuel consumption factors to inputs of the linked product, dropping unlinked fuels."""
    linked_fuels = fuel_links.filter(col("flow_uuid").isNotNull())
    fuel_factors = cells.filter(col("pollutant") == settings.fuel_pollutant)
    return fuel_factors.join(broadcast_if_small(linked_fuels), "fuel").withColumns(
        {
            "description": lit(""),
            "flow_type": lit(PRODUCT_FLOW),
            "is_reference": lit(False),
            "is_input": lit(True),
            "dqi": lit(
                format_scores(
                    downgrade_scores(settings.publishing.flow_scores, RELIABILITY)
                )
            ),
            "units_per_kg": col("conversion_factor"),
        }
    )


def with_reference_slots(terms: DataFrame, emission_factors: DataFrame) -> DataFrame:
    """Add placeholder terms that ``describe_exchanges`` fills in as each fuel's reference row."""
    placeholders = emission_factors.select("fuel", lit(True).alias("is_reference"))
    return terms.unionByName(placeholders, allowMissingColumns=True)


def units_per_kwh(corrections: Corrections) -> Column:
    """Return a term's rate per kWh, converted to the unit of its exchange."""
    return kg_per_kwh(corrections) * col("units_per_kg")


def exchange_rates(terms: DataFrame, corrections: Corrections) -> DataFrame:
    """Sum terms into one row of 24 rates per fuel and exchange."""
    has_null_factor = expr("bool_or(ef IS NULL) AS has_null_factor")
    keys = ["fuel", *DESCRIPTORS]
    return pivot_rates(terms, keys, has_null_factor, rate=units_per_kwh(corrections))


def with_slots(rates: DataFrame) -> DataFrame:
    """Add a row number (``slot``) and exchange count (``n_slots``) within each fuel.

    The reference product sorts first, then the fuel input, then emissions by name.
    """
    sort_cols = (desc("is_reference"), desc("is_input"), "name", *DESCRIPTORS)
    window = Window.partitionBy("fuel")
    return rates.withColumns(
        {
            "slot": row_number().over(window.orderBy(*sort_cols)),
            "n_slots": count("*").over(window),
        }
    )


def amount_per_tkm(corrections: Corrections, rate_name: str = "rate") -> Column:
    """Return the unrounded amount per tkm for a scenario joined to its rates.

    The result is 0 if transport work is null or zero.
    """
    amount = coalesce_zero(try_divide(weighted_kwh(rate_name), "tkm"))
    return amount if corrections.count_scenarios_once else amount * col("n_runs")


def describe_exchanges(
    scenarios: DataFrame, rates: DataFrame, publishing: Publishing
) -> DataFrame:
    """Join scenarios with assigned ids to their fuel's exchanges, with one reference row each.

    A fuel without rates has no placeholder, so its unmatched left join row becomes the reference.
    """
    is_reference = coalesce("is_reference", lit(True))
    reference = {
        "flow_uuid": col("product_uuid"),
        "name": col("product_name"),
        "context": publishing.flow_context,
        "description": "",
        "flow_type": PRODUCT_FLOW,
        "unit": TONNE_KM,
        "is_reference": True,
        "is_input": False,
        "dqi": "",
    }
    return join_small_lookup(scenarios, rates, ["fuel"], "left").withColumns(
        {
            name: when(is_reference, value).otherwise(col(name))
            for name, value in reference.items()
        }
    )


def build_exchange_rows(
    scenarios: DataFrame, rates: DataFrame, settings: Settings
) -> DataFrame:
    """Build exchange rows with rounded amounts from scenarios that have id and energy columns.

    ``is_undefined`` flags amounts where a missing factor or missing transport work is treated as 0.
    """
    exchanges = describe_exchanges(scenarios, rates, settings.publishing)
    with_amounts = exchanges.withColumn(
        "exact_amount", amount_per_tkm(settings.corrections)
    )
    rounded_amount = round_significant(
        "exact_amount", settings.publishing.significant_figures
    )
    return with_amounts.withColumns(
        {
            "amount": when(col("is_reference"), 1.0).otherwise(rounded_amount),
            "is_undefined": expr(
                "NOT is_reference AND (has_null_factor OR nvl(tkm, 0) = 0)"
            ),
        }
    )


def sum_elementary_grams() -> Column:
    """Return an aggregate expression that sums elementary flow amounts in grams."""
    return expr(
        f"coalesce(sum(amount) FILTER (WHERE flow_type = '{ELEMENTARY_FLOW}'), 0D)"
    )


def build_bridge_exchanges(fuel_map: DataFrame, used_links: DataFrame) -> DataFrame:
    """Build the bridge process's input and output exchange for each bridged fuel in ``used_links``.

    The process consumes the linked library product and produces one unit of the bridge flow.
    """
    bridged_fuels = fuel_map.filter("bridge AND bridge_flow_name IS NOT NULL").select(
        col("source_name").alias("fuel"),
        "source_unit",
        "bridge_flow_name",
        name_uuid("bridge_flow_name").alias("bridge_uuid"),
        # Hash first so names that differ only in case or surrounding spaces get distinct ids.
        name_uuid(lit("bridge"), sha2("source_name", 256)).alias("process_id"),
    )
    exchanges = bridged_fuels.join(used_links, "fuel").selectExpr(
        "fuel",
        "process_id",
        f"'{PRODUCT_FLOW}' AS flow_type",
        """stack(2,
            false, bridge_uuid, bridge_flow_name, NULL, source_unit, 1D, NULL,
            true, flow_uuid, name, context, unit, conversion_factor, provider_id
        ) AS (is_input, flow_uuid, name, context, unit, amount, provider_id)""",
    )
    return exchanges.select(
        "fuel",
        "is_input",
        "process_id",
        "flow_uuid",
        "name",
        "context",
        "flow_type",
        "unit",
        "amount",
        "provider_id",
    )
