"""Emission inventory stages: power, hours, energy, emission masses and exchanges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeledger.functions.cells import filter_cells, weighted_kwh
from wakeledger.operators.emissions import to_short_tons
from wakeledger.operators.exchanges import (
    amount_per_tkm,
    exchange_rates,
    map_cells_to_flows,
)
from wakeledger.operators.factors import kg_per_kwh, pivot_rates
from wakeledger.operators.links import link_fuels
from wakeledger.operators.lookup import get_library
from wakeledger.operators.scaling import join_small_lookup, materialize_lookup
from wakeledger.operators.scenarios import with_identity
from wakeledger.operators.vessels import unpivot_power, get_vessels_in_use
from wakeledger.operators.voyages import (
    DURATIONS,
    unpivot_energy,
    with_durations,
    with_zone_hours,
    unpivot_zone_hours,
)
from wakeledger.plans.model import Model
from wakeledger.session import run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.vocabulary import ECA, MAIN, SCENARIO_KEY, TRANSIT, VESSEL_KEY


def fleet_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return vessels whose type and subtype appear in the runs, with the run count per pair.

    Type and subtype are matched separately, so a vessel can qualify and still have no runs.
    """
    inputs = open_inputs(spark, source)
    used_vessels = get_vessels_in_use(inputs.vessels, inputs.runs)
    return used_vessels.select(*VESSEL_KEY, "installed_kw", "capacity_t", "n_runs")


def engine_power(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vessel's power by engine and leg, with the main engine's speed and load."""
    model = Model(spark, source, settings)
    return unpivot_power(model.with_vessel(model.inputs.vessels.select(VESSEL_KEY)))


def voyage_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each complete run's hours in transit, maneuvering, at anchor and in each port."""
    model = Model(spark, source, settings)
    return with_durations(model.with_lookups(model.runs)).select("run_id", *DURATIONS)


def zone_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each run's hours by leg, inside and outside emission control areas."""
    model = Model(spark, source, settings)
    return unpivot_zone_hours(
        with_zone_hours(with_durations(model.with_lookups(model.runs))), "run_id"
    )


def energy_inventory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hours, kW and kWh per run, zone, leg and engine. Missing energy defaults to 0."""
    model = Model(spark, source, settings)
    return unpivot_energy(model.with_energy(model.spread_runs), "run_id")


def factor_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return long-format emission factors with trace species, zone tags and low-load multipliers."""
    return Model(spark, source).factors


def emission_inventory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute kilograms of each pollutant emitted, and of fuel burned, per run.

    Includes subtotals for emission control areas, transit and the main engine. ``n_rows`` is the
    number of ``Model.emission_rows`` rows that the total represents.
    """
    model = Model(spark, source, settings)
    return model.with_masses(model.energy(model.spread_runs)).select(
        "run_id",
        "pollutant",
        "n_rows",
        "mass_kg",
        weighted_kwh(cells=filter_cells(zone=ECA)).alias("eca_kg"),
        weighted_kwh(cells=filter_cells(leg=TRANSIT)).alias("transit_kg"),
        weighted_kwh(cells=filter_cells(engine=MAIN)).alias("main_kg"),
        to_short_tons(col("mass_kg")).alias("short_tons"),
    )


def mapped_emissions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each run's emissions to standard flows, with total and per-tonne-km amounts.

    Emissions with no crosswalk match keep their own name and context, with a null ``flow_uuid``.
    """
    model = Model(spark, source, settings)
    flow_cols = ["flow_uuid", "name", "context", "unit"]
    rates = pivot_rates(
        map_cells_to_flows(model.cell_factors, model.inputs.crosswalk, settings),
        ["fuel", *flow_cols],
        rate=kg_per_kwh(settings.corrections) * col("conversion_factor"),
    )
    energy_with_rates = join_small_lookup(
        model.energy(model.spread_runs), materialize_lookup(rates), ["fuel"]
    )
    return energy_with_rates.withColumn("amount", weighted_kwh()).selectExpr(
        "run_id", *flow_cols, "amount", "try_divide(amount, tkm) AS per_tkm"
    )


def co2_intensity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute grams of CO2 per tonne-kilometre for each complete run.

    ``sound`` is false when the result is based on missing inputs or negative hours.
    """
    model = Model(spark, source, settings)
    intensities = model.with_intensity(model.runs)
    return intensities.select(
        "run_id", *SCENARIO_KEY, "co2_kg", "tkm", "g_per_tkm", "sound"
    )


def process_identities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each scenario's process name and reference flow, with ids derived from the names."""
    model = Model(spark, source, settings)
    return with_identity(model.scenarios, settings.publishing).withColumnsRenamed(
        {"product_name": "flow_name", "product_uuid": "flow_uuid"}
    )


def fuel_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the library's product flow and provider process for each mapped fuel."""
    inputs = open_inputs(spark, source)
    return link_fuels(inputs.fuel_map, get_library(inputs))


def _compute_unrounded_amounts(
    model: Model, energy: DataFrame, terms: DataFrame
) -> DataFrame:
    corrections = model.settings.corrections
    energy_with_rates = join_small_lookup(
        energy, materialize_lookup(exchange_rates(terms, corrections)), ["fuel"]
    )
    return energy_with_rates.withColumn("amount", amount_per_tkm(corrections))


def elementary_exchanges(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each scenario's emissions as quality-scored standard flows, in unrounded g/tonne-km."""
    model = Model(spark, source, settings)
    amounts = _compute_unrounded_amounts(
        model, model.scenario_energy, model.elementary_terms
    )
    return amounts.select(
        *SCENARIO_KEY, "flow_uuid", "name", "context", "description", "dqi", "amount"
    )


def fuel_inputs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each scenario's unrounded fuel use per tonne-km as an input of the linked product."""
    model = Model(spark, source, settings)
    energy, terms = run_concurrently(
        spark, lambda: model.energy(model.scenarios), lambda: model.fuel_terms
    )
    link_cols = ("flow_uuid", "name", "context", "unit", "provider_id")
    return _compute_unrounded_amounts(model, energy, terms).select(
        *SCENARIO_KEY, *link_cols, "amount"
    )


def exchange_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the publishable table of each scenario's exchanges per tonne-kilometre.

    A scenario has one reference row, at most one fuel input, and its emissions. Amounts are
    rounded once, after summing. A scenario submitted twice has its amounts doubled, unless
    ``count_scenarios_once`` is set.
    """
    model = Model(spark, source, settings)
    return model.exchanges(model.scenarios)
