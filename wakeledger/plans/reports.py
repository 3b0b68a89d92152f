"""Totals, averages and rankings over the inventory.

Totals pre-aggregate voyage energy before applying the emission factors, so their cost does not
grow with the number of pollutants.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    row_number,
    try_divide,
    when,
)

from wakeledger.functions.cells import (
    KWH_COLUMNS,
    filter_cells,
    column_name,
    weighted_kwh,
)
from wakeledger.functions.numbers import sum_or_zero
from wakeledger.operators.emissions import (
    grams_per_tkm,
    aggregate_energy,
    to_short_tons,
)
from wakeledger.operators.factors import GREENHOUSE_GASES
from wakeledger.operators.voyages import (
    DESTINATION,
    ORIGIN,
    split_by_role,
    with_durations,
    with_kwh,
    with_zone_hours,
)
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source
from wakeledger.vocabulary import LEGS, ROUTE_KEY, SCENARIO_KEY, VESSEL_KEY


def cleanest_options(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, places: int = 3
) -> DataFrame:
    """Return the vessel and fuel combinations with the lowest CO2 intensity on each route.

    Only distinct, valid scenarios are ranked. These require a known vessel and fuel, so the two
    lookup tables bound the size of each window partition, however many runs a route has.
    """
    model = Model(spark, source, settings)
    route_window = Window.partitionBy(ROUTE_KEY).orderBy(
        "g_per_tkm", *VESSEL_KEY, "fuel"
    )
    unbounded_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = model.sound(model.scenarios, *SCENARIO_KEY, "g_per_tkm").select(
        *ROUTE_KEY,
        row_number().over(route_window).alias("place"),
        *VESSEL_KEY,
        "fuel",
        "g_per_tkm",
        count("*").over(unbounded_window).alias("n_options"),
        try_divide("g_per_tkm", F.min("g_per_tkm").over(unbounded_window)).alias(
            "times_best"
        ),
    )
    return ranked.filter(col("place") <= places)


def emission_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each pollutant by ship type, fuel, zone, leg and engine, with subtotals per level."""
    model = Model(spark, source, settings)
    levels = ["ship_type", "fuel", "zone", "leg", "engine"]
    emissions = model.emission_rows(
        aggregate_energy(model.with_energy(model.runs), "ship_type")
    )
    # All rows in a group cover the same runs. Flag one so that subtotals don't double count runs.
    window = Window.partitionBy("pollutant", "ship_type", "fuel").orderBy(
        "zone", "leg", "engine"
    )
    emissions = emissions.withColumn("leads_pool", row_number().over(window) == 1)

    grouping_sets = [["pollutant", *levels[:depth]] for depth in range(len(levels) + 1)]
    totals = emissions.groupingSets(grouping_sets, "pollutant", *levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        expr(
            "if(grouping(zone) = 1, sum(if(leads_pool, n_runs, 0)), max(n_runs)) AS n_runs"
        ),
        sum_or_zero("mass_kg").alias("mass_kg"),
    )
    short_tons = to_short_tons(col("mass_kg")).alias("short_tons")
    return totals.select("pollutant", "depth", *levels, "n_runs", "mass_kg", short_tons)


def emissions_by_location(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate emissions by location: at the origin port, at the destination port or at sea."""
    model = Model(spark, source, settings)
    zone_hours = with_zone_hours(with_durations(model.with_lookups(model.runs)))
    location = (
        when(col("role") == ORIGIN, col("origin"))
        .when(col("role") == DESTINATION, col("destination"))
        .otherwise(settings.publishing.location)
    )
    energy_totals = aggregate_energy(
        with_kwh(split_by_role(zone_hours)), "role", location.alias("place")
    )
    return (
        model.with_masses(energy_totals.repartition("role", "place"))
        .filter(col("pollutant") != settings.fuel_pollutant)
        .groupBy("role", "place", "pollutant")
        .agg(F.sum("n_runs").alias("n_runs"), F.sum("mass_kg").alias("mass_kg"))
    )


def near_shore_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate emissions of valid runs by route and leg, with the share emitted near shore."""
    model = Model(spark, source, settings)
    energy_totals = aggregate_energy(
        model.sound(model.runs, *ROUTE_KEY, "fuel", *KWH_COLUMNS), *ROUTE_KEY
    )
    mass_by_leg = (
        F.sum(weighted_kwh(cells=filter_cells(leg=leg))).alias(column_name(leg, "kg"))
        for leg in LEGS
    )
    near_shore_kg = "(anchorage_kg + maneuvering_kg + port_kg)"
    return (
        model.with_masses(energy_totals.repartition(*ROUTE_KEY))
        .filter(col("pollutant") != settings.fuel_pollutant)
        .groupBy(*ROUTE_KEY, "pollutant")
        .agg(*mass_by_leg)
        .withColumn(
            "near_shore",
            expr(f"try_divide({near_shore_kg}, transit_kg + {near_shore_kg})"),
        )
    )


def greenhouse_gas_intensity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each valid scenario's CO2, methane, nitrous oxide and CO2 equivalent per tonne-km.

    ``fully_covered`` is false if an engine lacks an emission factor for one of the gases.
    """
    model = Model(spark, source, settings)
    fully_covered = expr("has_greenhouse_factors AS fully_covered")
    scenarios = model.sound(
        model.scenarios, *SCENARIO_KEY, fully_covered, "tkm", *KWH_COLUMNS
    )
    masses = model.with_masses_of(
        scenarios, **{gas: gas.upper() for gas in GREENHOUSE_GASES}
    )
    intensities = masses.withColumns(
        {f"{gas}_g": grams_per_tkm(col(gas)) for gas in GREENHOUSE_GASES}
    )
    co2_equivalent = (
        col("co2_g")
        + settings.ch4_weight * col("ch4_g")
        + settings.n2o_weight * col("n2o_g")
    )
    return intensities.select(
        *SCENARIO_KEY,
        "co2_g",
        "ch4_g",
        "n2o_g",
        co2_equivalent.alias("co2e_g"),
        "fully_covered",
    )


def fleet_average_inventory(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average valid runs' grams per tonne-km by ship type and fuel, weighted by transport work."""
    model = Model(spark, source, settings)
    masses = model.with_masses(
        model.sound(model.spread_runs, "ship_type", "fuel", "tkm", *KWH_COLUMNS)
    )
    intensity = grams_per_tkm(col("mass_kg"))
    return masses.groupBy("ship_type", "fuel", "pollutant").agg(
        count("*").alias("n_runs"),
        F.sum("tkm").alias("total_tkm"),
        (1000 * F.sum("mass_kg") / F.sum("tkm")).alias("mean_g"),
        F.min(intensity).alias("min_g"),
        F.max(intensity).alias("max_g"),
    )
