"""What-if analyses for method corrections, fuels, speeds, sailing assumptions and regulations."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from wakeledger.functions.cells import (
    filter_cells,
    kwh_sum_exprs,
    total_kwh,
    weighted_kwh,
)
from wakeledger.functions.roots import greatest_root
from wakeledger.operators.emissions import co2_mass, aggregate_energy
from wakeledger.operators.exchanges import amount_per_tkm, units_per_kwh
from wakeledger.operators.factors import kg_per_kwh, pivot_rates
from wakeledger.operators.scaling import (
    broadcast_if_small,
    with_optimization_barrier,
    cross_join_options,
    join_lookup,
    join_small_lookup,
    materialize_lookup,
    spread,
)
from wakeledger.operators.vessels import get_most_requested_vessels
from wakeledger.operators.voyages import ZONE_HOURS, with_energy
from wakeledger.plans.model import LOCATION_VALUE_COLUMNS, Model
from wakeledger.settings import ALL_CORRECTIONS, DEFAULTS, Corrections, Settings
from wakeledger.sources.inputs import Source
from wakeledger.vocabulary import (
    ANCHORAGE,
    MAIN,
    MANEUVERING,
    PORT,
    ROUTE_KEY,
    SCENARIO_KEY,
    VESSEL_KEY,
)

# Pollutants with stricter limits inside an emission control area (ECA).
CONTROLLED_POLLUTANTS = ("SO2", "PM10", "PM25")

VARIED_ASSUMPTIONS = (
    "open_sea_margin",
    "coastal_margin",
    "anchorage_share",
    "dest_maneuver_speed",
    "origin_maneuver_speed",
)


def _runs_with_rates(model: Model, affected_condition: str, **extra_rates) -> DataFrame:
    """Join runs to the baseline and extra rates of pollutants with at least one affected factor."""
    pivoted_rates = pivot_rates(
        model.cell_factors,
        ["fuel", "pollutant"],
        expr(f"bool_or({affected_condition}) AS affected"),
        rate=kg_per_kwh(Corrections()),
        **extra_rates,
    )
    return join_small_lookup(
        model.energy(model.runs),
        materialize_lookup(pivoted_rates.filter("affected")),
        ["fuel"],
    )


def low_load_emissions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the extra emissions per run for each pollutant that has a low-load multiplier."""
    extra_rate = kg_per_kwh(Corrections()) * (col("low_load") - 1)
    runs_with_rates = _runs_with_rates(
        Model(spark, source, settings), "elf != 1", extra=extra_rate
    )
    masses = runs_with_rates.withColumns(
        {
            "mass_kg": weighted_kwh(),
            "extra_kg": weighted_kwh("extra", filter_cells(engine=MAIN)),
        }
    )
    return masses.selectExpr(
        "run_id",
        "pollutant",
        "mass_kg",
        "mass_kg + extra_kg AS adjusted_kg",
        "extra_kg",
    )


def species_zone_correction(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much counting both zones' parents overstates each run's particulate species."""
    corrected_rate = kg_per_kwh(Corrections(species_inherit_zone=True))
    runs_with_rates = _runs_with_rates(
        Model(spark, source, settings), "parent_zone != ''", fixed=corrected_rate
    )
    masses = runs_with_rates.select(
        "run_id",
        "pollutant",
        weighted_kwh().alias("mass_kg"),
        weighted_kwh("fixed").alias("corrected_kg"),
    )
    return masses.withColumn("overstatement", try_divide("mass_kg", "corrected_kg"))


def corrected_exchanges(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    corrections: Sequence[str] = ALL_CORRECTIONS,
) -> DataFrame:
    """Compute unrounded flow amounts per scenario, as configured and with ``corrections`` on."""
    model = Model(spark, source, settings)
    model.prepare("exchange_terms", "scenario_energy")
    merged_corrections = replace(
        settings.corrections, **dict.fromkeys(corrections, True)
    )
    variants = {"default": settings.corrections, "corrected": merged_corrections}
    rates = pivot_rates(
        model.exchange_terms,
        ["fuel", "flow_uuid"],
        **{f"{v}_rate": units_per_kwh(flags) for v, flags in variants.items()},
    )
    amount_cols = (
        amount_per_tkm(flags, f"{v}_rate").alias(f"{v}_amount")
        for v, flags in variants.items()
    )
    scenarios_with_rates = join_small_lookup(
        model.scenario_energy, materialize_lookup(rates), ["fuel"]
    )
    return scenarios_with_rates.select(*SCENARIO_KEY, "flow_uuid", *amount_cols)


def scenario_grid(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute CO2 intensity for every route, mapped fuel and most requested vessel per ship type.

    ``listed`` flags the scenarios requested by a run. Routes are joined to origins and requests
    before the cross joins, so the grid itself is never shuffled.
    """
    model = Model(spark, source, settings)
    inputs = model.inputs
    vessels = materialize_lookup(
        get_most_requested_vessels(inputs.vessels, inputs.runs)
    )
    fuels = inputs.fuel_map.select(col("source_name").alias("fuel"))

    vessel_fuel_key = struct(*VESSEL_KEY, "fuel")
    requests = (
        model.runs.join(broadcast_if_small(vessels), VESSEL_KEY, "left_semi")
        .join(broadcast_if_small(fuels), "fuel", "left_semi")
        .groupBy(ROUTE_KEY)
        .agg(collect_set(vessel_fuel_key).alias("requested"))
    )
    routes = join_lookup(inputs.routes, inputs.origins, ["origin"])
    routes = spread(
        routes.join(requests, ROUTE_KEY, "left"), xxhash64(*ROUTE_KEY), inputs.routes
    )
    grid = cross_join_options(cross_join_options(routes, vessels), fuels)
    is_listed = coalesce(
        array_contains("requested", vessel_fuel_key), lit(False)
    ).alias("listed")
    return model.sail(grid).select(
        *SCENARIO_KEY, is_listed, "co2_kg", "g_per_tkm", "sound"
    )


def fuel_switch_effects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare emissions of each pollutant between fuels for the same vessel and route.

    Energy does not depend on the fuel, so voyages are grouped by the set of fuels they are valid
    for (a subset of the fuels with factors), and fuels are paired per group instead of per voyage.
    """
    model = Model(spark, source, settings)
    voyages = (
        model.sound(model.runs, *SCENARIO_KEY, *LOCATION_VALUE_COLUMNS)
        .groupBy(*ROUTE_KEY, *VESSEL_KEY, *LOCATION_VALUE_COLUMNS)
        .agg(expr("sort_array(collect_set(fuel)) AS fuels"))
        .filter("size(fuels) > 1")
    )
    fuel_pairs = (
        with_energy(model.with_vessel(voyages))
        .groupBy("ship_type", "fuels")
        .agg(count("*").alias("n_voyages"), *kwh_sum_exprs())
        .withColumn("from_fuel", explode("fuels"))
        .withColumn("to_fuel", expr("explode(array_remove(fuels, from_fuel))"))
        .withColumn("fuel", expr("explode(array(from_fuel, to_fuel))"))
    )
    totals = (
        model.with_masses(fuel_pairs)
        .groupBy("ship_type", "from_fuel", "to_fuel", "pollutant")
        .agg(
            expr("sum(n_voyages) FILTER (WHERE fuel = from_fuel) AS n_pairs"),
            expr("sum(mass_kg) FILTER (WHERE fuel = from_fuel) AS from_kg"),
            expr("sum(mass_kg) FILTER (WHERE fuel = to_fuel) AS to_kg"),
        )
    )
    comparable_totals = totals.filter("from_kg IS NOT NULL AND to_kg IS NOT NULL")
    return comparable_totals.withColumn("ratio", try_divide("to_kg", "from_kg"))


def slow_steaming_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    speeds_pct: Sequence[int] = (60, 70, 80, 90, 100),
) -> DataFrame:
    """Recompute valid runs at lower transit speeds to show the voyage time vs. CO2 trade-off."""
    model = Model(spark, source, settings)
    runs = model.sound(
        model.runs, "run_id", "fuel", *VESSEL_KEY, *LOCATION_VALUE_COLUMNS
    )
    speed_variants = runs.withColumn("speed_pct", explode(lit(list(speeds_pct))))
    return model.sail(
        speed_variants.withColumn("speed_factor", col("speed_pct") / 100)
    ).select(
        "run_id",
        "speed_pct",
        expr(" + ".join(ZONE_HOURS)).alias("voyage_h"),
        total_kwh().alias("kwh"),
        "g_per_tkm",
    )


def speed_for_co2_target(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target_share: float = 0.75,
    slowest: float = 0.5,
) -> DataFrame:
    """Find the smallest slowdown that cuts each valid run's CO2 to ``target_share`` (null if none).

    At a fraction ``s`` of the usual speed, transit takes ``total_h / s`` minus maneuvering time,
    main engine power scales with ``s^3`` and anchorage time with ``1 / s``. CO2 is therefore not
    necessarily monotonic, and ``s`` times its excess over the target is a quartic in ``s``.
    """
    model = Model(spark, source, settings)
    runs = model.sound(
        model.runs,
        "run_id",
        "total_h",
        (col("co2_kg") * target_share).alias("target_kg"),
        expr("max_speed_kn * speed_ratio AS usual_speed_kn"),
        expr("origin_maneuver_h + dest_maneuver_h AS maneuver_h"),
        expr("kw_transit_main * co2_main / 1000 AS main_kg_per_h"),
        expr(
            "(kw_transit_auxiliary * co2_auxiliary + kw_transit_boiler * co2_boiler) / 1000"
            " AS service_kg_per_h"
        ),
        co2_mass(leg=ANCHORAGE).alias("anchorage_kg"),
        (co2_mass(leg=MANEUVERING) + co2_mass(leg=PORT)).alias("harbour_kg"),
    )
    coefficients = runs.selectExpr(
        "run_id",
        "target_kg",
        "usual_speed_kn",
        "-maneuver_h * main_kg_per_h AS c4",
        "total_h * main_kg_per_h AS c3",
        "harbour_kg - maneuver_h * service_kg_per_h - target_kg AS c1",
        "total_h * service_kg_per_h + anchorage_kg AS c0",
    )
    solutions = with_optimization_barrier(coefficients).withColumn(
        "speed_factor", greatest_root("c4", "c3", "c1", "c0", slowest)
    )
    return solutions.selectExpr(
        "run_id",
        "target_kg",
        "speed_factor",
        "usual_speed_kn * speed_factor AS transit_speed_kn",
    )


def parameter_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    changes_pct: Sequence[int] = (-10, 10),
) -> DataFrame:
    """Compute the CO2 sensitivity of valid runs by varying one sailing assumption at a time."""
    model = Model(spark, source, settings)

    def build_variant_sql(parameter: str, change_pct: int) -> str:
        values = {
            name: float(getattr(settings.sailing, name)) for name in VARIED_ASSUMPTIONS
        }
        values[parameter] *= 1 + change_pct / 100
        fields_sql = ", ".join(f"{value}D AS {name}" for name, value in values.items())
        return f"struct('{parameter}' AS parameter, {change_pct} AS change_pct, {fields_sql})"

    variants = (
        build_variant_sql(*pair) for pair in product(VARIED_ASSUMPTIONS, changes_pct)
    )
    runs = model.sound(
        model.runs,
        "fuel",
        *VESSEL_KEY,
        *LOCATION_VALUE_COLUMNS,
        expr("co2_kg AS base_kg"),
    )
    return (
        model.sail(runs.selectExpr("*", f"inline(array({', '.join(variants)}))"))
        .groupBy("ship_type", "fuel", "parameter", "change_pct")
        .agg(F.sum("base_kg").alias("base_kg"), F.sum("co2_kg").alias("varied_kg"))
        .withColumn("ratio", try_divide("varied_kg", "base_kg"))
    )


def eca_expansion_benefit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each non-ECA origin's SO2 and particulate emissions with and without ECA limits."""
    model = Model(spark, source, settings)
    non_eca_runs = model.with_lookups(model.runs).filter("in_eca IS NOT TRUE")
    eca_variants = non_eca_runs.withColumn("in_eca", explode(lit([False, True])))
    energy_totals = aggregate_energy(with_energy(eca_variants), "origin", "in_eca")
    return (
        model.with_masses(energy_totals)
        .filter(col("pollutant").isin(*CONTROLLED_POLLUTANTS))
        .groupBy("origin", "pollutant")
        .agg(
            expr("sum(n_runs) FILTER (WHERE in_eca) AS n_runs"),
            expr("sum(mass_kg) FILTER (WHERE NOT in_eca) AS base_kg"),
            expr("sum(mass_kg) FILTER (WHERE in_eca) AS joined_kg"),
        )
        .withColumn("ratio", try_divide("joined_kg", "base_kg"))
    )
