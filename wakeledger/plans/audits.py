"""Data quality audits that detect silent errors in a release's inputs and calculations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
)

from wakeledger.functions.cells import filter_cells, total_kwh
from wakeledger.functions.numbers import sum_or_zero
from wakeledger.functions.text import plain_form
from wakeledger.operators.emissions import aggregate_energy
from wakeledger.operators.exchanges import get_crosswalk_entries
from wakeledger.operators.ranking import compute_exact_medians
from wakeledger.operators.scaling import (
    broadcast_if_small,
    with_optimization_barrier,
    join_lookup,
    materialize_lookup,
)
from wakeledger.operators.scenarios import with_process_id
from wakeledger.operators.validation import lookup_problems
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import MAIN, ROUTE_KEY, SCENARIO_KEY, TRANSIT, VESSEL_KEY

_POSITIVE, _NOT_NEGATIVE = "{0} > 0", "{0} >= 0"
_FRACTION = "{0} BETWEEN 0 AND 1"
_POSITIVE_FRACTION = "{0} > 0 AND {0} <= 1"

# Maps each lookup table to its key columns and the plausible range of each measure.
PLAUSIBLE_RANGES = {
    "routes": (
        ROUTE_KEY,
        {
            "distance_nm": _POSITIVE,
            "eca_share": _FRACTION,
            "dest_maneuver_nm": _NOT_NEGATIVE,
            "origin_maneuver_nm": _NOT_NEGATIVE,
        },
    ),
    "origins": (["origin"], {"dwell_hours": _NOT_NEGATIVE}),
    "vessels": (
        VESSEL_KEY,
        {"installed_kw": _POSITIVE, "max_speed_kn": _POSITIVE, "capacity_t": _POSITIVE},
    ),
    "ship_types": (
        ["ship_type"],
        {
            "speed_ratio": _POSITIVE_FRACTION,
            "utilization": _POSITIVE_FRACTION,
            "dest_dwell_hours": _NOT_NEGATIVE,
        },
    ),
}


def missing_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """List each run's missing inputs, which would silently become zeros or defaults."""
    model = Model(spark, source)
    enriched_runs = model.with_intensity(
        model.inputs.runs.select("run_id", *SCENARIO_KEY)
    )
    problems = with_optimization_barrier(
        enriched_runs.select("run_id", lookup_problems().alias("problems"))
    )
    return problems.select("run_id", explode("problems").alias("problem"))


def implausible_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Return out-of-range lookup values with the number of runs that each one affects."""
    inputs = open_inputs(spark, source)

    def row_key_expr(table_name: str) -> str:
        first_key, second_key, *_ = *PLAUSIBLE_RANGES[table_name][0], "''"
        return f"struct('{table_name}' AS table_name, {first_key} AS key_1, {second_key} AS key_2)"

    def find_invalid_values(table_name: str) -> DataFrame:
        range_checks = [
            F.expr(f"if({rule.format(name)}, NULL, {name}) AS {name}")
            for name, rule in PLAUSIBLE_RANGES[table_name][1].items()
        ]
        key = F.expr(f"{row_key_expr(table_name)} AS key")
        unpivoted = inputs[table_name].unpivot(
            key, range_checks, "column_name", "bad_value"
        )
        return unpivoted.filter("bad_value IS NOT NULL").select(
            "key.*", "column_name", "bad_value"
        )

    lookup_keys = inputs.runs.selectExpr(
        f"inline(array({', '.join(map(row_key_expr, PLAUSIBLE_RANGES))}))"
    )
    run_counts = lookup_keys.groupBy(lookup_keys.columns).agg(
        count("*").alias("n_runs")
    )
    invalid_values = reduce(
        DataFrame.unionByName, map(find_invalid_values, PLAUSIBLE_RANGES)
    )
    return invalid_values.join(run_counts, lookup_keys.columns, "left").fillna(
        {"n_runs": 0}
    )


def negative_transit_routes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find short routes where maneuvering time exceeds voyage time, making transit negative."""
    model = Model(spark, source, settings)
    is_negative = col("transit_h") < 0
    route_stats = (
        model.with_energy(model.runs)
        .withColumn("transit_kwh", total_kwh(filter_cells(leg=TRANSIT)))
        .groupBy(ROUTE_KEY)
        .agg(
            count("*").alias("n_runs"),
            count_if(is_negative).alias("n_negative"),
            F.min("transit_h").alias("least_transit_h"),
            F.min(when(is_negative, struct("transit_h", "run_id"))).run_id.alias(
                "worst_run_id"
            ),
            F.sum(when(is_negative, col("transit_kwh"))).alias("negative_kwh"),
        )
    )
    return route_stats.filter("n_negative > 0")


def vessel_spelling_mismatches(
    spark: SparkSession, source: Source, max_edits: int = 3
) -> DataFrame:
    """Find vessel names missing from a lookup table and suggest the closest fuzzy match.

    Names are compared on alphanumeric characters only. Two names within a Levenshtein distance of
    ``max_edits`` differ in length by at most that much, so blocking on length loses no matches.
    """
    inputs = open_inputs(spark, source)
    lookup_names = ("vessels", "service_loads")
    normalized = plain_form(concat(*VESSEL_KEY))
    lookup_keys = reduce(
        DataFrame.unionByName,
        (
            inputs[name].select(lit(name).alias("lookup"), *VESSEL_KEY)
            for name in lookup_names
        ),
    ).distinct()
    candidates = lookup_keys.select(
        "lookup",
        col("ship_type").alias("suggested_type"),
        col("subtype").alias("suggested_subtype"),
        normalized.alias("suggested_plain"),
        explode(
            sequence(length(normalized) - max_edits, length(normalized) + max_edits)
        ).alias("length"),
    )

    vessel_refs = inputs.runs.selectExpr(*VESSEL_KEY, "1 AS n_runs").unionByName(
        inputs.vessels.selectExpr(*VESSEL_KEY, "0 AS n_runs")
    )
    unmatched = (
        vessel_refs.dropna()
        .groupBy(VESSEL_KEY)
        .agg(F.sum("n_runs").alias("n_runs"))
        .withColumns({"plain": normalized, "length": length(normalized)})
        .withColumn("lookup", explode(lit(list(lookup_names))))
        .join(broadcast_if_small(lookup_keys), ["lookup", *VESSEL_KEY], "left_anti")
    )
    fuzzy_match = F.expr(
        "if(edits >= 0, struct(edits, suggested_type, suggested_subtype), NULL)"
    )
    group_keys = ["lookup", *VESSEL_KEY, "n_runs"]
    return (
        unmatched.join(broadcast_if_small(candidates), ["lookup", "length"], "left")
        .withColumn("edits", levenshtein("plain", "suggested_plain", max_edits))
        .groupBy(group_keys)
        .agg(F.min(fuzzy_match).alias("best"))
        .select(
            *group_keys, "best.suggested_type", "best.suggested_subtype", "best.edits"
        )
    )


def process_id_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find process IDs shared by multiple runs, which inflates amounts, and flag the causes."""
    scenarios = (
        Model(spark, source)
        .runs.groupBy(SCENARIO_KEY)
        .agg(count("*").alias("copies"), F.min("run_id").alias("run_id"))
    )
    raw_key = struct(*ROUTE_KEY, "fuel", "ship_type")
    processes = (
        with_process_id(scenarios)
        .groupBy("process_id")
        .agg(
            F.sum("copies").alias("n_runs"),
            count("*").alias("n_scenarios"),
            F.min("run_id").alias("first_run_id"),
            (F.max("copies") > 1).alias("repeated_scenario"),
            (F.min("subtype") != F.max("subtype")).alias("several_subtypes"),
            (F.min(raw_key) != F.max(raw_key)).alias("several_spellings"),
        )
    )
    return processes.filter("n_runs > 1")


def _get_emission_mapping_stats(model: Model, energy_totals: DataFrame) -> DataFrame:
    """Return emission rows with their crosswalk entry count and total mapped conversion factor."""
    mapped_factor = when(col("flow_uuid").isNotNull(), col("conversion_factor"))
    crosswalk_stats = (
        get_crosswalk_entries(model.inputs.crosswalk)
        .groupBy("pollutant", col("source_context").alias("context"))
        .agg(count("*").alias("n_entries"), F.sum(mapped_factor).alias("mapped_factor"))
    )
    emissions = model.emission_rows(energy_totals).filter(
        col("pollutant") != model.settings.fuel_pollutant
    )
    return emissions.join(
        broadcast_if_small(crosswalk_stats), ["pollutant", "context"], "left"
    )


def unmapped_pollutants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize emissions dropped from a release because the crosswalk maps them to no flow."""
    model = Model(spark, source, settings)
    group_keys = ["pollutant", "context", "reason"]
    return (
        _get_emission_mapping_stats(
            model, aggregate_energy(model.with_energy(model.runs))
        )
        .filter("mapped_factor IS NULL")
        .withColumn("reason", F.expr("if(n_entries IS NULL, 'no_entry', 'no_flow_id')"))
        .groupBy(*group_keys, "fuel", "n_runs")
        .agg(sum_or_zero("mass_kg").alias("mass_kg"))
        .groupBy(group_keys)
        .agg(F.sum("n_runs").alias("n_runs"), F.sum("mass_kg").alias("mass_kg"))
    )


def mass_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile inventory mass with published mass, by fuel and pollutant.

    Mass is either unmapped, from a run without transport work, or carried into the release.
    ``published_kg`` is the carried mass after the crosswalk's conversions and join fan-out.
    """
    model = Model(spark, source, settings)
    energy_totals = aggregate_energy(
        model.with_energy(model.runs), F.expr("coalesce(tkm, 0) != 0 AS has_work")
    )
    mass_exprs = {
        "inventory_kg": "mass_kg",
        "unmapped_kg": "if(mapped_factor IS NULL, mass_kg, NULL)",
        "no_work_kg": "if(mapped_factor IS NOT NULL AND NOT has_work, mass_kg, NULL)",
        "carried_kg": "if(mapped_factor IS NOT NULL AND has_work, mass_kg, NULL)",
        "published_kg": "if(has_work, mass_kg * mapped_factor, NULL)",
    }
    sums = (sum_or_zero(F.expr(expr)).alias(name) for name, expr in mass_exprs.items())
    return (
        _get_emission_mapping_stats(model, energy_totals)
        .groupBy("fuel", "pollutant")
        .agg(*sums)
    )


def carbon_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each run's CO2 per kilogram of fuel with the ratio from its main engine's factors.

    A ``balance`` other than 1 means the engines' factors imply different fuel carbon contents.
    """
    model = Model(spark, source, settings)
    expected_ratios = model.inputs.emission_factors.filter(
        col("engine") == MAIN
    ).selectExpr("fuel", "try_divide(co2, bsfc) AS expected_ratio")
    energy = model.energy(model.runs)
    return (
        model.with_masses_of(energy, fuel_kg=settings.fuel_pollutant, co2_kg="CO2")
        .filter("fuel_kg > 0")
        .join(broadcast_if_small(expected_ratios), "fuel", "left")
        .selectExpr(
            "run_id",
            "fuel",
            "fuel_kg",
            "co2_kg",
            "co2_kg / fuel_kg AS co2_per_fuel",
            "expected_ratio",
            "try_divide(co2_kg / fuel_kg, expected_ratio) AS balance",
        )
    )


def intensity_outliers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    times: float = 5.0,
) -> DataFrame:
    """Find valid runs whose CO2 intensity differs from the peer median by a factor over ``times``.

    Peers share a ship type and fuel. This catches errors such as a misplaced decimal in a capacity.
    """
    model = Model(spark, source, settings)
    peer_keys = ["ship_type", "fuel"]
    columns = ["run_id", *VESSEL_KEY, "fuel", "g_per_tkm"]
    valid_runs = materialize(model.sound(model.runs, *columns), "intensities")
    medians = materialize_lookup(
        compute_exact_medians(valid_runs, peer_keys, "g_per_tkm")
    )
    ratios = join_lookup(valid_runs, medians, peer_keys, "inner").selectExpr(
        *columns,
        "median AS peer_median",
        "n AS n_peers",
        "try_divide(g_per_tkm, median) AS ratio",
    )
    return ratios.filter(~col("ratio").between(1 / times, times))
