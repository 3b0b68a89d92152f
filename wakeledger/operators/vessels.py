"""Vessel speeds, engine loads and power.

The formulas read the sailing assumptions from columns (see ``with_assumptions``). Spark
constant-folds them, and a what-if job can override them per row.
"""

from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from wakeledger.functions.cells import column_name, with_sql_columns
from wakeledger.operators.scaling import broadcast_if_small, materialize_lookup
from wakeledger.operators.scenarios import complete_runs
from wakeledger.settings import Sailing
from wakeledger.vocabulary import (
    ANCHORAGE,
    ENGINES,
    LEGS,
    MAIN,
    MANEUVERING,
    PORT,
    SERVICE_ENGINES,
    TRANSIT,
    VESSEL_KEY,
)

_SPEED = {
    TRANSIT: "max_speed_kn * speed_ratio",
    ANCHORAGE: "anchorage_speed",
    MANEUVERING: "(dest_maneuver_speed + origin_maneuver_speed) / 2",
}
_MARGIN = {
    TRANSIT: "open_sea_margin",
    ANCHORAGE: "coastal_margin",
    MANEUVERING: "coastal_margin",
}

_SPECS = ("installed_kw", "max_speed_kn", "capacity_t")


def with_assumptions(df: DataFrame, sailing: Sailing) -> DataFrame:
    """Add each sailing assumption as a column of the same name, unless that column exists."""
    missing = {
        name: value for name, value in asdict(sailing).items() if name not in df.columns
    }
    return with_sql_columns(
        df, {name: f"{float(value)}D" for name, value in missing.items()}
    )


def build_vessel_specs(vessels: DataFrame, service_loads: DataFrame) -> DataFrame:
    """Build one row per vessel in either table, with specs and service power ``kw_<leg>_<engine>``.

    A vessel found only in ``service_loads`` has null ``known_vessel`` and power columns.
    """
    load_exprs = {
        column_name(
            "kw", leg, engine
        ): f"max(if(engine = '{engine}', {leg.lower()}_kw, NULL))"
        for leg, engine in product(LEGS, SERVICE_ENGINES)
    }
    specs = vessels.select(*VESSEL_KEY, *_SPECS, lit(True).alias("known_vessel"))
    agg_exprs = {
        **{name: f"max({name})" for name in ("known_vessel", *_SPECS)},
        **{
            name: f"if(max(known_vessel), {load}, NULL)"
            for name, load in load_exprs.items()
        },
        "has_service_loads": " AND ".join(
            f"{load} IS NOT NULL" for load in load_exprs.values()
        ),
    }
    combined = specs.unionByName(service_loads, allowMissingColumns=True)
    return combined.groupBy(VESSEL_KEY).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def with_main_power(vessels: DataFrame) -> DataFrame:
    """Add ``speed_<leg>``, ``load_<leg>`` and ``kw_<leg>_main``.

    By the propeller law, the load is the cube of the speed as a fraction of top speed. In port the
    main engine is off.
    """
    columns = {column_name("kw", PORT, MAIN): "if(known_vessel, 0D, NULL)"}
    for leg, speed in _SPEED.items():
        load = f"pow(try_divide({speed}, max_speed_kn), 3)"
        columns[column_name("speed", leg)] = speed
        columns[column_name("load", leg)] = load
        columns[column_name("kw", leg, MAIN)] = (
            f"installed_kw * {load} * {_MARGIN[leg]}"
        )
    return with_sql_columns(vessels, columns)


def unpivot_power(vessel_power: DataFrame) -> DataFrame:
    """Unpivot each vessel into one row per engine and leg."""

    def build_struct_sql(engine: str, leg: str) -> str:
        is_propelling = engine == MAIN and leg in _SPEED
        speed = column_name("speed", leg) if is_propelling else "double(NULL)"
        load = column_name("load", leg) if is_propelling else "double(NULL)"
        return (
            f"struct('{engine}' AS engine, '{leg}' AS leg, {speed} AS speed_kn,"
            f" {load} AS load_factor, {column_name('kw', leg, engine)} AS kw)"
        )

    structs = ", ".join(
        build_struct_sql(engine, leg) for engine, leg in product(ENGINES, LEGS)
    )
    return vessel_power.selectExpr(*VESSEL_KEY, f"inline(array({structs}))")


def get_vessels_in_use(vessels: DataFrame, runs: DataFrame) -> DataFrame:
    """Return vessels whose type and subtype each appear in some run, with ``n_runs`` per pair."""
    run_counts = materialize_lookup(
        runs.groupBy(VESSEL_KEY).agg(count("*").alias("n_runs"))
    )
    for field in VESSEL_KEY:
        vessels = vessels.join(run_counts.select(field).distinct(), field, "left_semi")
    return vessels.join(run_counts, VESSEL_KEY, "left").fillna({"n_runs": 0})


def get_most_requested_vessels(vessels: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the most requested vessel of each ship type, breaking ties by ascending subtype."""
    matched_runs = complete_runs(runs).join(
        broadcast_if_small(vessels), VESSEL_KEY, "left_semi"
    )
    sort_key = struct(-col("count"), "subtype")
    return (
        matched_runs.groupBy(VESSEL_KEY)
        .count()
        .groupBy("ship_type")
        .agg(min_by("subtype", sort_key).alias("subtype"))
    )
