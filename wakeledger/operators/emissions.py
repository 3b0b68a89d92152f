"""Conversion of energy use to emission masses and intensities per tonne-kilometre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, try_divide

from wakeledger.functions.cells import (
    filter_cells,
    column_name,
    column_names,
    kwh_sum_exprs,
)
from wakeledger.functions.text import context_path
from wakeledger.operators.factors import kg_per_kwh
from wakeledger.operators.scaling import join_small_lookup
from wakeledger.operators.voyages import is_fully_modelled
from wakeledger.settings import Corrections
from wakeledger.vocabulary import ENGINES, SHORT_TONS_PER_KG


def to_short_tons(mass_kg: Column) -> Column:
    return mass_kg * SHORT_TONS_PER_KG


def grams_per_tkm(mass_kg: Column) -> Column:
    """Convert a mass to grams per tonne-kilometre; null if transport work is null or zero."""
    return try_divide(mass_kg * 1000, "tkm")


def co2_mass(**filters: str) -> Column:
    """Compute kg of CO2 from a row's energy and fuel profile, optionally for one zone or leg."""
    gram_exprs = (
        f"({' + '.join(column_names('kwh', filter_cells(engine=engine, **filters)))})"
        f" * coalesce({column_name('co2', engine)}, 0D)"
        for engine in ENGINES
    )
    return expr(f"({' + '.join(gram_exprs)}) / 1000")


def with_co2_intensity(energy: DataFrame, fuel_profiles: DataFrame) -> DataFrame:
    """Add ``co2_kg``, ``g_per_tkm`` and the validity flag ``sound``.

    A voyage is valid if its calculation involves no missing power, missing duration or negative
    time, and both its CO2 and its transport work are positive.
    """
    joined = join_small_lookup(energy, fuel_profiles, ["fuel"], "left")
    return joined.withColumn("co2_kg", co2_mass()).withColumns(
        {
            "g_per_tkm": grams_per_tkm(col("co2_kg")),
            "sound": expr("coalesce(tkm > 0 AND co2_kg > 0, false)")
            & is_fully_modelled(),
        }
    )


def aggregate_energy(energy: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum voyage energy by ``keys`` and fuel, with the voyage count in ``n_runs``.

    Masses are linear in energy, so pre-aggregating gives the same totals from far fewer rows.
    """
    return energy.groupBy(*keys, "fuel").agg(
        count("*").alias("n_runs"), *kwh_sum_exprs()
    )


def emission_rows(
    energy: DataFrame, factors: DataFrame, corrections: Corrections
) -> DataFrame:
    """Join kWh rows to emission factors on fuel, zone, leg and engine, and compute the masses."""
    joined = join_small_lookup(energy, factors, ["fuel", "zone", "leg", "engine"])
    mass = kg_per_kwh(corrections) * col("kwh")
    return joined.withColumns(
        {
            "context": context_path("zone", "leg"),
            "mass_kg": mass,
            "short_tons": to_short_tons(mass),
        }
    )
