"""Transform the wide emission factor table into rates per fuel, pollutant and cell.

These transformations use only the lookup tables and run before the join to voyages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, nvl2, when

from wakeledger.functions.cells import column_name, pivot_sum_exprs
from wakeledger.functions.numbers import coalesce_one, sum_or_zero
from wakeledger.functions.text import strip_zone_tag, zone_tag
from wakeledger.operators.scaling import broadcast_if_small
from wakeledger.settings import Corrections
from wakeledger.sources.schemas import factor_label
from wakeledger.vocabulary import (
    ANCHORAGE,
    ENGINES,
    LEGS,
    MAIN,
    MANEUVERING,
    PRIMARY,
    SECONDARY,
    ZONES,
)

# Maps a speciation basis to its factor labels where the names differ.
BASIS_LABELS = {"PM2.5": ["PM25 ECA", "PM25 nonECA"]}

# The legs on which a main engine runs far below its design load.
LOW_LOAD_LEGS = (ANCHORAGE, MANEUVERING)

GREENHOUSE_GASES = ("co2", "ch4", "n2o")


def _factor_columns(emission_factors: DataFrame) -> list[str]:
    return [name for name in emission_factors.columns if name not in ("engine", "fuel")]


def unpivot_factors(emission_factors: DataFrame) -> DataFrame:
    """Unpivot to one row per engine, fuel and label, keeping rows with a null ``ef``."""
    factor_names = _factor_columns(emission_factors)
    value_cols = [col(f"`{name}`").alias(factor_label(name)) for name in factor_names]
    return emission_factors.unpivot(["engine", "fuel"], value_cols, "label", "ef")


def speciate(measured: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Derive each trace species as a fraction of its ``parent`` factor, non-recursively."""
    parent_labels = array("basis")
    for basis, labels in BASIS_LABELS.items():
        parent_labels = when(col("basis") == basis, lit(labels)).otherwise(
            parent_labels
        )
    profiles = pollutants.select(
        "pollutant", "fraction", explode(parent_labels).alias("label")
    )
    return measured.join(broadcast_if_small(profiles), "label").selectExpr(
        "engine", "fuel", "pollutant AS label", "label AS parent", "ef * fraction AS ef"
    )


def build_long_factors(emission_factors: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Union measured and speciated factors, adding the zone tag and low-load multiplier ``elf``.

    A species with two parents appears twice. Multipliers are joined on the full label.
    """
    measured = unpivot_factors(emission_factors)
    factors = measured.unionByName(
        speciate(measured, pollutants), allowMissingColumns=True
    )
    label = col("label")
    multipliers = pollutants.groupBy(col("pollutant").alias("label")).agg(
        F.max("elf").alias("elf")
    )
    return factors.join(broadcast_if_small(multipliers), "label", "left").select(
        "engine",
        "fuel",
        "label",
        "parent",
        nvl2("parent", lit(SECONDARY), lit(PRIMARY)).alias("em_flag"),
        zone_tag(label).alias("zone_tag"),
        strip_zone_tag(label).alias("pollutant"),
        "ef",
        coalesce_one("elf").alias("elf"),
    )


def cell_factors(factors: DataFrame) -> DataFrame:
    """Explode each factor into one row per applicable zone and leg.

    ``low_load`` is the cell's multiplier, and ``parent_zone`` is the zone tag of a species'
    parent. Both are only applied in ``kg_per_kwh``.
    """
    is_low_load = (col("engine") == MAIN) & col("leg").isin(*LOW_LOAD_LEGS)
    zones = when(col("zone_tag") == "", lit(list(ZONES))).otherwise(array("zone_tag"))
    return (
        factors.filter(col("engine").isin(*ENGINES))
        .withColumn("zone", explode(zones))
        .withColumn("leg", explode(lit(list(LEGS))))
        .withColumns(
            {
                "low_load": when(is_low_load, col("elf")).otherwise(1.0),
                "parent_zone": zone_tag(col("parent")),
            }
        )
    )


def kg_per_kwh(corrections: Corrections) -> Column:
    """Return the emission rate of a ``cell_factors`` row with the enabled corrections applied."""
    rate = col("ef") / 1000
    if corrections.apply_low_load:
        rate = rate * col("low_load")
    if corrections.species_inherit_zone:
        rate = when(F.expr("parent_zone IN ('', zone)"), rate).otherwise(0.0)
    return rate


def pivot_rates(
    cells: DataFrame, keys: Sequence[str], *aggregates: Column, **rates: Column
) -> DataFrame:
    """Group by ``keys`` and pivot each named rate into 24 columns of per-cell sums."""
    pivot_exprs = (expr for name in rates for expr in pivot_sum_exprs(name))
    return cells.withColumns(rates).groupBy(*keys).agg(*aggregates, *pivot_exprs)


def fuel_profiles(emission_factors: DataFrame) -> DataFrame:
    """Return one row per fuel with ``co2_<engine>`` in g/kWh and factor completeness flags."""

    def has_complete_factors(columns: Sequence[str]) -> Column:
        not_null_sql = " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
        return F.expr(
            " AND ".join(f"bool_or(engine = '{e}' AND {not_null_sql})" for e in ENGINES)
        )

    return emission_factors.groupBy("fuel").agg(
        *(
            sum_or_zero(F.expr(f"if(engine = '{engine}', co2, NULL)")).alias(
                column_name("co2", engine)
            )
            for engine in ENGINES
        ),
        has_complete_factors(_factor_columns(emission_factors)).alias(
            "has_all_factors"
        ),
        has_complete_factors(GREENHOUSE_GASES).alias("has_greenhouse_factors"),
    )
