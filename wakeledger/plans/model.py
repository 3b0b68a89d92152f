"""The emission model, configured with one set of inputs and settings."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wakeledger.functions.cells import KWH_COLUMNS, weighted_kwh
from wakeledger.operators import exchanges
from wakeledger.operators.emissions import emission_rows, with_co2_intensity
from wakeledger.operators.metadata import with_exchange_counts
from wakeledger.operators.scaling import (
    with_optimization_barrier,
    repartition_if_underutilized,
    join_lookup,
    join_small_lookup,
    materialize_lookup,
    spread,
)
from wakeledger.operators.scenarios import (
    complete_runs,
    get_distinct_scenarios,
    scenario_hash,
    with_process_id,
    with_product,
)
from wakeledger.operators.vessels import with_assumptions, with_main_power
from wakeledger.operators.voyages import unpivot_kwh, with_energy
from wakeledger.plans.lookups import Lookups
from wakeledger.session import run_concurrently
from wakeledger.sources.schemas import TABLES
from wakeledger.vocabulary import ROUTE_KEY, SCENARIO_KEY, VESSEL_KEY

# Columns added by ``with_places`` and required by ``sail``.
LOCATION_VALUE_COLUMNS = [
    name for name in {**TABLES["routes"], **TABLES["origins"]} if name not in ROUTE_KEY
]

_RATE_TABLES = ("emission_factors", "pollutants", "crosswalk", "fuel_map", "entities")


class Model(Lookups):
    """The DataFrame transformations that turn runs into exchanges.

    Methods take a DataFrame with the five scenario columns (runs, distinct scenarios or
    hypothetical voyages) and add columns to it.
    """

    def revised(self, overrides: Mapping[str, DataFrame]) -> "Model":
        """Return a model with the given input tables replaced, reusing the rates if unaffected."""
        model = Model(self.spark, self.inputs.replace(**overrides), self.settings)
        if overrides.keys().isdisjoint(_RATE_TABLES):
            model.exchange_rates = self.exchange_rates
        return model

    @cached_property
    def runs(self) -> DataFrame:
        """The complete runs."""
        return complete_runs(self.inputs.runs)

    @cached_property
    def spread_runs(self) -> DataFrame:
        """The complete runs, repartitioned if needed for jobs that expand each into many rows."""
        return repartition_if_underutilized(self.runs, "run_id")

    @cached_property
    def scenarios(self) -> DataFrame:
        """The distinct scenarios, with ``n_runs``."""
        return get_distinct_scenarios(self.inputs.runs)

    def with_places(self, df: DataFrame) -> DataFrame:
        """Left join the route and origin port attributes, keeping unmatched rows."""
        # Scenarios have the same join keys as the runs, which can be scanned without a shuffle.
        key_source = self.runs if df is vars(self).get("scenarios") else df
        with_routes = join_lookup(
            df, self.inputs.routes, ROUTE_KEY, keys_from=key_source
        )
        return join_lookup(
            with_routes, self.inputs.origins, ["origin"], keys_from=key_source
        )

    def with_vessel(self, df: DataFrame) -> DataFrame:
        """Add vessel and ship type attributes, sailing assumptions and all power columns.

        What-if jobs can supply their own assumptions as columns, or a ``speed_factor`` for transit.
        """
        enriched = join_small_lookup(df, self.fleet, VESSEL_KEY, "left")
        enriched = join_small_lookup(
            enriched, self.inputs.ship_types, ["ship_type"], "left"
        )
        if "speed_factor" in df.columns:
            enriched = enriched.withColumn(
                "speed_ratio", expr("speed_ratio * speed_factor")
            )
        return with_main_power(with_assumptions(enriched, self.settings.sailing))

    def with_lookups(self, df: DataFrame) -> DataFrame:
        return self.with_vessel(self.with_places(df))

    def with_energy(self, df: DataFrame) -> DataFrame:
        """Add the lookup columns, hours, energy by cell and transport work."""
        return with_energy(self.with_lookups(df))

    def with_intensity(self, df: DataFrame) -> DataFrame:
        """Add the ``with_energy`` columns, CO2, CO2 intensity and the ``sound`` validity flag."""
        return self.sail(self.with_places(df))

    def sail(self, df: DataFrame) -> DataFrame:
        """Like ``with_intensity``, for rows that already have route and origin attributes."""
        return with_co2_intensity(with_energy(self.with_vessel(df)), self.fuel_profiles)

    def energy(self, df: DataFrame) -> DataFrame:
        """Add only the energy and transport work columns, ready for a join to the rates."""
        return with_optimization_barrier(
            self.with_energy(df).select(*df.columns, "tkm", *KWH_COLUMNS)
        )

    @cached_property
    def scenario_energy(self) -> DataFrame:
        """Energy per distinct scenario, repartitioned for a one-to-many join to the rates."""
        partitioned = spread(
            self.with_places(self.scenarios), scenario_hash(), self.scenarios
        )
        energy = with_energy(self.with_vessel(partitioned))
        return with_optimization_barrier(
            energy.select(*self.scenarios.columns, "tkm", *KWH_COLUMNS)
        )

    def sound(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from the output of ``with_intensity``, keeping only valid rows."""
        flagged = with_optimization_barrier(
            self.with_intensity(df).select(*columns, "sound")
        )
        return flagged.filter("sound").drop("sound")

    def with_masses(self, energy: DataFrame) -> DataFrame:
        """Expand each energy row into one row per pollutant of its fuel, adding ``mass_kg``."""
        with_rates = join_small_lookup(energy, self.pollutant_rates, ["fuel"])
        return with_rates.withColumn("mass_kg", weighted_kwh())

    def with_masses_of(self, energy: DataFrame, **pollutants: str) -> DataFrame:
        """Replace the energy columns with one mass column (kg) per ``name=pollutant`` argument."""
        for name, pollutant in pollutants.items():
            rates = self.pollutant_rates.filter(col("pollutant") == pollutant)
            with_rates = join_small_lookup(energy, rates, ["fuel"])
            energy = with_rates.select(*energy.columns, weighted_kwh().alias(name))
        return with_optimization_barrier(energy.drop(*KWH_COLUMNS))

    def emission_rows(self, energy: DataFrame) -> DataFrame:
        """Return masses at the finest grain: one per energy row, zone, leg, engine and factor.

        Use ``model.emission_rows(model.energy(model.runs))`` to compute them for every run.
        """
        unpivoted = unpivot_kwh(
            energy, *(name for name in energy.columns if name not in KWH_COLUMNS)
        )
        return emission_rows(
            unpivoted, materialize_lookup(self.cell_factors), self.settings.corrections
        )

    def locate(self, scenarios: DataFrame) -> DataFrame:
        """Add only route, origin and process columns, so rows stay narrow to shuffle or store."""
        return with_process_id(self.with_places(scenarios))

    def activities(
        self, scenarios: DataFrame, keys: Sequence[str] = ("process_id",)
    ) -> DataFrame:
        """Add the product, vessel and energy columns needed to build exchanges.

        ``scenarios`` must have the columns added by ``locate``. The ``keys`` columns, which must
        include the process id, are preserved along with any partitioning on them.
        """
        enriched = with_product(
            with_energy(self.with_vessel(scenarios)), self.settings.publishing
        )
        id_columns = (*keys, "process_name", "product_uuid", "product_name")
        value_columns = (
            "n_runs",
            "known_vessel",
            "capacity_t",
            "utilization",
            "tkm",
            *KWH_COLUMNS,
        )
        return with_optimization_barrier(
            enriched.select(*SCENARIO_KEY, *id_columns, *value_columns), *keys
        )

    def fan_out(
        self, activities: DataFrame, rates: DataFrame | None = None
    ) -> DataFrame:
        """Expand activities into exchange rows without a shuffle, keeping all columns.

        To add extra columns to the output, pass ``exchange_rates`` with those columns as ``rates``.
        """
        rates = self.exchange_rates if rates is None else rates
        return exchanges.build_exchange_rows(activities, rates, self.settings)

    def spread_activities(self, scenarios: DataFrame) -> DataFrame:
        """Build evenly partitioned activities, computing the exchange rates concurrently."""
        activities, _ = run_concurrently(
            self.spark,
            lambda: self.activities(
                spread(self.locate(scenarios), scenario_hash(), scenarios)
            ),
            lambda: self.exchange_rates,
        )
        return activities

    def count_exchanges(self, scenarios: DataFrame) -> int:
        """Return the row count of the scenarios' exchange table without building it."""
        counts = with_exchange_counts(scenarios, self.exchange_rates)
        return counts.agg(F.sum("n_exchanges")).first()[0] or 0

    def exchanges(self, scenarios: DataFrame) -> DataFrame:
        """Build the exchange table for the given scenarios."""
        return self.fan_out(self.spread_activities(scenarios)).select(
            exchanges.EXCHANGE_COLUMNS
        )
