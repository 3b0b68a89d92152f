"""Small lookup tables derived from the inputs, independent of the runs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wakeledger.operators import exchanges, factors
from wakeledger.operators.links import link_fuels
from wakeledger.operators.lookup import Library, get_library
from wakeledger.operators.scaling import materialize_lookup
from wakeledger.operators.units import build_unit_lookup
from wakeledger.operators.vessels import build_vessel_specs
from wakeledger.session import parallel_map
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.schemas import TABLES, to_ddl


class Lookups:
    """Fleet, factor and rate lookups derived from one set of inputs and settings.

    Each is built lazily and cached, so a job computes only the ones it needs.
    """

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.inputs = open_inputs(spark, source)
        self.settings = settings

    def prepare(self, *lookup_names: str) -> None:
        """Precompute the named lookups in parallel instead of on first use."""
        parallel_map(self.spark, partial(getattr, self), lookup_names)

    @cached_property
    def fleet(self) -> DataFrame:
        return build_vessel_specs(self.inputs.vessels, self.inputs.service_loads)

    @cached_property
    def factors(self) -> DataFrame:
        return factors.build_long_factors(
            self.inputs.emission_factors, self.inputs.pollutants
        )

    @cached_property
    def cell_factors(self) -> DataFrame:
        return factors.cell_factors(self.factors)

    @cached_property
    def fuel_profiles(self) -> DataFrame:
        return factors.fuel_profiles(self.inputs.emission_factors)

    @cached_property
    def pollutant_rates(self) -> DataFrame:
        """Kilograms per kWh by fuel and pollutant; ``n_rows`` counts the aggregated factor rows."""
        rates = factors.pivot_rates(
            self.cell_factors,
            ["fuel", "pollutant"],
            count("*").alias("n_rows"),
            rate=factors.kg_per_kwh(self.settings.corrections),
        )
        return materialize_lookup(rates)

    @cached_property
    def library(self) -> Library:
        return get_library(self.inputs)

    @cached_property
    def fuel_links(self) -> DataFrame:
        return materialize_lookup(link_fuels(self.inputs.fuel_map, self.library))

    @cached_property
    def units(self) -> DataFrame:
        """The target database's units keyed by spelling; empty if the units table is missing."""
        try:
            input_units = self.inputs.units
        except FileNotFoundError:
            input_units = self.spark.createDataFrame([], to_ddl(TABLES["units"])).limit(
                0
            )
        return materialize_lookup(build_unit_lookup(input_units))

    @cached_property
    def elementary_terms(self) -> DataFrame:
        return exchanges.elementary_terms(
            self.cell_factors, self.inputs.crosswalk, self.settings
        )

    @cached_property
    def fuel_terms(self) -> DataFrame:
        return exchanges.fuel_terms(self.cell_factors, self.fuel_links, self.settings)

    @cached_property
    def exchange_terms(self) -> DataFrame:
        return self.elementary_terms.unionByName(
            self.fuel_terms, allowMissingColumns=True
        )

    @cached_property
    def exchange_rates(self) -> DataFrame:
        """Rates for each fuel and exchange, plus a slot for the reference row."""
        self.prepare("elementary_terms", "fuel_links")
        terms = exchanges.with_reference_slots(
            self.exchange_terms, self.inputs.emission_factors
        )
        rates = exchanges.exchange_rates(
            terms.repartition("fuel"), self.settings.corrections
        )
        return materialize_lookup(exchanges.with_slots(rates))
