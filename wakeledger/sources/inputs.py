"""Lazy access to the input tables shared by all jobs."""

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeledger.session import parallel_map
from wakeledger.sources import files
from wakeledger.sources.archives import read_archives
from wakeledger.sources.catalogs import Catalogs
from wakeledger.sources.csv import read_csv
from wakeledger.sources.documents import read_library_folder
from wakeledger.sources.schemas import TABLES, to_ddl


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs._open_table(name))


def _read_exports(spark: SparkSession, folder: str) -> DataFrame:
    def read_repo(repo: str) -> DataFrame:
        entities_df = read_library_folder(spark, f"{folder}/{repo}", repo)
        if not any(
            name.endswith(".zip")
            for name in files.list_names(spark, f"{folder}/{repo}")
        ):
            return entities_df
        return entities_df.union(
            read_archives(spark, f"{folder}/{repo}", repo).select(entities_df.columns)
        )

    return reduce(
        DataFrame.union, parallel_map(spark, read_repo, files.list_names(spark, folder))
    )


class Inputs:
    """Input tables, loaded lazily so that a job requires only the ones it reads.

    ``catalogs`` is the stored library that backs the entities table, if any.
    """

    runs = _lazy_table("runs")
    routes = _lazy_table("routes")
    origins = _lazy_table("origins")
    vessels = _lazy_table("vessels")
    ship_types = _lazy_table("ship_types")
    service_loads = _lazy_table("service_loads")
    emission_factors = _lazy_table("emission_factors")
    pollutants = _lazy_table("pollutants")
    crosswalk = _lazy_table("crosswalk")
    fuel_map = _lazy_table("fuel_map")
    templates = _lazy_table("templates")
    entities = _lazy_table("entities")
    units = _lazy_table("units")
    flow_list = _lazy_table("flow_list")
    source_labels = _lazy_table("source_labels")

    def __init__(
        self, open_table: Callable[[str], DataFrame], catalogs: Catalogs | None = None
    ):
        self._open_table = open_table
        self.catalogs = catalogs

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Load each table from ``<table>.parquet``, falling back to ``<table>.csv``.

        Entities can also be read from raw exports under ``entities/<repository>/``, either as
        ``<kind>/<id>.json`` files or as zip archives with that layout. The final fallback is
        the ``catalog`` folder written by ``scan_entities``.
        """

        def open_table(name: str) -> DataFrame:
            parquet_path = f"{folder}/{name}.parquet"
            csv_path = f"{folder}/{name}.csv"
            if files.exists(spark, parquet_path):
                return spark.read.schema(to_ddl(TABLES[name])).parquet(parquet_path)
            if files.exists(spark, csv_path):
                return read_csv(spark, csv_path, TABLES[name])
            if name == "entities" and files.list_names(spark, f"{folder}/entities"):
                return _read_exports(spark, f"{folder}/entities")
            raise FileNotFoundError(f"found neither {parquet_path} nor {csv_path}")

        use_stored_library = Catalogs.exist_in(
            spark, folder
        ) and "entities" not in list_input_tables(spark, folder)
        inputs = cls(open_table)
        return inputs.with_library(spark, folder) if use_stored_library else inputs

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Inputs":
        """Load tables from a Spark catalog database, casting columns to their declared types."""

        def open_table(name: str) -> DataFrame:
            if not spark.catalog.tableExists(f"{database}.{name}"):
                raise FileNotFoundError(f"the catalog has no table {database}.{name}")
            typed_columns = (
                col(column).cast(dtype) for column, dtype in TABLES[name].items()
            )
            return spark.table(f"{database}.{name}").select(*typed_columns)

        return cls(open_table)

    def replace(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden."""
        unknown_tables = sorted(tables.keys() - TABLES.keys())
        if unknown_tables:
            raise ValueError(f"unknown input tables: {unknown_tables}")
        catalogs = None if "entities" in tables else self.catalogs
        return Inputs(
            lambda name: tables[name] if name in tables else self[name], catalogs
        )

    def with_library(self, spark: SparkSession, folder: str) -> "Inputs":
        """Return a copy that reads entities from the ``scan_entities`` output in ``folder``."""
        catalogs = Catalogs(spark, folder)
        return Inputs(
            lambda name: catalogs.entities() if name == "entities" else self[name],
            catalogs,
        )


Source = str | Inputs


def list_input_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the input tables present in a folder."""
    stems = {name.partition(".")[0] for name in files.list_names(spark, folder)}
    return [name for name in TABLES if name in stems]


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Load inputs from a folder path, or return an existing ``Inputs`` instance unchanged."""
    return (
        source if isinstance(source, Inputs) else Inputs.from_folder(spark, str(source))
    )
