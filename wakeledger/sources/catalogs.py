"""Library storage optimized for lookups, with one typed Parquet catalog per entity kind.

A catalog has one row per current entity, with its parsed fields and raw JSON. Files are sorted by
ID and have Bloom filters on ID and name, so lookups skip nearly all of the data.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wakeledger.session import parallel_map
from wakeledger.sources import files
from wakeledger.sources.document_schemas import fields_of
from wakeledger.sources.schemas import TABLES, to_ddl
from wakeledger.vocabulary import ENTITY_KINDS

# Success marker, written last so that partial output is never mistaken for a complete library.
_MARKER_NAME = "complete.json"
_MARKER_TEXT = '{"layout": 1}'

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#entity_id": True,
    "parquet.bloom.filter.enabled#name": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class Catalogs:
    """The catalogs written by ``scan_entities`` under ``<folder>/catalog``."""

    def __init__(self, spark: SparkSession, folder: str):
        if not self.exist_in(spark, folder):
            raise FileNotFoundError(
                f"{folder} holds no complete catalogs; run scan_entities first"
            )
        self._spark, self._folder = spark, folder

    @staticmethod
    def exist_in(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/catalog/{_MARKER_NAME}")

    @classmethod
    def write(
        cls, spark: SparkSession, folder: str, dfs_by_kind: Mapping[str, DataFrame]
    ) -> "Catalogs":
        def write_catalog(kind: str) -> None:
            dfs_by_kind[kind].write.options(**_BLOOM_FILTER_OPTIONS).parquet(
                f"{folder}/catalog/{kind}"
            )

        parallel_map(spark, write_catalog, ENTITY_KINDS)
        files.create_text_atomically(
            spark, f"{folder}/catalog/{_MARKER_NAME}", _MARKER_TEXT
        )
        return cls(spark, folder)

    def __getitem__(self, kind: str) -> DataFrame:
        reader = self._spark.read.schema(
            to_ddl({**TABLES["entities"], **fields_of(kind)})
        )
        return reader.parquet(f"{self._folder}/catalog/{kind}")

    def select(self, *columns: str) -> DataFrame:
        """Select columns common to all entity kinds and union the results."""
        return reduce(
            DataFrame.union, (self[kind].select(*columns) for kind in ENTITY_KINDS)
        )

    def entities(self) -> DataFrame:
        """Return the library as an entities table with one row per entity."""
        return self.select(*TABLES["entities"])
