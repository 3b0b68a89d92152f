"""Look up a library's current entities by name or id, from raw exports or stored catalogs.

Both backends return the same results. Raw exports require parsing and version resolution on every
query. Stored catalogs precompute both, so a query reads only a few Parquet columns and pages.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, when

from wakeledger.operators.entities import (
    current,
    get_current_by_ids,
    find_ids_by_historical_name,
)
from wakeledger.operators.scaling import join_small_lookup, materialize_lookup
from wakeledger.sources.catalogs import Catalogs
from wakeledger.sources.inputs import Inputs
from wakeledger.vocabulary import ENTITY_KEY, EXPORT_KEY

Fields = Mapping[str, str]

# Maximum count and character length of lookup keys (names or ids) for predicate pushdown.
PUSHED_KEYS, PUSHED_KEY_LENGTH = 1_000, 1_000


class Library(Protocol):
    """Interface for looking up current entities.

    Lookups return the kind, id, ``repo``, ``doc_json`` and the requested fields as ``doc``.
    ``kinds`` restricts which entity kinds are scanned.
    """

    def current(self, kind: str, fields: Fields, *columns: Column | str) -> DataFrame:
        """Return ``entity_id``, ``repo`` and ``columns`` derived from ``doc`` for one entity kind."""

    def among(self, ids: DataFrame, kinds: Sequence[str], fields: Fields) -> DataFrame:
        """Return entities matching ``ids`` on ``kind`` and ``entity_id``."""

    def named(
        self, lookup_keys: DataFrame, kinds: Sequence[str], fields: Fields
    ) -> DataFrame:
        """Return entities matching ``lookup_keys`` on ``kind``, ``name`` and, if given, ``repo``."""


class ExportedLibrary:
    def __init__(self, entities: DataFrame):
        self._entities = entities

    def _of(self, kinds: Sequence[str]) -> DataFrame:
        return self._entities.filter(col("kind").isin(*kinds))

    def current(self, kind: str, fields: Fields, *columns: Column | str) -> DataFrame:
        return current(self._entities, kind, fields, *columns)

    def among(self, ids: DataFrame, kinds: Sequence[str], fields: Fields) -> DataFrame:
        return get_current_by_ids(self._of(kinds), ids, fields).select(
            *EXPORT_KEY, "doc_json", "doc"
        )

    def named(
        self, lookup_keys: DataFrame, kinds: Sequence[str], fields: Fields
    ) -> DataFrame:
        ids = find_ids_by_historical_name(self._of(kinds), lookup_keys)
        candidates = self.among(ids, kinds, {"name": "string", **fields})
        with_name = candidates.withColumn("name", col("doc.name"))
        return join_small_lookup(
            with_name, lookup_keys, lookup_keys.columns, "left_semi"
        ).select(candidates.columns)


class StoredLibrary:
    def __init__(self, catalogs: Catalogs):
        self._catalogs = catalogs

    def _of(self, kinds: Sequence[str], fields: Fields) -> DataFrame:
        doc = struct(*(f"`{name}`" for name in {"@id": "string", **fields})).alias(
            "doc"
        )
        dfs = (
            self._catalogs[kind].select(*EXPORT_KEY, "doc_json", doc, "name")
            for kind in kinds
        )
        return reduce(DataFrame.union, dfs)

    @staticmethod
    def _matching(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
        """Semi-join to ``lookup_keys``, pushing down an IN filter when the key set is small.

        A join alone scans every row, while the filter lets Parquet skip data using its indexes.
        """
        lookup_keys = materialize_lookup(lookup_keys)
        pushable_key = when(length(key) <= PUSHED_KEY_LENGTH, col(key))
        values = [
            row[0]
            for row in lookup_keys.dropna().select(pushable_key).head(PUSHED_KEYS + 1)
        ]
        if len(values) <= PUSHED_KEYS and None not in values:
            df = df.filter(col(key).isin(values))
        matches = join_small_lookup(df, lookup_keys, lookup_keys.columns, "left_semi")
        return matches.select(*EXPORT_KEY, "doc_json", "doc")

    def current(self, kind: str, fields: Fields, *columns: Column | str) -> DataFrame:
        return self._of([kind], fields).select("entity_id", "repo", *columns)

    def among(self, ids: DataFrame, kinds: Sequence[str], fields: Fields) -> DataFrame:
        return self._matching(
            self._of(kinds, fields), ids.select(ENTITY_KEY), "entity_id"
        )

    def named(
        self, lookup_keys: DataFrame, kinds: Sequence[str], fields: Fields
    ) -> DataFrame:
        return self._matching(
            self._of(kinds, {"name": "string", **fields}), lookup_keys, "name"
        )


def get_library(inputs: Inputs) -> Library:
    """Return a library backed by stored catalogs if available, otherwise by raw exports."""
    return (
        StoredLibrary(inputs.catalogs)
        if inputs.catalogs
        else ExportedLibrary(inputs.entities)
    )
