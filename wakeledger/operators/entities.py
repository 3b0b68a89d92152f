"""Parsing and validation of exported documents, and selection of each entity's latest version.

JSON parsing is the main cost, so callers specify the fields they need and each document is parsed
once. Versions are deduplicated after parsing, which keeps the raw JSON out of the shuffle.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    transform,
    when,
)

from wakeledger.operators.scaling import (
    broadcast_if_small,
    join_lookup,
    materialize_lookup,
    split_by_bloom_filter,
)
from wakeledger.sources.document_schemas import ID, list_of, struct_of
from wakeledger.vocabulary import ENTITY_KEY

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Characters that have a two-character JSON escape sequence.
_SHORT_ESCAPED = r'["\\/\x08\f\n\r\t]'

# A sentinel that cannot occur in any exported document.
_END_SENTINEL = uuid.uuid4().hex


def parse_json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse a single JSON object into a one-element array; the element is null for other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array that ends with a sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',{{"@id":"{_END_SENTINEL}"}}]'))
    parsed = from_json(wrapped, list_of({**ID, **fields}), _STRICT_JSON)

    def extract_object(items: Column) -> Column:
        is_single_object = (size(items) == 2) & (get(items, 1)["@id"] == _END_SENTINEL)
        return when(is_single_object, get(items, 0))

    return transform(array(parsed), extract_object)


def _parse_exchanges_individually(list_type: str) -> Column:
    """Parse exchanges one by one when the full array fails to parse. Non-objects are left blank."""
    items = from_json("doc_json", struct_of({"exchanges": "array<string>"})).exchanges
    item_type = list_type.removeprefix("array<").removesuffix(">")
    parsed = transform(items, lambda item: from_json(item, item_type, _STRICT_JSON))
    return when(col("doc_json").contains('"exchanges"'), parsed)


def with_parsed_document(entities: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the parsed fields as ``doc`` and the failure reason as ``fault`` (null if valid)."""
    docs = parse_json_object("doc_json", fields)
    if "exchanges" in fields:
        fallback = _parse_exchanges_individually(fields["exchanges"])
        docs = transform(
            docs,
            lambda doc: doc.withField("exchanges", coalesce(doc.exchanges, fallback)),
        )
    parsed = entities.withColumn("doc", explode(docs))
    failure_reason = (
        when(col("doc")["@id"] == col("entity_id"), None)
        .when(col("doc").isNotNull(), "id_mismatch")
        .when(col("doc_json").rlike(r"\S"), "malformed")
        .otherwise("empty")
    )
    return parsed.withColumn("fault", failure_reason)


def parse_valid_entities(entities: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``doc`` and keep the rows whose JSON is a single object matching the row's id."""
    return (
        with_parsed_document(entities, fields)
        .filter(col("fault").isNull())
        .drop("fault")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each entity's latest export, breaking ties by ``repo`` in ascending order.

    Spark also applies the limit before the shuffle, so heavily duplicated keys do not cause skew.
    """
    key_columns = [name for name in ENTITY_KEY if name in versions.columns]
    window = Window.partitionBy(key_columns).orderBy(desc("exported_at"), "repo")
    return (
        versions.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def current(
    entities: DataFrame, kind: str, fields: Mapping[str, str], *columns: Column | str
) -> DataFrame:
    """Return the latest valid version of each entity of the given ``kind``.

    The result has ``entity_id``, ``repo`` and the requested ``columns``, derived from ``doc``.
    """
    versions = parse_valid_entities(entities.filter(col("kind") == kind), fields)
    return get_latest_versions(
        versions.select("entity_id", "repo", "exported_at", *columns)
    ).drop("exported_at")


def get_current_documents(entities: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return the latest valid row of every entity, with both ``doc`` and the raw JSON.

    Entities with multiple exports are identified from their keys, so only their JSON is shuffled
    for deduplication.
    """
    unique, maybe_duplicated = split_by_bloom_filter(
        entities, entities.groupBy(ENTITY_KEY).count().filter("count > 1"), ENTITY_KEY
    )
    return parse_valid_entities(unique, fields).unionByName(
        get_latest_versions(parse_valid_entities(maybe_duplicated, fields))
    )


def get_latest_with_version_count(versions: DataFrame) -> DataFrame:
    """Like ``get_latest_versions``, but add ``n_versions``, the count of distinct export times."""
    value_columns = [
        name for name in versions.columns if name not in (*ENTITY_KEY, "exported_at")
    ]
    exports = versions.groupBy(*ENTITY_KEY, "exported_at").agg(
        min_by(struct(*value_columns), "repo").alias("content")
    )
    latest = exports.groupBy(ENTITY_KEY).agg(
        F.max("exported_at").alias("exported_at"),
        max_by("content", "exported_at").alias("content"),
        count("*").alias("n_versions"),
    )
    return latest.select(*ENTITY_KEY, "exported_at", "content.*", "n_versions")


def find_ids_by_historical_name(entities: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return the keys of entities with any version matching ``kind``, ``name`` and optional ``repo``.

    A row is parsed only if its kind and repository match and its JSON contains either the literal
    name or an escape sequence that could encode one of the name's characters.
    """
    criteria = broadcast_if_small(criteria)
    nested_criteria = criteria.select(struct("*").alias("sought"))
    metadata_conditions = [
        col(name) == col("sought")[name] for name in criteria.columns if name != "name"
    ]
    text = col("doc_json")
    name = col("sought.name")
    escape = when(name.rlike(_SHORT_ESCAPED), "\\").otherwise("\\u")
    may_contain_name = text.contains(name) | text.contains(escape)
    candidates = entities.join(
        nested_criteria, [*metadata_conditions, may_contain_name], "left_semi"
    )
    parsed = parse_valid_entities(candidates, {"name": "string"})
    with_name = parsed.withColumn("name", col("doc.name"))
    return (
        with_name.join(criteria, criteria.columns, "left_semi")
        .select(ENTITY_KEY)
        .distinct()
    )


def get_current_by_ids(
    entities: DataFrame, ids: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Return the latest valid rows, with ``doc``, for the given keys. No other rows are parsed."""
    return get_latest_versions(
        parse_valid_entities(
            join_lookup(entities, materialize_lookup(ids), ENTITY_KEY, "left_semi"),
            fields,
        )
    )
