"""Explicit schemas for life-cycle documents in version 2 of the olca JSON exchange format."""

from wakeledger.sources.schemas import to_ddl

SCHEMA_MARKER_NAME = "olca-schema.json"
SCHEMA_MARKER_TEXT = '{"version": 2}'


def struct_of(fields: dict[str, str]) -> str:
    return f"struct<{to_ddl(fields)}>"


def list_of(fields: dict[str, str]) -> str:
    return f"array<{struct_of(fields)}>"


ID = {"@id": "string"}
REF = {"@type": "string", **ID, "name": "string"}

HEADER = {
    **REF,
    "category": "string",
    "description": "string",
    "version": "string",
    "lastChange": "string",
}

EXCHANGE = {
    "internalId": "int",
    "amount": "double",
    "isInput": "boolean",
    "isQuantitativeReference": "boolean",
    "flow": struct_of({**REF, "flowType": "string"}),
    "unit": struct_of({"name": "string"}),
    "defaultProvider": struct_of(REF),
    "dqEntry": "string",
    "description": "string",
}

_SCORE = {
    "position": "int",
    "label": "string",
    "description": "string",
    "uncertainty": "double",
}

BODIES: dict[str, dict[str, str]] = {
    "processes": {
        "dqEntry": "string",
        "location": struct_of({**REF, "code": "string"}),
        "processDocumentation": struct_of(
            {
                "validFrom": "string",
                "validUntil": "string",
                "dataDocumentor": struct_of(REF),
                "sources": list_of(REF),
            }
        ),
        "exchanges": list_of(EXCHANGE),
    },
    "flows": {
        "flowType": "string",
        "cas": "string",
        "formula": "string",
        "synonyms": "string",
        "flowProperties": list_of(
            {
                "conversionFactor": "double",
                "isRefFlowProperty": "boolean",
                "flowProperty": struct_of({**REF, "refUnit": "string"}),
            }
        ),
    },
    "sources": {"textReference": "string", "url": "string", "year": "int"},
    "actors": {"address": "string", "email": "string", "website": "string"},
    "dq_systems": {
        "hasUncertainties": "boolean",
        "source": struct_of(REF),
        "indicators": list_of(
            {"name": "string", "position": "int", "scores": list_of(_SCORE)}
        ),
    },
    "locations": {"code": "string", "latitude": "double", "longitude": "double"},
}

# Minimal schema for counting exchanges without fully deserializing them.
EXCHANGE_COUNT = {"exchanges": list_of({"internalId": "int"})}


def fields_of(kind: str, *names: str) -> dict[str, str]:
    """Map the given fields of a document kind to their types. Defaults to all fields."""
    schema = {**HEADER, **BODIES[kind]}
    return {name: schema[name] for name in names or schema}
