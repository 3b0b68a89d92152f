"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

from wakeledger.vocabulary import ZONES

# Emission factor columns, in grams per kWh. A suffix limits a factor to one zone.
FACTOR_COLUMNS = (
    "nox",
    "pm10_noneca",
    "pm10_eca",
    "pm25_noneca",
    "pm25_eca",
    "bsfc",
    "co",
    "co2",
    "n2o",
    "so2_noneca",
    "so2_eca",
    "hc",
    "voc",
    "ch4",
)

TABLES: dict[str, dict[str, str]] = {
    "runs": {
        "run_id": "bigint",
        "destination": "string",
        "origin": "string",
        "fuel": "string",
        "ship_type": "string",
        "subtype": "string",
        "submitted_at": "timestamp",
    },
    "routes": {
        "destination": "string",
        "origin": "string",
        "distance_nm": "double",
        "eca_share": "double",
        "dest_maneuver_nm": "double",
        "origin_maneuver_nm": "double",
    },
    "origins": {"origin": "string", "dwell_hours": "double", "in_eca": "boolean"},
    "vessels": {
        "ship_type": "string",
        "subtype": "string",
        "engine_category": "int",
        "engine_type": "string",
        "installed_kw": "double",
        "max_speed_kn": "double",
        "max_draft_m": "double",
        "capacity_t": "double",
    },
    "ship_types": {
        "ship_type": "string",
        "speed_ratio": "double",
        "utilization": "double",
        "dest_dwell_hours": "double",
    },
    "service_loads": {
        "ship_type": "string",
        "subtype": "string",
        "engine": "string",
        "transit_kw": "double",
        "maneuvering_kw": "double",
        "port_kw": "double",
        "anchorage_kw": "double",
    },
    "emission_factors": {
        "engine": "string",
        "fuel": "string",
        **dict.fromkeys(FACTOR_COLUMNS, "double"),
    },
    "pollutants": {
        "pollutant": "string",
        "pollutant_code": "string",
        "basis": "string",
        "fraction": "double",
        "elf": "double",
    },
    "crosswalk": {
        "source_name": "string",
        "source_unit": "string",
        "source_context": "string",
        "conversion_factor": "double",
        "target_name": "string",
        "target_unit": "string",
        "target_context": "string",
        "target_uuid": "string",
    },
    "fuel_map": {
        "source_name": "string",
        "source_unit": "string",
        "match_condition": "string",
        "conversion_factor": "double",
        "target_repo": "string",
        "target_name": "string",
        "target_unit": "string",
        "provider": "string",
        "bridge": "boolean",
        "bridge_flow_name": "string",
        "last_updated": "string",
    },
    "templates": {"field_name": "string", "field_group": "string", "body": "string"},
    "entities": {
        "entity_id": "string",
        "kind": "string",
        "repo": "string",
        "exported_at": "timestamp",
        "doc_json": "string",
    },
    "units": {
        "unit_id": "string",
        "name": "string",
        "synonyms": "array<string>",
        "factor": "double",
        "group_id": "string",
        "group_name": "string",
        "property_id": "string",
        "property_name": "string",
    },
    "flow_list": {
        "flow_uuid": "string",
        "name": "string",
        "context": "string",
        "cas": "string",
        "formula": "string",
        "synonyms": "array<string>",
    },
    "source_labels": {
        "label_id": "bigint",
        "name": "string",
        "code": "string",
        "formula": "string",
        "context": "string",
        "mapped_uuid": "string",
    },
}


def factor_label(column: str) -> str:
    """Convert a factor column name to its label, e.g. ``so2_noneca`` to ``SO2 nonECA``.

    Names with uppercase letters are already labels and are returned unchanged.
    """
    if not column.islower():
        return column
    pollutant, _, suffix = column.rpartition("_")
    zone = {zone.lower(): zone for zone in ZONES}.get(suffix)
    return f"{pollutant.upper()} {zone}" if pollutant and zone else column.upper()


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
