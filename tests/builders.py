"""Builders for small test input tables. All ports, ships, people and documents are fictional."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from wakeledger.sources.schemas import FACTOR_COLUMNS, TABLES
from wakeledger.vocabulary import ENGINES, LEGS, ZONES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

CONTEXTS = [f"{zone}/{leg}" for zone in ZONES for leg in LEGS]
SCENARIO_FIELDS = {
    "destination": "Northport",
    "origin": "Southport",
    "fuel": "Heavy oil",
    "ship_type": "Box Ship",
    "subtype": "Large",
}

# Expected energy and CO2 for ``build_voyage_tables``, calculated by hand.
VOYAGE_KWH = 6602160.841 + 625735.194 + 36705.378
VOYAGE_CO2_KG = VOYAGE_KWH * 0.6072


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write input table rows to a Parquet file. Rows may be dicts or tuples in column order."""
    columns = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write all input tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def day_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_name_uuid(*parts: str) -> str:
    return str(
        uuid.uuid3(
            uuid.NAMESPACE_OID, "/".join(part.strip(" ").lower() for part in parts)
        )
    )


def process_id(**overrides: str) -> str:
    name_template = "Transport, {ship_type}; {fuel} powered; {origin} to {destination}"
    return make_name_uuid(name_template.format(**{**SCENARIO_FIELDS, **overrides}))


def run(run_id: int, **overrides) -> dict:
    return {
        "run_id": run_id,
        **SCENARIO_FIELDS,
        "submitted_at": day_timestamp(run_id % 300),
        **overrides,
    }


def make_entity(
    kind: str, entity_id: str, repo: str = "main", on: float = 0, **fields
) -> tuple:
    return (
        entity_id,
        kind,
        repo,
        day_timestamp(on),
        json.dumps({"@id": entity_id, **fields}),
    )


def make_reference_product(amount: float | None = 1.0, flow: str = "goods") -> dict:
    return {
        "amount": amount,
        "isQuantitativeReference": True,
        "flow": {"@id": flow, "flowType": "PRODUCT_FLOW"},
        "unit": {"name": "kg"},
    }


def make_product_input(provider: str, amount: float | None = 1.0) -> dict:
    return {
        "amount": amount,
        "isInput": True,
        "flow": {"@id": "goods", "flowType": "PRODUCT_FLOW"},
        "defaultProvider": {"@id": provider},
    }


def make_emission(flow: str, amount: float | None, unit: str = "kg", **fields) -> dict:
    return {
        "amount": amount,
        "flow": {"@id": flow, "flowType": "ELEMENTARY_FLOW"},
        "unit": {"name": unit},
        **fields,
    }


def make_process(entity_id: str, *exchanges: dict | None, **fields) -> tuple:
    return make_entity("processes", entity_id, exchanges=list(exchanges), **fields)


def make_flow_mappings(
    pollutant: str,
    flow_id: str | None,
    name: str | None = None,
    contexts=CONTEXTS,
    **overrides,
) -> list[dict]:
    mapping = {
        "source_name": pollutant,
        "source_unit": "kg",
        "conversion_factor": 1.0,
        "target_name": name or pollutant,
        "target_unit": "kg",
        "target_context": "emission/air",
        "target_uuid": flow_id,
    }
    return [{**mapping, "source_context": context, **overrides} for context in contexts]


def factors(fuel: str, engines=ENGINES, **overrides) -> list[dict]:
    """Build emission factor rows (default 1 g/kWh). Overrides are scalars or per-engine tuples."""
    return [
        {
            "engine": engine,
            "fuel": fuel,
            **dict.fromkeys(FACTOR_COLUMNS, 1.0),
            **{
                name: v[index] if isinstance(v, tuple) else v
                for name, v in overrides.items()
            },
        }
        for index, engine in enumerate(engines)
    ]


def unit(name: str, factor: float | None, quantity: str, *synonyms: str) -> tuple:
    return (
        f"unit-{name}",
        name,
        list(synonyms),
        factor,
        quantity,
        None,
        quantity,
        quantity.title(),
    )


def build_voyage_tables() -> dict[str, list]:
    """Build all input tables for a single ocean voyage with hand-calculated expected results."""
    return {
        "runs": [run(1)],
        "routes": [("Northport", "Southport", 7179.0, 0.044, 2.888, 14.75)],
        "origins": [("Southport", 18.2, False)],
        "vessels": [("Box Ship", "Large", 3, "slow", 37000.0, 25.1, 13.0, 120000.0)],
        "ship_types": [("Box Ship", 0.74, 0.65, 34.6)],
        "service_loads": [
            ("Box Ship", "Large", "Auxiliary", 1390.0, 2470.0, 940.0, 1390.0),
            ("Box Ship", "Large", "Boiler", 0.0, 450.0, 450.0, 450.0),
        ],
        "emission_factors": factors(
            "Heavy oil",
            co2=607.2,
            nox=14.4,
            so2_eca=0.587,
            so2_noneca=2.933,
            pm25_eca=0.588,
            pm25_noneca=0.704,
            bsfc=(195.0, 227.0, 305.0),
            voc=(0.632, 0.421, 0.105),
        ),
        "pollutants": [
            ("Benzene", "71432", "VOC", 0.004739, None),
            ("Nickel", "7440020", "PM2.5", 0.000687, None),
            ("NOX", None, None, None, 4.5),
        ],
        "crosswalk": [
            mapping
            for pollutant in ("CO2", "NOX", "SO2", "Benzene", "Nickel")
            for mapping in make_flow_mappings(pollutant, pollutant.lower())
        ],
        "fuel_map": [
            (
                "Heavy oil",
                "kg",
                "=",
                1.0,
                "main",
                "Oil, at depot",
                "kg",
                "Refining",
                False,
                None,
            )
        ],
        "templates": [
            ("description", "text", "[SHIP_TYPE] on [FUEL], [YEAR]."),
            (
                "technology_description",
                "text",
                "[SHIP DESCRIPTION] [Subtype], [Utilization]% full.",
            ),
            ("box_ship", "ship_description", "A [SHIP_TYPE] carries boxes. \n"),
            ("desk_check", "review", "Checked the [SHIP_TYPE] model."),
            ("source_1", "sources", "Handbook"),
            ("data_documentor", "actors", "Harbour Office"),
            ("flow_dq_system", "dq_systems", "Flow grid"),
            ("location", "locations", "world"),
        ],
        "entities": [
            make_entity(
                "flows",
                "oil",
                name="Oil, at depot",
                category="Fuels",
                flowType="PRODUCT_FLOW",
            ),
            make_process(
                "refining",
                make_reference_product(),
                make_emission("co2", 0.5),
                name="Refining",
            ),
            make_entity("sources", "handbook", name="Handbook"),
            make_entity("actors", "office", name="Harbour Office"),
            make_entity("dq_systems", "grid", name="Flow grid"),
            make_entity("locations", "world", name="World", code="GLO"),
        ],
        "units": [
            unit("kg", 1.0, "mass"),
            unit("g", 0.001, "mass"),
            unit("sack", None, "mass"),
            unit("m3", 1.0, "volume"),
            unit("l", 0.001, "volume", "Litre"),
            unit("dm3", 0.001, "volume", "Litre", "Litre", "g"),
            unit("t*km", 1.0, "freight"),
        ],
    }


def write_voyage_tables(folder: Path, **overrides: list) -> str:
    """Write the tables from ``build_voyage_tables``, replacing any given in ``overrides``."""
    return write_tables(folder, {**build_voyage_tables(), **overrides})
