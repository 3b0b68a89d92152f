"""Test views, audits and repairs of a small synthetic library against hand-written rows."""

import json

import pytest
from pytest import approx

from tests.builders import (
    make_product_input,
    collect_by_key,
    day_timestamp,
    make_emission,
    make_entity,
    make_name_uuid,
    build_voyage_tables,
    make_process,
    process_id,
    make_reference_product,
    write_tables,
)
from wakeledger.plans import ingest, library, networks, repairs

STANDARD_CO2_ID = make_name_uuid("CO2", "emission/air", "kg")

# Hand-formatted JSON, with a field outside the schema and a number that exceeds double precision.
MILL_JSON = """{ "@id": "mill", "note": {"exchanges": 0.10000000000000000000001},
  "exchanges": [ {"flow": {"x": "}", "@id": "co2"}, "unit": {"name": "g"}, "amount": 5e2},
    {"isInput": true, "flow": {"@id": "oil", "flowType": "PRODUCT_FLOW"},
     "unit": {"name": "Litre"}, "amount": 2000} ] }"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_flow_property(name, unit, factor):
        return {
            "conversionFactor": factor,
            "flowProperty": {"@id": name, "refUnit": unit},
        }

    air_fields = {
        "category": "Elementary flows/emission/air",
        "flowType": "ELEMENTARY_FLOW",
    }
    air_fields["flowProperties"] = [make_flow_property("mass", "kg", 1.0)]
    oil_props = [
        make_flow_property("mass", "kg", 1.0),
        make_flow_property("volume", "m3", 0.00125),
    ]
    tables = build_voyage_tables()
    tables["entities"] += [
        make_entity("flows", "co2", name="CO2", **air_fields),
        make_entity("flows", STANDARD_CO2_ID, name="CO2", **air_fields),
        make_entity("flows", "nox", name="Nitrogen oxides", **air_fields),
        make_entity(
            "flows", "oil", on=1, name="Oil, at depot", flowProperties=oil_props
        ),
        make_process(
            process_id(),
            make_reference_product(),
            make_emission("nox", 0.0002),
            make_emission("soot", 3.0, "g"),
        ),
        make_process(
            "old",
            make_reference_product(4.0),
            make_product_input(process_id(), 2.0),
            name="Transport, raft",
        ),
        make_process(
            "well-b",
            make_reference_product(flow="oil"),
            make_product_input("old"),
            make_emission("nox", 1.0, "sack"),
        ),
        make_process(
            "well-c",
            make_reference_product(flow="oil"),
            make_emission("nox", 1.0, "m3", dqEntry="(2;5)"),
        ),
        make_process(
            "well-a",
            make_reference_product(-1.0, "oil"),
            make_product_input("gone") | {"flow": {"flowType": "PRODUCT_FLOW"}},
        ),
        ("mill", "processes", "main", day_timestamp(0), MILL_JSON),
    ]
    return write_tables(tmp_path_factory.mktemp("library"), tables)


def test_amounts_per_unit_of_product(spark, folder):
    actual = collect_by_key(
        library.library_exchanges(spark, folder), "process_id", "seq"
    )
    assert actual["old", 2][2:] == (
        "goods",
        "PRODUCT_FLOW",
        None,
        2.0,
        True,
        False,
        process_id(),
        None,
        0.5,
    )


def test_flow_unit_conversions(spark, folder):
    actual = collect_by_key(
        library.flow_unit_conversions(spark, folder), "flow_uuid", "unit"
    )
    assert (actual["oil", "m3"].seq, actual["oil", "m3"].per_kg, len(actual)) == (
        2,
        0.00125,
        5,
    )


def test_exchange_quality_profile(spark, folder):
    actual = sorted(library.exchange_quality_profile(spark, folder).collect())
    assert actual == [
        ("main", 1, 2, None, None, 1, 1),
        ("main", 2, 5, None, None, 1, 1),
    ]


def test_dangling_references(spark, folder):
    actual_df = library.dangling_references(spark, folder).filter(
        "target_id != 'goods'"
    )
    assert set(actual_df.collect()) == {
        (process_id(), "flows", "soot", 1, "absent"),
        ("well-a", "processes", "gone", 1, "absent"),
    }


def test_flow_id_audit(spark, folder):
    assert sorted(library.flow_id_audit(spark, folder).collect()) == [
        ("co2", "CO2", STANDARD_CO2_ID, True, 2),
        (
            "nox",
            "Nitrogen oxides",
            make_name_uuid("Nitrogen oxides", "emission/air", "kg"),
            False,
            3,
        ),
    ]


def test_crosswalk_audit(spark, folder):
    actual = collect_by_key(library.crosswalk_audit(spark, folder), "target_uuid")
    assert [actual[flow][1:] for flow in ("co2", "nox", "so2")] == [
        (8, "CO2", "ok", 2),
        (8, "Nitrogen oxides", "renamed", 3),
        (8, None, "missing", 0),
    ]


def test_stale_transport_processes(spark, folder):
    actual = library.stale_transport_processes(spark, folder).collect()
    assert actual == [("old", "main", "Transport, raft", None, 1)]


def test_release_diff(spark, folder):
    actual = collect_by_key(library.release_diff(spark, folder), "flow_uuid")
    assert actual["nox"][2:] == ("both", approx(0.2), 0.1009, approx(0.5045))
    assert actual["soot"][2:] == ("removed", 3, None, None)
    assert (
        actual["so2"][2:] == ("added", None, approx(2.328e-4 + 0.01938), None)
        and len(actual) == 6
    )


def test_release_impact(spark, folder):
    actual = networks.release_impact(spark, folder).collect()
    chain = [process_id(), "old", "well-b"]
    assert set(actual) == {
        (name, "main", hops, process_id()) for hops, name in enumerate(chain)
    }


def test_units_resolve_by_name_before_synonym(spark, folder):
    actual = collect_by_key(
        repairs.resolve_exchange_units(spark, folder), "process_id", "seq"
    )
    assert actual["mill", 1][2:] == ("unit-g", "mass", "ok", 0.5)
    assert actual["mill", 2][2:] == ("unit-dm3", "volume", "ok", 1600)
    assert actual["old", 1][2:] == ("unit-kg", "mass", "unknown_flow", None)
    assert actual["old", 2][2:] == (None, None, "unknown_unit", None)
    assert [actual["well-b", 3].status, actual["well-c", 2].status] == [
        "no_factor",
        "wrong_property",
    ]


def test_repair_library_modifies_only_references(spark, folder, tmp_path):
    assert sorted(repairs.repair_library(spark, folder, str(tmp_path)).collect()) == [
        ("mill", 1, "flow", "co2", STANDARD_CO2_ID),
        ("mill", 2, "provider", None, "well-b"),
        ("refining", 2, "flow", "co2", STANDARD_CO2_ID),
        ("well-a", 2, "provider", "gone", None),
    ]
    expected, actual = (
        {
            row.entity_id: row.doc_json
            for row in spark.read.load(path).sort("exported_at").collect()
        }
        for path in (f"{folder}/entities.parquet", f"{tmp_path}/entities.parquet")
    )
    provider = json.dumps({"@type": "Process", "@id": "well-b"})
    expected["mill"] = MILL_JSON.replace(
        '"isInput"', f'"defaultProvider": {provider}, "isInput"'
    )
    for entity_id in ("mill", "refining"):
        expected[entity_id] = expected[entity_id].replace("co2", STANDARD_CO2_ID)
    assert actual == expected
    assert [
        row.process_id for row in repairs.repair_library(spark, str(tmp_path)).collect()
    ] == ["well-a"]


def test_handles_malformed_documents(spark, tmp_path):
    # These exports are intentionally malformed.
    rows = [
        (
            "z",
            "flows",
            "main",
            day_timestamp(0),
            '{"@id":"z"},{"@id":"end of document"}] junk',
        ),
        make_process(
            "p", make_reference_product(2.0), 7, "text", [], make_emission("co2", 1.0)
        ),
    ]
    source = write_tables(tmp_path, {"entities": rows})
    assert [row.entity_id for row in ingest.scan_entities(spark, source).collect()] == [
        "p"
    ]
    actual_df = library.library_exchanges(spark, source).select("seq", "per_unit")
    assert dict(actual_df.collect()) == {1: 1, 2: None, 3: None, 4: None, 5: 0.5}
