"""Test audits against hand-computed rows, using one valid voyage and a few injected errors."""

import pytest
from pytest import approx

from tests.builders import (
    CONTEXTS,
    VOYAGE_CO2_KG,
    VOYAGE_KWH,
    collect_by_key,
    make_flow_mappings,
    build_voyage_tables,
    process_id,
    run,
    write_voyage_tables,
    write_tables,
)
from wakeledger.plans import audits, documentation


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    tables = build_voyage_tables()
    tables["runs"] += [
        run(2),
        run(3, subtype="Empty"),
        run(4, subtype="Lrge", origin="Nowhere"),
        run(5, fuel=None),
    ]
    tables["vessels"].append(("Box Ship", "Empty", *tables["vessels"][0][2:-1], 0.0))
    tables["service_loads"] += [
        ("Box Ship", "Empty", *row[2:]) for row in tables["service_loads"]
    ]
    tables["routes"].append(("Unused", "Southport", 10.0, 44.0, 1.0, 1.0))
    tables["crosswalk"] += make_flow_mappings(
        "CO2", "carbon", conversion_factor=0.25
    ) + make_flow_mappings("CO", None)
    return write_tables(tmp_path_factory.mktemp("faulty"), tables)


def test_missing_lookups(spark, faulty):
    problems = [
        (4, name) for name in ("origin_dwell", "route", "service_load", "vessel")
    ]
    assert sorted(audits.missing_lookups(spark, faulty).collect()) == [
        *problems,
        (5, "incomplete"),
    ]


def test_implausible_inputs(spark, faulty):
    assert sorted(audits.implausible_inputs(spark, faulty).collect()) == [
        ("routes", "Unused", "Southport", "eca_share", 44, 0),
        ("vessels", "Box Ship", "Empty", "capacity_t", 0, 1),
    ]


def test_vessel_spelling_mismatches(spark, faulty):
    assert sorted(audits.vessel_spelling_mismatches(spark, faulty).collect()) == [
        (lookup, "Box Ship", "Lrge", 1, "Box Ship", "Large", 1)
        for lookup in ("service_loads", "vessels")
    ]


def test_process_id_collisions(spark, faulty):
    actual = audits.process_id_collisions(spark, faulty).collect()
    assert actual == [(process_id(), 3, 2, 1, True, True, False)]


def test_subtype_token_is_unresolved_for_process_with_two_subtypes(spark, faulty):
    actual = collect_by_key(documentation.unresolved_tokens(spark, faulty), "token")
    assert actual["[Subtype]"] == (
        "technology_description",
        "[Subtype]",
        1,
        process_id(),
    )
    assert actual["[Utilization]"].first_process_id == process_id(origin="Nowhere")


def test_mass_reconciliation(spark, faulty):
    actual = collect_by_key(audits.mass_reconciliation(spark, faulty), "pollutant")
    assert [kg / VOYAGE_CO2_KG for kg in actual["CO2"][2:]] == approx([3, 0, 1, 2, 2.5])
    assert [kg * 1000 / VOYAGE_KWH for kg in actual["CH4"][2:]] == approx(
        [3, 3, 0, 0, 0]
    )
    assert "BSFC" not in actual


def test_unmapped_pollutants(spark, faulty):
    actual = collect_by_key(
        audits.unmapped_pollutants(spark, faulty), "pollutant", "context"
    )
    expected_reasons = dict.fromkeys(
        ("CH4", "HC", "N2O", "PM10", "PM25", "VOC"), "no_entry"
    )
    expected_reasons["CO"] = "no_flow_id"
    assert {key: row.reason for key, row in actual.items()} == {
        (pollutant, context): reason
        for pollutant, reason in expected_reasons.items()
        for context in CONTEXTS
    }
    assert actual["CO", "ECA/Port"][3:] == approx((4, 3 * 34.6 * (940 + 450) / 1000))


def test_carbon_balance(spark, faulty):
    fuel_kg = (195 * 6602160.841 + 227 * 625735.194 + 305 * 36705.378) / 1000
    ratio = VOYAGE_CO2_KG / fuel_kg
    actual = collect_by_key(audits.carbon_balance(spark, faulty), "run_id")
    assert actual.keys() == {1, 2, 3}
    assert actual[1][2:] == approx(
        (fuel_kg, VOYAGE_CO2_KG, ratio, 607.2 / 195, ratio * 195 / 607.2)
    )


def test_negative_transit_routes(spark, tmp_path):
    """A one-hour voyage with two hours of maneuvering has a transit time of -1 hour."""
    route = ("Northport", "Southport", 25.1 * 0.74, 0.5, 3.0, 5.5)
    folder = write_voyage_tables(tmp_path, routes=[route])
    (row,) = audits.negative_transit_routes(spark, folder).collect()
    assert row[2:] == approx((1, 1, -1, 1, -(37000 * 0.74**3 * 1.15 + 1390)))
