"""Synthetic test tables in which nearly every row is an edge case."""

import json
from functools import partial
from itertools import product as combinations

from tests.builders import (
    CONTEXTS,
    make_product_input,
    day_timestamp,
    make_emission,
    make_entity,
    factors,
    make_flow_mappings,
    make_name_uuid,
    build_voyage_tables,
    make_process,
    process_id,
    make_reference_product,
    run,
)

QUOTED_PORT = ' Île "Nord", quai 3; [YEAR]\\\nbassin '


def _build_runs() -> list[dict]:
    origins = [
        "Southport",
        "Innerport",
        "Nextdoor",
        "Nowhere",
        "Percent",
        "Still",
        QUOTED_PORT,
        "",
    ]
    vessels = [
        ("Box Ship", "Large"),
        ("Box Ship", "Small"),
        ("Box Ship", "Huge"),
        ("Ferry/ro-ro (K3)", "Small"),
        ("Ferry/ro-ro (K3)", "Unsized"),
        ("Côtier, léger", "Adrift"),
        ("Ghost", "Large"),
    ]
    fuels = ["Heavy oil", "Gas", "Ester", "Sails"]
    rows = [
        {"origin": origin, "ship_type": ship_type, "subtype": subtype, "fuel": fuel}
        for origin, (ship_type, subtype), fuel in combinations(origins, vessels, fuels)
    ]
    rows += [
        {},
        {"submitted_at": None},
        {"submitted_at": day_timestamp(335)},
        {"submitted_at": day_timestamp(334.999), "origin": "Innerport"},
        {"submitted_at": day_timestamp(350), "destination": "Lateport"},
        {"submitted_at": None, "destination": "Timeless"},
        {"fuel": "HEAVY OIL"},
        {"fuel": "Spirit"},
        {"origin": "southport"},
        {"destination": "Northport "},
        {"ship_type": "box ship"},
        {"ship_type": "Box Ship "},
        {"ship_type": ""},
        {"subtype": "Lrge"},
        {"destination": "Southport", "origin": "Innerport"},
        *(
            {field: None}
            for field in ("destination", "origin", "fuel", "ship_type", "subtype")
        ),
    ]
    return [run(run_id, **overrides) for run_id, overrides in enumerate(rows, start=1)]


def _entities() -> list[tuple]:
    def make_property_factor(
        name: str, unit: str, factor: float | None, **fields
    ) -> dict:
        flow_property = {"@id": name.lower(), "name": name, "refUnit": unit}
        return {"conversionFactor": factor, "flowProperty": flow_property, **fields}

    def make_elementary_flow(
        entity_id: str, name: str, category: str = "Elementary flows/emission/air"
    ):
        return make_entity(
            "flows", entity_id, name=name, category=category, flowType="ELEMENTARY_FLOW"
        )

    scores = [
        {"position": 3, "label": "fair", "uncertainty": 1.2},
        {"position": 2, "label": "good", "uncertainty": 1.05},
        {"position": 2, "label": "listed second", "uncertainty": 9.0},
    ]
    indicators = [
        {"name": "Age", "position": 2, "scores": scores},
        {"name": "Trust", "position": 1, "scores": scores},
        {"name": "Listed second", "position": 1},
        {"name": "Without scores", "position": 3},
    ]
    volume = make_property_factor("Volume", "m3", 1.0, isRefFlowProperty=True)
    mass = partial(make_property_factor, "Mass", "kg")
    dq_system = {
        "name": "Flow grid",
        "indicators": indicators,
        "source": {"@id": "oil"},
    }
    refining_exchanges = (
        make_reference_product(2.0),
        make_emission("co2", 700.0, "g"),
        make_product_input("power", 0.4),
    )
    documentation = {
        "validUntil": "2014-12-31",
        "dataDocumentor": {"name": "No id"},
        "sources": [{"@id": "handbook"}, {"@id": "pamphlet"}, {"@id": "pamphlet"}],
    }
    multiline_json = json.dumps(
        {"@id": "gas", "name": "Gaz réfrigéré"}, indent=2
    ).replace("\n", "\r\n")
    # Deliberately malformed JSON exports.
    malformed = [
        None,
        "",
        " \n",
        "<html>502</html>",
        '{"@id": "oil", "name": "Cut',
        '{"@id": "tar"}',
    ]
    malformed += [
        '{"@id": "oil"} trailing',
        "{'@id': 'oil'}",
        '[{"@id": "oil"}]',
        "null",
    ]
    return [
        *build_voyage_tables()["entities"],
        *(
            ("oil", "flows", "main", day_timestamp(50 + n), text)
            for n, text in enumerate(malformed)
        ),
        ("lost", "flows", "main", day_timestamp(1), '{"@id": "lost"'),
        ("gas", "flows", "main", day_timestamp(1), multiline_json),
        ("gas", "flows", "main", day_timestamp(1), multiline_json),
        make_entity(
            "flows",
            "oil",
            on=9,
            name="Oil, at depot",
            flowProperties=[volume, mass(950.0)],
        ),
        make_entity("flows", "oil", repo="mirror", on=9, name="Loses the tie"),
        make_entity("flows", "a-namesake", repo="mirror", name="Oil, at depot"),
        make_entity("flows", "a-renamed", name="Oil, at depot"),
        make_entity("flows", "a-renamed", on=2, name="Tar"),
        make_entity("flows", "a-moved", name="Oil, at depot"),
        make_entity("flows", "a-moved", repo="mirror", on=2, name="Oil, at depot"),
        make_entity(
            "flows", "ester-1", name="Ester", flowProperties=[mass(0.0), volume]
        ),
        make_entity(
            "flows",
            "ester-2",
            name="Ester",
            category="Fuels",
            flowProperties=[{}, volume],
        ),
        make_entity(
            "flows",
            "goods",
            flowProperties=[mass(None), make_property_factor("Dry", "kg", 2.0)],
        ),
        make_elementary_flow("co2", "CO2"),
        make_elementary_flow(make_name_uuid("CO2", "emission/air", "kg"), " co2 "),
        make_elementary_flow("nox", "Nitrogen oxides"),
        make_elementary_flow("so2", "SO2", "Elementary flows/emission/water"),
        make_elementary_flow("benzene", "Benzene", "No path"),
        make_entity(
            "sources", "a-handbook", repo="mirror", name="Handbook", version="2"
        ),
        make_entity("sources", "oil", name="Shares an id with a flow"),
        make_entity("dq_systems", "grid", on=1, **dq_system),
        make_process("refining", *refining_exchanges, name="Refining", on=3),
        make_process(
            "power",
            make_reference_product(),
            make_emission("co2", 0.9),
            make_product_input("refining", 0.1),
            make_product_input("power", 0.05),
        ),
        make_process(
            "mill",
            make_reference_product(),
            make_product_input("power"),
            make_product_input("power"),
            make_product_input("gone"),
            make_product_input("idle"),
            None,
        ),
        make_process(
            "idle",
            make_reference_product(0.0),
            make_emission("nox", 1.0),
            make_product_input(process_id(), None),
        ),
        make_process(
            "twins",
            make_reference_product(),
            make_reference_product(),
            make_emission("lost", 1.0, dqEntry="(2;n.a.)"),
            make_product_input("old"),
        ),
        make_entity("processes", "bare", location={"@id": "atlantis"}),
        make_process(
            "old",
            make_reference_product(),
            make_product_input("old", 0.1),
            name="Transport, raft",
            processDocumentation=documentation,
        ),
        make_process(
            process_id(),
            make_reference_product(),
            make_emission("co2", 0.004, dqEntry="(2;3;2;9)"),
            make_emission("co2", 1.5, "g", dqEntry="(2;3)"),
            make_emission("nox", None, dqEntry="(2;3)\n"),
            make_emission("so2", 1.0, "lb", dqEntry="(12;3)"),
            make_emission("soot", 0.0),
            make_product_input("refining", 0.001),
            name="Transport, as released before",
        ),
        make_process(process_id(fuel="Gas"), name="Transport, emptied"),
    ]


def build_edge_case_tables() -> dict[str, list]:
    tables = build_voyage_tables()
    tables["runs"], tables["entities"] = _build_runs(), _entities()
    tables["routes"] += [
        ("Northport", "Innerport", 9413.0, 0.31, 4.2, 7.7),
        ("Northport", "Nextdoor", 11.0, 1.0, 8.1, 8.3),
        ("Northport", "Percent", 833.0, 37.0, None, -1.5),
        ("Northport", "Still", 0.0, None, 0.0, 0.0),
        ("Northport", QUOTED_PORT, 1207.0, 0.0, 1.3, 2.9),
        ("Southport", "Innerport", 317.0, 0.83, 1.7, 3.1),
        ("Unused", "Southport", None, 0.5, 1.0, 1.0),
    ]
    tables["origins"] += [
        ("Innerport", 23.3, True),
        ("Nextdoor", None, True),
        ("Percent", -4.1, False),
        (QUOTED_PORT, 11.9, None),
    ]
    tables["vessels"] += [
        ("Box Ship", "Small", 2, "medium", 9130.0, 19.3, 8.1, 17300.0),
        ("Box Ship", "Huge", 3, "slow", 61700.0, 23.7, 16.3, 4130000.0),
        ("Box Ship", "Unused", 3, None, None, 20.0, None, 0.0),
        ("Ferry/ro-ro (K3)", "Small", 1, "fast", 3170.0, 17.9, 5.1, 3710.0),
        ("Ferry/ro-ro (K3)", "Large", 2, "medium", 7930.0, 18.7, 7.9, 13900.0),
        ("Ferry/ro-ro (K3)", "Unsized", None, None, 4470.0, 18.3, 0.0, None),
        ("Côtier, léger", "Adrift", 1, "fast", 830.0, 0.0, 4.3, 2900.0),
    ]
    tables["ship_types"] += [
        ("Ferry/ro-ro (K3)", 0.87, None, 13.7),
        ("Ghost", 0.71, 0.57, 29.3),
        ("côtier, léger", 1.2, 0.0, -1.0),
    ]
    tables["service_loads"] += [
        ("Box Ship", "Small", "Auxiliary", 311.0, 473.0, 359.0, 307.0),
        ("Box Ship", "Small", "Boiler", 0.0, 89.0, 157.0, 83.0),
        ("Box Ship", "Huge", "Auxiliary", 1931.0, 3119.0, 1217.0, 1877.0),
        ("Box Ship", "Huge", "Boiler", 0.0, 613.0, 601.0, 599.0),
        ("Ferry/ro-ro (K3)", "Small", "Auxiliary", 1163.0, 251.0, 191.0, 157.0),
        ("Ferry/ro-ro (K3)", "Small", "Boiler", 13.0, 41.0, 43.0, 47.0),
        ("Ferry/ro-ro (K3)", "Unsized", "Auxiliary", 211.0, None, 223.0, 227.0),
        ("Cotier leger", "Adrift", "Auxiliary", 53.0, 59.0, 61.0, 67.0),
        ("Ghost", "Large", "Auxiliary", 101.0, 103.0, 107.0, 109.0),
        ("Ghost", "Large", "Boiler", 0.0, 11.0, 13.0, 17.0),
    ]
    tables["emission_factors"] += [
        *factors(
            "Gas",
            ["Main", "Auxiliary"],
            co2=(401.3, 469.7),
            bsfc=(147.7, 172.9),
            ch4=3.1,
        ),
        *factors("Ester", co2=(None, 698.3, 1009.0), voc=(0.59, None, 0.097), n2o=None),
        *factors("Spirit", co2=531.7, bsfc=(0.0, 419.3, 565.1)),
    ]
    tables["pollutants"] += [
        ("Nickel", "7440020", "VOC", 3.1e-9, None),
        ("Benzene", "71432", "VOC", 0.004739, None),
        ("DECANE ", "0124185", "HC", 0.0113, 2.0),
        ("Grit ECA", None, "PM10 nonECA", 0.0059, None),
        ("Mist", None, "VOC", None, None),
        ("Salt", None, "Nickel", 0.3, None),
        ("NOX", None, None, None, 3.5),
        ("SO2", None, None, None, 7.7),
        ("PM25 ECA", None, None, None, 5.3),
    ]
    tables["crosswalk"] += [
        *make_flow_mappings("CO2", "co2", contexts=CONTEXTS[:1]),
        *make_flow_mappings("NOX", "nox", source_unit="lb", conversion_factor=0.4536),
        *make_flow_mappings("VOC", "benzene", "Benzene", conversion_factor=0.37),
        *make_flow_mappings(
            "VOC",
            "vapour",
            target_name=None,
            target_context=None,
            conversion_factor=None,
        ),
        *make_flow_mappings("Mist", "mist", contexts=CONTEXTS[::2], target_name=""),
        *make_flow_mappings("DNE", None),
        *make_flow_mappings("Grit", "grit"),
        *make_flow_mappings("ch4", "methane"),
    ]
    tables["fuel_map"] += [
        (
            "Gas",
            "kg",
            "~",
            49.6,
            "main",
            "Gaz réfrigéré",
            "MJ",
            "Unknown",
            True,
            "Gas, bunkered",
        ),
        ("Ester", "kg", "~", None, "main", "Ester", "Litre", None, True, None),
        (
            "Spirit",
            None,
            None,
            1.0,
            None,
            "Ester",
            None,
            "Refining",
            True,
            "Spirit, bunkered",
        ),
        ("Sails", "kg", "=", 1.0, "main", "Ester", "kg", None, True, "Wind, bunkered"),
    ]
    tables["templates"] += [
        (
            "geography_description",
            "text",
            "[PORT] to [DESTINATION] [see note] [fuel]\n",
        ),
        (
            "size",
            "text",
            "[Capacity (metric tons)] t; [ANCH_TIME]% [SM_OPEN] [SM_COASTAL]",
        ),
        (
            "sources",
            "text",
            "\"[ORIGIN_MANEUV_SPEED]\" and '[DEST_MANEUV_SPEED]' kn \\ $1",
        ),
        ("use.advice", "text", None),
        (
            "ferry_ro_ro__k3_",
            "ship_description",
            "Each [SHIP_TYPE] takes [Subtype] lorries.\t\n",
        ),
        ("second_look", "review", None),
        ("publication", "sources", "Handbook"),
        ("source_2", "sources", "Unknown pamphlet"),
        ("data_set_owner", "actors", None),
    ]
    return tables
