"""Tests of individual calculation stages against hand-computed rows for the example voyage."""

import pytest
from pytest import approx

from tests.builders import (
    day_timestamp,
    build_voyage_tables,
    process_id,
    run,
    write_voyage_tables,
    write_tables,
)
from wakeledger.jobs import JOBS

PASSAGE_HOURS = 7179 / (25.1 * 0.74)
MANEUVERING_HOURS = (14.75 / 5.5, 2.888 / 3)


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("Oil", r"\u004fil"),
        ("Oil/gas", r"Oil\/gas"),
        ('"Oil"', r"\"Oil\""),
        ("A\tB", r"A\tB"),
    ],
)
def test_fuel_links_match_json_escaped_names(spark, tmp_path, name, written):
    flow = (
        "oil",
        "flows",
        "main",
        day_timestamp(0),
        f'{{"@id": "oil", "name": "{written}"}}',
    )
    fuel_mapping = {
        "source_name": "Heavy oil",
        "target_repo": "main",
        "target_name": name,
    }
    links = JOBS["fuel_links"](
        spark, write_voyage_tables(tmp_path, entities=[flow], fuel_map=[fuel_mapping])
    )
    assert [row.flow_uuid for row in links.collect()] == ["oil"]


def test_tenfold_capacity_error_is_flagged_as_outlier(spark, tmp_path):
    tables = build_voyage_tables()
    tables["runs"] += [run(2), run(3, subtype="Slip")]
    tables["vessels"].append(
        ("Box Ship", "Slip", *tables["vessels"][0][2:-1], 1200000.0)
    )
    tables["service_loads"] += [
        ("Box Ship", "Slip", *row[2:]) for row in tables["service_loads"]
    ]
    (outlier,) = JOBS["intensity_outliers"](
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert (outlier.run_id, *outlier[-3:]) == approx((3, 4.25347628, 3, 0.1))
