"""Test the inventory model's invariants and its results for a hand-calculated reference voyage."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr
from pytest import approx

from tests.builders import collect_by_key, build_voyage_tables, run, write_voyage_tables
from tests.comparison import assert_same_rows, run_sql
from wakeledger import Corrections, Model, Sailing, Settings
from wakeledger.definitions import load_definitions
from wakeledger.plans import inventory, what_if
from wakeledger.settings import DEFAULTS


def collect_amounts(spark, folder, settings=DEFAULTS):
    exchanges = collect_by_key(
        inventory.exchange_table(spark, folder, settings), "name", "description"
    )
    return {" ".join(key).strip(): row.amount for key, row in exchanges.items()}


def test_reference_voyage_hours_and_energy(spark, tmp_path):
    rows = inventory.energy_inventory(spark, write_voyage_tables(tmp_path)).collect()
    hours = {(row.leg, row.zone): row.hours for row in rows}
    assert hours == approx(
        {
            ("Transit", "ECA"): 16.845996,
            ("Transit", "nonECA"): 366.017541,
            ("Anchorage", "ECA"): 25.123021,
            ("Anchorage", "nonECA"): 0,
            ("Maneuvering", "ECA"): 0.962667,
            ("Maneuvering", "nonECA"): 2.681818,
            ("Port", "ECA"): 34.6,
            ("Port", "nonECA"): 18.2,
        }
    )
    energy = Counter()
    for row in rows:
        energy[row.engine] += row.kwh
    assert energy == approx(
        {"Main": 6602160.841, "Auxiliary": 625735.194, "Boiler": 36705.378}
    )


def test_reference_voyage_exchanges(spark, tmp_path):
    exchanges_df = inventory.exchange_table(spark, write_voyage_tables(tmp_path))
    assert set(
        exchanges_df.select("name", "description", "amount", "unit", "dqi").collect()
    ) == {
        ("Transport, box ship; heavy oil powered", "", 1.0, "t*km", ""),
        ("Oil, at depot", "", 0.001389, "kg", "(3;3;2;2;1)"),
        ("CO2", "", 4.253, "g", "(2;3;2;2;1)"),
        ("NOX", "", 0.1009, "g", "(2;3;2;2;1)"),
        ("SO2", "ECA", 2.328e-4, "g", "(2;3;2;2;1)"),
        ("SO2", "nonECA", 0.01938, "g", "(2;3;2;2;1)"),
        ("Benzene", "", 2.029e-5, "g", "(3;4;2;2;1)"),
        ("Nickel", "", 6.218e-6, "g", "(3;4;2;2;1)"),
    }


@pytest.mark.parametrize(
    ("correction", "expected"),
    [
        (None, {"CO2": 8.507, "NOX": 0.2017, "Nickel": 1.244e-5}),
        ("count_scenarios_once", {"CO2": 4.253, "NOX": 0.1009, "Nickel": 6.218e-6}),
        ("apply_low_load", {"CO2": 8.507, "NOX": 0.2018, "Nickel": 1.244e-5}),
        ("species_inherit_zone", {"CO2": 8.507, "NOX": 0.2017, "Nickel": 6.713e-6}),
    ],
)
def test_corrections_apply_independently_to_duplicate_runs(
    spark, tmp_path, correction, expected
):
    settings = Settings(
        corrections=Corrections(**({correction: True} if correction else {}))
    )
    actual = collect_amounts(
        spark, write_voyage_tables(tmp_path, runs=[run(1), run(2)]), settings
    )
    assert {name: actual[name] for name in expected} == expected
    assert actual["Transport, box ship; heavy oil powered"] == 1


@pytest.mark.parametrize(
    ("capacity", "co2"), [(240000.0, 2.127), (None, 0.0), (0.0, 0.0)]
)
def test_amounts_are_normalized_per_tonne_of_cargo(spark, tmp_path, capacity, co2):
    vessel = (*build_voyage_tables()["vessels"][0][:-1], capacity)
    assert (
        collect_amounts(spark, write_voyage_tables(tmp_path, vessels=[vessel]))["CO2"]
        == co2
    )


def test_fuel_without_emission_factors_yields_only_reference_row(spark, tmp_path):
    folder = write_voyage_tables(tmp_path, runs=[run(1, fuel="Sails")])
    assert collect_amounts(spark, folder) == {"Transport, box ship; sails powered": 1}


def test_settings_override_matches_sensitivity_analysis(spark, tmp_path):
    folder = write_voyage_tables(tmp_path)
    faster_settings = Settings(sailing=Sailing(dest_maneuver_speed=3.3))
    sensitivity = collect_by_key(
        what_if.parameter_sensitivity(spark, folder), "parameter", "change_pct"
    )
    actual = inventory.co2_intensity(spark, folder, faster_settings).first().co2_kg
    assert actual == approx(sensitivity["dest_maneuver_speed", 10].varied_kg, rel=1e-12)
    assert actual != approx(sensitivity["dest_maneuver_speed", 10].base_kg, rel=1e-12)


def test_emission_rows_match_sql_definition_at_finest_grain(spark, awkward_folder):
    model = Model(spark, awkward_folder)
    shared_cols = (
        "run_id, zone, leg, engine, context, pollutant, parent, em_flag, zone_tag, ef"
    )
    actual_df = model.emission_rows(model.energy(model.runs)).select(
        *shared_cols.split(", "), "mass_kg"
    )
    query = f"SELECT {shared_cols}, mass AS mass_kg FROM ({load_definitions()['emission_rows']})"
    assert_same_rows(actual_df, run_sql(query, awkward_folder))


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_target_speed_matches_full_speed_sweep(spark, request, tables):
    folder = request.getfixturevalue(tables)
    baseline_df = inventory.co2_intensity(spark, folder).selectExpr(
        "run_id", "g_per_tkm AS usual"
    )
    sweep_df = what_if.slow_steaming_sweep(spark, folder, speeds_pct=range(50, 101))
    max_speed = expr("max(speed_pct) FILTER (WHERE g_per_tkm <= 0.75 * usual)")
    expected = dict(
        sweep_df.join(baseline_df, "run_id").groupBy("run_id").agg(max_speed).collect()
    )

    actual_df = what_if.speed_for_co2_target(spark, folder)
    assert (
        dict(actual_df.selectExpr("run_id", "floor(speed_factor * 100)").collect())
        == expected
    )
    assert any(expected.values())
