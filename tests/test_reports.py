"""Test reports and analyses on variants of the reference voyage against hand-calculated values."""

import math
import re
from collections import Counter

import pytest
from pytest import approx

from tests.builders import (
    CONTEXTS,
    VOYAGE_CO2_KG,
    VOYAGE_KWH,
    collect_by_key,
    make_entity,
    factors,
    make_flow_mappings,
    build_voyage_tables,
    run,
    write_tables,
)
from wakeledger.plans import planning, reports, what_if

VOYAGE_TKM = 7179 * 1.852 * 120000 * 0.65
CO2_G_PER_TKM = 1000 * VOYAGE_CO2_KG / VOYAGE_TKM

MANEUVERING_KW = 37000 * (4.25 / 25.1) ** 3 * 1.1 + 2470 + 450
ORIGIN_KWH = 14.75 / 5.5 * MANEUVERING_KW + 18.2 * (940 + 450)
DESTINATION_KWH = (
    2.888 / 3 * MANEUVERING_KW + 34.6 * (940 + 450) + 25.123021 * (1390 + 450)
)


@pytest.fixture(scope="module")
def two_fuels(tmp_path_factory):
    """Write two runs of the reference voyage, plus a third on a fuel that emits half the CO2."""
    tables = build_voyage_tables()
    tables["runs"] += [run(2), run(3, fuel="Gas")]
    tables["emission_factors"] += factors("Gas", co2=303.6, ch4=3.0, n2o=None)
    return write_tables(tmp_path_factory.mktemp("fuels"), tables)


def test_rollup_subtotals_sum_to_parent_level(spark, two_fuels):
    rows = (
        reports.emission_rollup(spark, two_fuels).filter("pollutant = 'CO2'").collect()
    )
    masses = {row[2 : 2 + row.depth]: row.mass_kg for row in rows}
    child_totals = Counter()
    for path, mass in masses.items():
        child_totals[path[:-1]] += mass if path else 0
    assert Counter(map(len, masses)) == {0: 1, 1: 1, 2: 2, 3: 4, 4: 16, 5: 48}
    assert {path: masses[path] for path in child_totals} == approx(child_totals)
    assert masses[()] == approx(2.5 * VOYAGE_CO2_KG)
    assert masses["Box Ship", "Gas", "ECA", "Port", "Boiler"] == approx(
        34.6 * 450 * 0.3036
    )


def test_emissions_by_location(spark, two_fuels):
    rows = (
        reports.emissions_by_location(spark, two_fuels)
        .filter("pollutant = 'CO2'")
        .collect()
    )
    kwh = {
        (row.role, row.place, row.n_runs): row.mass_kg / 2.5 / 0.6072 for row in rows
    }
    assert kwh == approx(
        {
            ("origin", "Southport", 3): ORIGIN_KWH,
            ("destination", "Northport", 3): DESTINATION_KWH,
            ("sea", "GLO", 3): VOYAGE_KWH - ORIGIN_KWH - DESTINATION_KWH,
        }
    )


def test_near_shore_share(spark, two_fuels):
    actual = collect_by_key(reports.near_shore_share(spark, two_fuels), "pollutant")
    assert actual["CO2"].near_shore == approx(
        (ORIGIN_KWH + DESTINATION_KWH) / VOYAGE_KWH
    )


def test_cleanest_options_deduplicates_scenarios(spark, two_fuels):
    actual = collect_by_key(reports.cleanest_options(spark, two_fuels), "place", "fuel")
    assert actual.keys() == {(1, "Gas"), (2, "Heavy oil")}
    assert actual[2, "Heavy oil"][-3:] == approx((CO2_G_PER_TKM, 2, 2))


def test_greenhouse_gas_intensity(spark, two_fuels):
    actual = collect_by_key(
        reports.greenhouse_gas_intensity(spark, two_fuels), "fuel", "fully_covered"
    )
    per_kwh = {key: row.co2e_g * VOYAGE_TKM / VOYAGE_KWH for key, row in actual.items()}
    assert per_kwh == approx(
        {("Heavy oil", True): 607.2 + 28 + 265, ("Gas", False): 303.6 + 84}
    )


def test_fleet_average_inventory(spark, two_fuels):
    actual = collect_by_key(
        reports.fleet_average_inventory(spark, two_fuels), "fuel", "pollutant"
    )
    assert actual["Heavy oil", "CO2"][3:] == approx(
        (2, 2 * VOYAGE_TKM, CO2_G_PER_TKM, CO2_G_PER_TKM, CO2_G_PER_TKM)
    )


def test_fuel_switch_effects(spark, two_fuels):
    actual = collect_by_key(
        what_if.fuel_switch_effects(spark, two_fuels), "to_fuel", "pollutant"
    )
    assert actual["Gas", "CO2"][4:] == approx(
        (1, VOYAGE_CO2_KG, VOYAGE_CO2_KG / 2, 0.5)
    )
    assert actual["Heavy oil", "CH4"].ratio == approx(1 / 3)


def test_eca_expansion_reduces_emissions_only_at_origin(spark, two_fuels):
    so2_row = collect_by_key(
        what_if.eca_expansion_benefit(spark, two_fuels), "pollutant"
    )["SO2"]
    assert so2_row.base_kg - so2_row.joined_kg == approx(
        2 * ORIGIN_KWH * (2.933 - 0.587) / 1000
    )


def test_low_load_adjustment_applies_to_main_engine_while_maneuvering(spark, two_fuels):
    actual = collect_by_key(
        what_if.low_load_emissions(spark, two_fuels), "run_id", "pollutant"
    )
    main_kwh = (14.75 / 5.5 + 2.888 / 3) * (MANEUVERING_KW - 2470 - 450)
    assert (
        actual[1, "NOX"].extra_kg == approx(main_kwh * 14.4 * 3.5 / 1000)
        and len(actual) == 3
    )


def ranges(spark, folder, factors_by_indicator, has_uncertainties=True):
    """Return uncertainty ranges for a synthetic quality system where only score 2 is uncertain."""
    indicators = [
        {
            "position": position,
            "scores": [
                {"position": n, "uncertainty": factor if n == 2 else 1}
                for n in range(6)
            ],
        }
        for position, factor in enumerate(factors_by_indicator, 1)
    ]
    dq_system = {
        "name": "Flow grid",
        "indicators": indicators,
        "hasUncertainties": has_uncertainties,
    }
    tables = build_voyage_tables()
    tables["entities"].append(make_entity("dq_systems", "grid", on=1, **dq_system))
    for context in CONTEXTS:
        tables["crosswalk"] += make_flow_mappings(
            "CO2", "split", contexts=[context], target_context=context
        )
    return collect_by_key(
        planning.exchange_uncertainty(spark, write_tables(folder, tables)), "flow_uuid"
    )


def test_splitting_a_flow_does_not_narrow_uncertainty_range(spark, tmp_path):
    """CO2 has scores (2;3;2;2;1), so log factors 0.3 and 0.4 apply and add in quadrature to 0.5."""
    actual = ranges(spark, tmp_path, [math.exp(0.3), 9.0, math.exp(0.4), 1.0, 9.0])
    assert actual["co2"][3:] == approx((4.253, 1.284025, 2.579575, 7.012012))
    assert actual["split"][3:] == approx(actual["co2"][3:], rel=1e-3)


@pytest.mark.parametrize(
    ("given", "has_uncertainties"),
    [([1.5] * 5, False), ([1.5] * 4, True), ([None] + [1.5] * 4, True)],
)
def test_uncertainty_is_null_if_any_factor_is_missing(
    spark, tmp_path, given, has_uncertainties
):
    assert ranges(spark, tmp_path, given, has_uncertainties)["co2"][3:] == (
        4.253,
        None,
        None,
        None,
    )


def test_uncertainty_aggregates_small_partitions_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    tables = build_voyage_tables()
    tables["runs"] += [run(run_id, subtype=f"Size {run_id}") for run_id in range(2, 41)]
    monkeypatch.setattr(planning, "EXCHANGES_PER_TASK", 8)
    planning.exchange_uncertainty(spark, write_tables(tmp_path, tables)).explain()
    post_join_plan, _, pre_join_plan = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert "Exchange " not in post_join_plan
    assert (
        int(re.search(r"hashpartitioning\(process_id#\d+, (\d+)\)", pre_join_plan)[1])
        >= 40
    )
