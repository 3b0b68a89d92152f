"""Tests comparing simulated intensities with a full model evaluation for each draw."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import broadcast
from pytest import approx

from tests.awkward_tables import build_edge_case_tables
from tests.builders import collect_by_key, write_voyage_tables, write_tables
from tests.comparison import run_sql_definition
from wakeledger import Inputs, Model, Sailing, SailingRanges, Settings
from wakeledger.functions.draws import sample_hammersley
from wakeledger.plans.simulation import intensity_simulation
from wakeledger.vocabulary import SCENARIO_KEY


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write inputs with long routes and two short ones where maneuvering can exceed voyage time."""
    table_rows = build_edge_case_tables()
    short_routes = {
        "Innerport": (61.0, 0.31, 4.2, 7.7),
        "Percent": (400.0, 1.0, 0.0, 90.0),
    }
    table_rows["routes"] = [
        (*row[:2], *short_routes.get(row[1], row[2:])) for row in table_rows["routes"]
    ]
    table_rows["origins"] = [(row[0], 0.5, row[2]) for row in table_rows["origins"]]
    return write_tables(tmp_path_factory.mktemp("hops"), table_rows)


def simulate_intensities(
    model: Model, draws: dict[str, np.ndarray]
) -> dict[tuple, np.ndarray]:
    scenarios = model.with_places(model.sound(model.scenarios, *SCENARIO_KEY))
    voyages = model.spark.createDataFrame(pa.table(draws)).crossJoin(
        broadcast(scenarios)
    )
    intensities = (
        model.sail(voyages).select(*SCENARIO_KEY, "g_per_tkm").toArrow().to_pandas()
    )
    return {
        key: np.sort(values)
        for key, values in intensities.groupby(SCENARIO_KEY)["g_per_tkm"]
    }


def test_estimates_approximate_monte_carlo_reference(spark, tables):
    rng = np.random.default_rng(0)
    draws = {
        name: rng.uniform(*bounds, 40_000)
        for name, bounds in asdict(SailingRanges()).items()
    }
    samples = simulate_intensities(Model(spark, tables), draws)
    estimates = collect_by_key(intensity_simulation(spark, tables), *SCENARIO_KEY)
    valid_rows = (
        row for row in run_sql_definition("co2_intensity", tables) if row["sound"]
    )
    baselines = {
        tuple(row[name] for name in SCENARIO_KEY): row["g_per_tkm"]
        for row in valid_rows
    }
    assert {key: row.base_g for key, row in estimates.items()} == approx(
        baselines
    ) and len(baselines) > 30
    for key, row in estimates.items():
        assert abs(row.mean_g - samples[key].mean()) < 0.02 * samples[key].std()
        ranks = np.searchsorted(samples[key], row[-3:])
        assert ranks / 40_000 == approx([0.05, 0.5, 0.95], abs=0.02)


def test_summed_terms_match_full_model_with_custom_settings(spark, tables):
    ranges = SailingRanges(coastal_margin=(1.0, 3.0), dest_maneuver_speed=(0.1, 12.0))
    settings = Settings(Sailing(anchorage_speed=4.0), ranges)
    samples = simulate_intensities(
        Model(spark, tables, settings), sample_hammersley(asdict(ranges), 3)
    )
    for key, row in collect_by_key(
        intensity_simulation(spark, tables, settings, 3), *SCENARIO_KEY
    ).items():
        assert row[-4:] == approx((samples[key].mean(), *samples[key]), rel=1e-9)


def test_scenario_results_are_independent_of_other_rows(spark, sample_folder):
    inputs = Inputs.from_folder(spark, sample_folder)
    subset = inputs.runs.where("run_id % 7 = 0").repartition(3)
    actual = set(
        intensity_simulation(spark, inputs.replace(runs=subset.union(subset))).collect()
    )
    assert len(actual) > 20 and actual < set(
        intensity_simulation(spark, inputs).collect()
    )


def test_returns_no_rows_without_valid_runs(spark, tmp_path):
    assert (
        intensity_simulation(spark, write_voyage_tables(tmp_path, routes=[])).collect()
        == []
    )
