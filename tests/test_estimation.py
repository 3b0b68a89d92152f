"""Test sketch estimates against exact values, and model accuracy on held-out rows."""

import math
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from tests.builders import (
    collect_by_key,
    make_entity,
    make_flow_mappings,
    build_voyage_tables,
    write_tables,
)
from tests.comparison import run_sql_definition, run_sql
from wakeledger import Inputs
from wakeledger.operators.learning import predict_within_groups
from wakeledger.plans import estimation, labels, mapping, planning


def test_quantiles_are_within_rank_error_bounds(spark, larger_folder):
    groups = defaultdict(list)
    for run in run_sql_definition("sound_runs", larger_folder):
        groups[run["ship_type"], run["fuel"]].append(run["g_per_tkm"])
    actual = collect_by_key(
        planning.intensity_quantiles(spark, larger_folder), "ship_type", "fuel"
    )
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values, n = sorted(groups[key]), row.n_runs
        assert n == len(values)
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            low = values[max(math.floor((quantile - 0.001) * n) - 1, 0)]
            high = values[min(math.ceil((quantile + 0.001) * n), n - 1)]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


@pytest.mark.parametrize("tables", ["larger_folder", "awkward_folder"])
def test_coverage_estimates_approximate_exact_distinct_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scenarios_by_month = defaultdict(list)
    seen_scenarios = set()
    for _, *scenario, timestamp in map(
        dict.values, run_sql_definition("complete_runs", folder)
    ):
        if timestamp:
            scenarios_by_month[timestamp.date().replace(day=1)].append(tuple(scenario))
    actual = collect_by_key(planning.coverage_estimates(spark, folder), "month_start")
    assert actual.keys() == scenarios_by_month.keys()
    for month, scenarios in sorted(scenarios_by_month.items()):
        seen_scenarios.update(scenarios)
        exact_counts = (
            len({scenario[:2] for scenario in scenarios}),
            len(set(scenarios)),
            len(seen_scenarios),
        )
        assert actual[month].n_runs == len(scenarios)
        assert actual[month][2:] == approx(exact_counts, rel=0.02)


def test_capacity_model_beats_median_baseline(spark, sample_folder):
    rows = estimation.impute_vessel_capacity(spark, sample_folder).collect()
    vessels = run_sql("SELECT * FROM vessels WHERE capacity_t > 0", sample_folder)
    capacities = vessels["capacity_t"].to_pylist()
    baseline_errors = [
        abs(math.log(median(capacities[:i] + capacities[i + 1 :]) / capacity))
        for i, capacity in enumerate(capacities)
    ]
    assert rows and all(0 < row.predicted_t < math.inf for row in rows)
    assert rows[0].baseline_error == approx(median(baseline_errors))
    assert rows[0].model_error < rows[0].baseline_error / 2


def test_leave_one_out_residuals_match_refit(spark):
    rows = [
        (0, "a", 1.0, 2.0, 3.1),
        (1, "a", 2.0, 1.0, 4.4),
        (2, "a", 4.0, None, 8.3),
        (3, "b", 1.0, 3.0, 6.0),
        (4, "b", 3.0, 5.0, 11.2),
        (5, "b", 5.0, 2.0, 13.1),
        (6, "alone", 2.0, 2.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, "id int, kind string, u double, v double, y double"
    )

    def fit(target):
        fitted_df = predict_within_groups(df, ["id"], "kind", target, [df.u, df.v])
        return collect_by_key(fitted_df, "id")

    full_fit = fit(df.y)
    for held_out_id in (0, 2, 6):
        refit = fit(when(df.id != held_out_id, df.y))
        assert full_fit[held_out_id].left_out == approx(
            rows[held_out_id][-1] - refit[held_out_id].fitted
        )


def test_eca_share_model_beats_median_baseline_on_held_out_routes(spark, larger_folder):
    rows_by_role = defaultdict(list)
    for row in estimation.impute_eca_share(spark, larger_folder).collect():
        rows_by_role[row.role].append(row)
        assert 0 <= row.predicted <= 1 and 0 <= row.filled_share <= 1
    baseline = median(row.filled_share for row in rows_by_role["train"])
    model_error = mean(
        abs(row.predicted - row.filled_share) for row in rows_by_role["test"]
    )
    assert model_error < 0.6 * mean(
        abs(baseline - row.filled_share) for row in rows_by_role["test"]
    )
    assert len(rows_by_role["test"]) / len(rows_by_role["train"]) == approx(
        0.25, abs=0.02
    )
    assert (
        all(row.filled_share == row.predicted for row in rows_by_role["fill"])
        and rows_by_role["fill"]
    )


def test_fit_raises_when_not_converged(spark, sample_folder, monkeypatch):
    monkeypatch.setattr("wakeledger.operators.learning._ENDLESS", 2)
    with pytest.raises(ArithmeticError, match="does not settle"):
        estimation.impute_eca_share(spark, sample_folder)


def test_surrogate_beats_median_baseline_on_held_out_routes(spark, sample_folder):
    rows = estimation.intensity_surrogate(spark, sample_folder).collect()
    valid_runs = run_sql_definition("sound_runs", sample_folder)
    route_by_run = {
        run["run_id"]: (run["destination"], run["origin"]) for run in valid_runs
    }
    test_rows, train_rows = (
        [row for row in rows if row.held_out is held_out] for held_out in (True, False)
    )
    assert {route_by_run[row.run_id] for row in test_rows}.isdisjoint(
        route_by_run[row.run_id] for row in train_rows
    )
    assert len(rows) == len(valid_runs)

    baseline = median(row.g_per_tkm for row in train_rows)
    model_error = median(
        abs(math.log(row.predicted / row.g_per_tkm)) for row in test_rows
    )
    assert (
        model_error
        < median(abs(math.log(baseline / row.g_per_tkm)) for row in test_rows) / 2
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (estimation.impute_vessel_capacity, "predicted_t"),
        (estimation.impute_eca_share, "predicted"),
        (estimation.intensity_surrogate, "predicted"),
    ],
)
def test_models_return_valid_predictions_for_edge_case_rows(
    spark, awkward_folder, job, column
):
    predictions = [row[column] for row in job(spark, awkward_folder).collect()]
    assert predictions and all(0 <= value < math.inf for value in predictions)


def min_kmeans_cost(points: np.ndarray, k: int) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).permutation(points)[:k]
        for _ in range(100):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = sq_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_route_clustering_cost_is_close_to_best_kmeans_restart(spark, larger_folder):
    routes_df = Inputs.from_folder(spark, larger_folder).routes
    clustered_df = estimation.representative_routes(spark, larger_folder)
    clustered_pdf = clustered_df.join(routes_df, ["destination", "origin"]).toPandas()
    clustered_pdf["distance_nm"] = np.log(clustered_pdf["distance_nm"])
    points = clustered_pdf[routes_df.columns[2:]]
    points = (points - points.mean()) / points.std(ddof=0)

    sq_distances = (
        (points - points.groupby(clustered_pdf.group_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(clustered_pdf.sq_distance) == approx(list(sq_distances))
    assert sq_distances.sum() < 1.1 * min_kmeans_cost(points.to_numpy(), 8)
    centroids = points.groupby(clustered_pdf.group_id).mean().to_numpy()
    assignments = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert list(assignments) == list(
        clustered_pdf.group_id
    ), "a further step would still move a route"
    representatives = clustered_pdf[clustered_pdf.is_representative].sort_values(
        "group_id"
    )
    assert list(representatives.group_id) == list(range(8))
    assert list(representatives.sq_distance) == list(
        clustered_pdf.groupby("group_id").sq_distance.min()
    )


@pytest.mark.parametrize("n_points", [0, 1, 3, 8, 9])
def test_route_cluster_count_is_capped_by_distinct_points(spark, tmp_path, n_points):
    distances = [100.0 * (1 + n) for n in range(n_points)] * 4
    routes = [
        ("North", f"Port {n}", distance, 0.5, 1.0, 2.0)
        for n, distance in enumerate(distances)
    ]
    clustered_df = estimation.representative_routes(
        spark, write_tables(tmp_path, {"routes": routes})
    )
    cluster_ids = sorted(
        row.group_id for row in clustered_df.where("is_representative").collect()
    )
    assert cluster_ids == list(range(min(n_points, 8)))


def test_suggestions_recover_held_out_mappings(spark, sample_folder):
    inputs = Inputs.from_folder(spark, sample_folder)
    is_held_out = col("source_context").isin("nonECA/Transit", "ECA/Port")
    audit_rows = run_sql_definition("crosswalk_audit", sample_folder)
    valid_flow_ids = {row["target_uuid"] for row in audit_rows if row["status"] == "ok"}
    expected_flows = defaultdict(set)
    for row in (
        inputs.crosswalk.where(is_held_out).where("source_unit = 'kg'").collect()
    ):
        if row.target_uuid in valid_flow_ids:
            expected_flows[row.source_name, row.source_context].add(row.target_uuid)

    filtered_inputs = inputs.replace(crosswalk=inputs.crosswalk.where(~is_held_out))
    suggestions_df = mapping.suggest_flow_mappings(spark, filtered_inputs, per_source=1)
    top_suggestions = collect_by_key(suggestions_df, "source_name", "source_context")
    hits = [
        top_suggestions[key].flow_uuid in flows
        for key, flows in expected_flows.items()
        if key in top_suggestions
    ]
    assert len(hits) > 20 and mean(hits) >= 0.9


def test_suggestions_use_synonyms_cas_numbers_and_fuzzy_matching(spark, tmp_path):
    def make_flow(flow_id, name, flow_type="ELEMENTARY_FLOW", **fields):
        return make_entity("flows", flow_id, name=name, flowType=flow_type, **fields)

    tables = build_voyage_tables() | {
        "crosswalk": make_flow_mappings("CO2", "co2"),
        "fuel_map": [],
    }
    tables["entities"] = [
        make_flow("co2", "Carbon dioxide"),
        make_flow("methane", "Methane", synonyms="Marsh gas; CH4"),
        make_flow("ring", "Cyclohexatriene", cas="000071-43-2"),
        make_flow("nickel", "Nickel II"),
        make_flow("oil", "Heavy oils, at depot", "PRODUCT_FLOW"),
    ]
    suggestions_df = mapping.suggest_flow_mappings(
        spark, write_tables(tmp_path, tables), per_source=1
    )
    actual = dict(suggestions_df.select("source_name", "flow_uuid").collect())
    expected = {
        "CH4": "methane",
        "Benzene": "ring",
        "Nickel": "nickel",
        "Heavy oil": "oil",
    }
    assert {name: flow_id for name, flow_id in actual.items() if flow_id} == expected
    assert "CO2" not in actual and actual["VOC"] is None


def test_labels_are_mapped_by_name_code_synonym_and_fuzzy_match(spark, tmp_path):
    flows = [
        ("ortho-air", "o-Madeupene", "air", "12345-67-8", None, ["Solvent 9"]),
        ("para-air", "p-Madeupene", "air", "n.a.", None, None),
        ("para-sea", "p-Madeupene", "sea", "n.a.", None, []),
    ]
    curated = [
        ("Thinner", None, None, "K1", "para-air"),
        ("Thinner", None, None, "K2", "para-sea"),
    ]
    expected = {
        ("MADEUPENE, ortho- ", None, None, "K1"): "ortho-air",
        ("para-Madeuppene", "n.a.", None, "K2"): "para-sea",
        (None, "0012345678", None, "K1"): "ortho-air",
        ("solvent-9", "0", None, "K1"): "ortho-air",
        ("thinner", None, None, "K2"): "para-sea",
        ("o-Madeupene", None, None, "K2"): None,
        ("Unheard of", "n.a.", None, "K1"): None,
    }
    rows = [(label_id, *row) for label_id, row in enumerate([*expected, *curated * 10])]
    folder = write_tables(tmp_path, {"flow_list": flows, "source_labels": rows})
    actual = sorted(
        labels.map_source_labels(spark, folder).where("role = 'open'").collect()
    )
    assert [row.flow_uuid for row in actual] == list(expected.values())


def test_most_held_out_labels_map_to_curated_flow(spark, larger_folder):
    test_rows = (
        labels.map_source_labels(spark, larger_folder).where("role = 'test'").collect()
    )
    assert mean(row.disagrees is False for row in test_rows) > 0.9
