"""Test the graph traversal jobs against linear algebra and Dijkstra's algorithm in plain Python."""

import heapq
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tests.builders import (
    make_product_input,
    collect_by_key,
    make_emission,
    build_voyage_tables,
    make_process,
    make_reference_product,
    write_voyage_tables,
    write_tables,
)
from tests.comparison import run_sql_definition, run_sql
from wakeledger.operators import elimination, graph, reach
from wakeledger.operators.reach import compute_reachability
from wakeledger.plans import networks

PARAMETRIZE_TABLES = pytest.mark.parametrize(
    "tables", ["sample_folder", "awkward_folder"]
)


def reference_totals(folder: str) -> dict[tuple[str, str], float]:
    """Compute cradle-to-gate kg by process and flow from powers of the dense adjacency matrix."""
    rows = [
        row
        for row in run_sql_definition("library_exchanges", folder)
        if row["per_unit"]
    ]
    processes = sorted({row["process_id"] for row in rows})
    flows = sorted({row["flow_uuid"] for row in rows} - {None})
    matrix, totals = np.zeros((len(processes),) * 2), np.zeros(
        (len(processes), len(flows))
    )
    for row in rows:
        process_idx = processes.index(row["process_id"])
        kg_factor = {"kg": 1, "g": 0.001}.get(row["unit"])
        if row["is_input"] and row["provider_id"] in processes:
            matrix[process_idx, processes.index(row["provider_id"])] += row["per_unit"]
        elif (
            not row["is_input"] and row["flow_type"] == "ELEMENTARY_FLOW" and kg_factor
        ):
            totals[process_idx, flows.index(row["flow_uuid"])] += (
                row["per_unit"] * kg_factor
            )
    for _ in range(20):
        totals, matrix = totals + matrix @ totals, matrix @ matrix
    return {(processes[p], flows[f]): totals[p, f] for p, f in zip(*totals.nonzero())}


def dijkstra(adjacency: dict[object, dict], start) -> dict:
    distances, queue = {}, [(0, start)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for neighbor, weight in adjacency[node].items():
                heapq.heappush(queue, (cost + weight, neighbor))
    return distances


@pytest.mark.parametrize("allowance", [0, 0.3, 1000])
def test_results_are_independent_of_path_doubling_threshold(
    spark, monkeypatch, allowance
):
    monkeypatch.setattr(graph, "DOUBLING_ALLOWANCE", allowance)
    rng = random.Random(4)
    reverse_adjacency = defaultdict(dict)
    matrix = np.zeros((40, 40))
    for _ in range(70):
        node, via = rng.randrange(40), rng.randrange(40)
        reverse_adjacency[via][node] = matrix[node, via] = rng.randint(1, 4)
    rows = [
        (node, via, weight)
        for via, nodes in reverse_adjacency.items()
        for node, weight in nodes.items()
    ]
    edges_df = spark.createDataFrame(rows, "node bigint, via bigint, weight bigint")
    sources_df = spark.range(3).toDF("node")

    paths_df = graph.compute_shortest_paths(
        edges_df, sources_df.selectExpr("node", "node AS source", "0L AS cost")
    )
    candidates = [
        (n, source, c)
        for source in range(3)
        for n, c in dijkstra(reverse_adjacency, source).items()
    ]
    expected_paths = {
        path[0]: path
        for path in sorted(candidates, key=lambda p: p[::-1], reverse=True)
    }
    assert (
        collect_by_key(paths_df, "node") == expected_paths and len(expected_paths) > 20
    )

    scaled_edges_df = edges_df.withColumn("weight", edges_df.weight / -40)
    sums_df = graph.sums_by_length(
        scaled_edges_df, sources_df.selectExpr("node", "0 AS item", "1D AS direct")
    )
    exact = np.linalg.solve(np.eye(40) + matrix / 40, np.arange(40) < 3)
    totals = dict(sums_df.select("node", "total").collect())
    assert totals == approx(
        {node: exact[node] for node in expected_paths}, rel=1e-9, abs=0
    )

    adjacency = {
        node: dict.fromkeys(matrix[node].nonzero()[0].tolist(), 1) for node in range(40)
    }
    distances = {node: dijkstra(adjacency, node) for node in adjacency}
    assert set(compute_reachability(edges_df).collect()) == {
        (
            n,
            len(neighbors.keys() - {n}),
            len(distances[n]) - 1,
            max(distances[n].values()),
            in_cycle,
        )
        for n, neighbors in adjacency.items()
        if neighbors
        for in_cycle in [any(n in distances[via] for via in neighbors)]
    }


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each table written during the graph iterations."""
    row_counts, write_table = [], graph.write_table

    def spy_write_table(df, path):
        table = write_table(df, path)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(graph, "write_table", spy_write_table)
    return row_counts


def make_bidirectional_star(spark, n_spokes: int, gain: float):
    edges_expr = (
        f"stack(2, 0L, id, {gain / n_spokes}D, id, 0L, 1D) AS (node, via, weight)"
    )
    return spark.range(1, n_spokes + 1).selectExpr(edges_expr)


def totals_from_first_node(edges_df) -> dict[int, float]:
    direct_df = edges_df.sparkSession.range(1).selectExpr(
        "id AS node", "0 AS item", "1D AS direct"
    )
    return dict(
        elimination.solve_path_sums(edges_df, direct_df)
        .select("node", "total")
        .collect()
    )


def matrix_to_links(spark, matrix):
    rows = [
        (int(i), int(j), float(weight))
        for (i, j), weight in np.ndenumerate(matrix)
        if weight
    ]
    return spark.createDataFrame(rows, "node bigint, via bigint, weight double")


@pytest.mark.parametrize(
    ("gain", "total"), [(0.9, 10), (0.999, 1000), (-0.999, 1 / 1.999)]
)
def test_cycle_through_large_hub_is_solved_in_few_iterations(
    spark, written, gain, total
):
    totals = totals_from_first_node(make_bidirectional_star(spark, 2_500, gain))
    assert totals == approx(dict.fromkeys(range(2_501), total), rel=1e-9)
    assert len(written) <= 12 and max(written) <= 5_001


@pytest.mark.parametrize("gain", [1.0, 1.5, -1.0])
def test_divergent_cycle_through_large_hub_fails_fast(spark, written, gain):
    with pytest.raises(graph.ConvergenceError):
        totals_from_first_node(make_bidirectional_star(spark, 2_500, gain))
    assert len(written) <= 12


def test_dense_component_falls_back_to_iterative_summation(spark):
    matrix = np.zeros((16, 16))
    matrix[1:13, 1:13] = np.random.default_rng(0).random((12, 12)) / 30
    matrix[1, 0] = matrix[13, 2] = matrix[14, 13] = matrix[3, 15] = matrix[15, 4] = 0.5
    exact = np.linalg.solve(np.eye(16) - matrix, np.eye(16)[0])
    assert totals_from_first_node(matrix_to_links(spark, matrix)) == approx(
        dict(enumerate(exact)), 1e-9
    )


def test_slowly_converging_cycles_are_solved_by_elimination(spark, monkeypatch):
    monkeypatch.setattr(graph, "DOUBLING_ALLOWANCE", 0)
    matrix = 0.4995 * (np.roll(np.eye(10), 1, axis=1) + np.roll(np.eye(10), -1, axis=1))
    exact = np.linalg.solve(np.eye(10) - matrix, np.eye(10)[0])
    assert totals_from_first_node(matrix_to_links(spark, matrix)) == approx(
        dict(enumerate(exact)), 1e-9
    )


def test_negative_weights_determine_convergence_of_high_gain_cycle(spark):
    damped_totals = totals_from_first_node(
        matrix_to_links(spark, [[0.6, 0.6], [-0.6, 0.6]])
    )
    assert damped_totals == approx({0: 0.4 / 0.52, 1: -0.6 / 0.52}, rel=1e-9)
    with pytest.raises(graph.ConvergenceError):
        totals_from_first_node(matrix_to_links(spark, [[0.5, 1.0], [-1.0, 1.2]]))


def test_iterative_summation_covers_only_suppliers_of_mixed_sign_cycle(
    spark, monkeypatch
):
    def spy_sums_by_length(edges_df, direct_df):
        edge_counts.append(edges_df.count())
        return graph.sums_by_length(edges_df, direct_df)

    edge_counts, matrix = [], np.zeros((40, 40))
    matrix[1:3, :3] = [[0.5, 0.6, 0.6], [0, -0.6, 0.6]]
    matrix[3:, 1] = np.arange(1, 38)
    monkeypatch.setattr(elimination, "sums_by_length", spy_sums_by_length)
    exact = np.linalg.solve(np.eye(40) - matrix, np.eye(40)[0])
    assert totals_from_first_node(matrix_to_links(spark, matrix)) == approx(
        dict(enumerate(exact)), 1e-9
    )
    assert edge_counts == [5]


def test_large_level_joins_only_referenced_totals(spark, monkeypatch):
    def spy_follow(edges_df, totals_df):
        unmatched_counts.append(
            totals_df.select("node").subtract(edges_df.select("via")).count()
        )
        return graph.follow(edges_df, totals_df)

    unmatched_counts = []
    matrix = np.eye(12, k=-1) / -2
    monkeypatch.setattr(elimination, "is_small", lambda edges_df: False)
    monkeypatch.setattr(elimination, "follow", spy_follow)
    assert totals_from_first_node(matrix_to_links(spark, matrix)) == {
        n: (-0.5) ** n for n in range(12)
    }
    assert len(unmatched_counts) > 2 and not any(unmatched_counts)


def test_high_gain_cycle_with_zero_contribution_is_allowed(spark):
    assert totals_from_first_node(
        matrix_to_links(spark, [[0, 1, 0], [0, 0, 2], [0, 2, 0]])
    ) == {0: 1}


def collect_upstream_totals(spark, folder: str) -> dict[tuple[str, str], float]:
    rows = collect_by_key(
        networks.upstream_inventory(spark, folder), "process_id", "flow_uuid"
    )
    return {key: row.total_kg for key, row in rows.items()}


@PARAMETRIZE_TABLES
def test_upstream_totals_solve_the_linear_system(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert collect_upstream_totals(spark, folder) == approx(
        reference_totals(folder), rel=1e-9, abs=0
    )


def write_cyclic_network(folder, gain: float) -> str:
    processes = [
        make_process(
            "a",
            make_reference_product(),
            make_emission("co2", 1.0),
            make_product_input("b", gain),
        ),
        make_process("b", make_reference_product(), make_product_input("a")),
    ]
    return write_tables(folder, {"entities": processes})


def test_cycle_with_gain_just_below_one_converges(spark, tmp_path):
    totals = collect_upstream_totals(spark, write_cyclic_network(tmp_path, 0.999))
    assert totals == approx({("a", "co2"): 1000, ("b", "co2"): 1000}, rel=1e-9)


@pytest.mark.parametrize("gain", [1.0, 1.5, -1.0])
def test_divergent_cycle_raises_convergence_error(spark, tmp_path, gain):
    with pytest.raises(graph.ConvergenceError):
        networks.upstream_inventory(spark, write_cyclic_network(tmp_path, gain))


def test_long_chains_are_fully_traversed(spark, tmp_path):
    chain = [
        make_process(
            f"p{n}", make_reference_product(), make_product_input(f"p{n + 1}", 0.5)
        )
        for n in range(200)
    ]
    chain.append(make_process("p200", make_reference_product(), make_emission("x", 1)))
    folder = write_tables(tmp_path, {"entities": chain})
    assert collect_upstream_totals(spark, folder) == {
        (f"p{n}", "x"): 0.5 ** (200 - n) for n in range(201)
    }
    closure = collect_by_key(networks.provider_closure(spark, folder), "process_id")
    assert all(closure[f"p{n}"][2:] == (200 - n, 200 - n, False) for n in range(201))


def test_hub_reachability_does_not_materialize_all_pairs(spark, written):
    closure_df = compute_reachability(make_bidirectional_star(spark, 20_000, 1.0)).drop(
        "node"
    )
    hub = (20_000, 20_000, 1, True)
    spoke = (1, 20_000, 2, True)
    assert Counter(closure_df.collect()) == {hub: 1, spoke: 20_000}
    assert sum(written) <= 40_000 + 2 * 20_001


def test_well_to_wake_depends_only_on_upstream_providers(spark, tmp_path):
    divergent_process = make_process(
        "runaway",
        make_reference_product(),
        make_emission("co2", 1.0),
        make_product_input("runaway", 2.0),
    )
    entities = [*build_voyage_tables()["entities"], divergent_process]
    folder = write_voyage_tables(tmp_path / "apart", entities=entities)
    # 0.5 kg of CO2 per kg of fuel, at 0.001389 kg of fuel per tonne-kilometre.
    assert networks.well_to_wake_intensity(spark, folder).first().supply_g == approx(
        0.6946, 1e-3
    )

    entities.append(
        make_process(
            "refining",
            make_reference_product(),
            make_product_input("runaway"),
            name="Refining",
            on=1,
        )
    )
    with pytest.raises(graph.ConvergenceError):
        networks.well_to_wake_intensity(
            spark, write_voyage_tables(tmp_path / "fed", entities=entities)
        )


@PARAMETRIZE_TABLES
def test_well_to_wake_includes_upstream_emissions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    totals = reference_totals(folder)
    targets = run_sql(
        "SELECT target_uuid FROM crosswalk WHERE source_name = 'CO2'", folder
    )
    co2_per_kg_fuel = {
        link["fuel"]: link["conversion_factor"]
        * sum(
            totals.get((link["provider_id"], flow), 0)
            for flow in set(targets[0].to_pylist())
        )
        for link in run_sql_definition("fuel_links", folder)
        if link["flow_uuid"] and link["provider_id"]
    }
    masses = run_sql_definition("emission_inventory", folder)
    fuel_kg = {
        row["run_id"]: row["mass_kg"] for row in masses if row["pollutant"] == "BSFC"
    }

    def compute_intensity(run: dict) -> float:
        supply_kg = co2_per_kg_fuel.get(run["fuel"], math.nan) * fuel_kg[run["run_id"]]
        return run["g_per_tkm"] + 1000 * supply_kg / run["tkm"]

    actual_df = networks.well_to_wake_intensity(spark, folder).select(
        "run_id", "total_g"
    )
    expected = {
        run["run_id"]: compute_intensity(run)
        for run in run_sql_definition("sound_runs", folder)
    }
    assert dict(actual_df.fillna(math.nan, "total_g").collect()) == approx(
        expected, 1e-9, nan_ok=True
    )
    assert any(co2_per_kg_fuel.values()) and any(map(math.isnan, expected.values()))


@PARAMETRIZE_TABLES
def test_lowest_carbon_itinerary_matches_dijkstra(spark, request, tables):
    folder = request.getfixturevalue(tables)
    routes = run_sql("SELECT * FROM routes", folder).to_pylist()
    distances_nm = {
        (route["destination"], route["origin"]): route["distance_nm"]
        for route in routes
    }
    adjacency = defaultdict(dict)
    for run in run_sql_definition("sound_runs", folder):
        a, b = run["destination"], run["origin"]
        cost = run["g_per_tkm"] * distances_nm[a, b] * 1.852 / 1000
        adjacency[a][b] = adjacency[b][a] = min(cost, adjacency[a].get(b, cost))
    run_counts = Counter(
        run["origin"] for run in run_sql_definition("complete_runs", folder)
    )
    start = min(run_counts, key=lambda port: (-run_counts[port], port))

    min_costs = dijkstra(adjacency, start)
    actual = collect_by_key(networks.lowest_carbon_itinerary(spark, folder), "port")
    assert {port: row.kg_per_tonne for port, row in actual.items()} == approx(
        min_costs, rel=1e-9
    )
    assert actual.pop(start).previous_port is None
    for port, _, previous in actual.values():
        assert min_costs[previous] + adjacency[previous][port] == approx(
            min_costs[port], rel=1e-9
        )


def test_large_reachability_searches_are_batched_within_row_budget(spark, monkeypatch):
    monkeypatch.setattr(reach, "ROWS_PER_LINK", 8)
    monkeypatch.setattr(reach, "LEAST_BUDGET", 0)
    stored_row_counts, scan = [], graph.Table.scan

    def spy_scan(tables):
        stored_row_counts.append(sum(table.size for table in tables[1:]))
        return scan(tables)

    monkeypatch.setattr(graph.Table, "scan", spy_scan)
    rng = random.Random(0)
    adjacency = {
        node: dict.fromkeys(rng.sample(range(640), 3), 1) for node in range(640)
    }
    rows = [(node, via) for node, neighbors in adjacency.items() for via in neighbors]
    actual = compute_reachability(
        spark.createDataFrame(rows, "node int, via int").coalesce(1)
    ).collect()
    distances = {node: dijkstra(adjacency, node) for node in adjacency}
    assert sorted(actual) == [
        (
            n,
            len(neighbors.keys() - {n}),
            len(distances[n]) - 1,
            max(distances[n].values()),
            in_cycle,
        )
        for n, neighbors in adjacency.items()
        for in_cycle in [any(n in distances[via] for via in neighbors)]
    ]
    assert max(stored_row_counts) <= 8 * len(rows) and stored_row_counts.count(0) > 1


def test_intermediate_tables_use_numeric_surrogate_keys(spark, tmp_path, monkeypatch):
    def spy_write_table(df, path):
        types.update(data_type for _, data_type in df.dtypes)
        return write_table(df, path)

    types, write_table = set(), graph.write_table
    monkeypatch.setattr(graph, "write_table", spy_write_table)
    assert collect_upstream_totals(spark, write_cyclic_network(tmp_path, 0.5)) == {
        ("a", "co2"): 2,
        ("b", "co2"): 2,
    }
    assert types and not any("string" in data_type for data_type in types)


def test_convergence_error_reports_original_ids(spark, tmp_path):
    with pytest.raises(
        graph.ConvergenceError, match="the total of co2 at [ab] has no limit"
    ):
        networks.upstream_inventory(spark, write_cyclic_network(tmp_path, 2.0))
