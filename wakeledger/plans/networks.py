"""Graph analyses of the library's supply chains and of the routes between ports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from wakeledger.functions.cells import KWH_COLUMNS
from wakeledger.operators.elimination import solve_path_sums
from wakeledger.operators.entities import current
from wakeledger.operators.graph import compute_shortest_paths
from wakeledger.operators.library import (
    exchange_fields,
    flatten_exchanges,
    is_mass_emission,
    input_provider_ids,
)
from wakeledger.operators.reach import compute_reachability
from wakeledger.operators.scaling import (
    broadcast_if_small,
    with_optimization_barrier,
    join_lookup,
    join_small_lookup,
    materialize_lookup,
)
from wakeledger.operators.scenarios import with_process_id
from wakeledger.plans.model import Model
from wakeledger.session import run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import KM_PER_NAUTICAL_MILE, ROUTE_KEY


def _build_provider_graph(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current processes and the edges from each one to its current providers."""
    fields = exchange_fields("isInput", "defaultProvider")
    processes = current(
        entities, "processes", fields, input_provider_ids().alias("providers")
    )
    processes = materialize(
        processes.withColumnRenamed("entity_id", "node"), "providers"
    )
    candidate_edges = processes.selectExpr(
        "node", "explode(providers) AS via", "1 AS weight"
    )
    edges = join_lookup(
        candidate_edges, processes.selectExpr("node AS via"), ["via"], "left_semi"
    )
    return processes.select("node", "repo"), edges


def provider_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each process's dependency counts, dependency depth and whether it is in a cycle."""
    processes, edges = _build_provider_graph(open_inputs(spark, source).entities)
    return (
        processes.select("node")
        .join(compute_reachability(edges), "node", "left")
        .withColumnRenamed("node", "process_id")
        .fillna({"n_direct": 0, "n_upstream": 0, "depth": 0, "in_loop": False})
    )


def release_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the library processes that a release overwrites and their transitive dependents."""
    model = Model(spark, source)
    processes, edges = _build_provider_graph(model.inputs.entities)
    released = with_optimization_barrier(
        with_process_id(model.runs).selectExpr("process_id AS node")
    )
    overwritten = processes.join(released.distinct(), "node", "left_semi")
    paths = compute_shortest_paths(
        edges, overwritten.selectExpr("node", "node AS source", "0 AS cost")
    )
    return processes.join(paths, "node").selectExpr(
        "node AS process_id", "repo", "cost AS hops", "source AS nearest_id"
    )


def build_supply_system(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each process's input edges and direct emissions (kg) per unit of its product.

    An edge to a process that is unknown or has no usable product contributes nothing.
    """
    is_linked_input = expr("is_input AND provider_id IS NOT NULL")
    usable = (
        flatten_exchanges(entities)
        .filter("per_unit != 0")
        .filter(is_linked_input | is_mass_emission())
    )
    columns = ["process_id", "is_input", "provider_id", "flow_uuid", "unit", "per_unit"]
    exchanges = materialize(usable.select(columns), "supply")
    edges = exchanges.filter("is_input").selectExpr(
        "process_id AS node", "provider_id AS via", "per_unit AS weight"
    )
    direct_emissions = exchanges.filter("NOT is_input").selectExpr(
        "process_id AS node",
        "flow_uuid AS item",
        "per_unit / if(unit = 'g', 1000, 1) AS direct",
    )
    return edges, direct_emissions


def upstream_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each process's cradle-to-gate emissions per unit of product, including cycles.

    Raises ``ConvergenceError`` if a cycle consumes at least as much as it produces.
    """
    edges, direct_emissions = build_supply_system(open_inputs(spark, source).entities)
    direct_totals = direct_emissions.groupBy("node", "item").agg(
        F.sum("direct").alias("direct")
    )
    totals = (
        solve_path_sums(edges, direct_emissions)
        .filter("total != 0")
        .join(direct_totals, ["node", "item"], "left")
    )
    return totals.selectExpr(
        "node AS process_id",
        "item AS flow_uuid",
        "nvl(direct, 0) AS direct_kg",
        "total AS total_kg",
    )


def _compute_upstream_fuel_co2(model: Model) -> DataFrame:
    """Compute the CO2 ``total`` of the fuel providers, solving only their upstream subgraph."""
    (edges, direct_emissions), providers = run_concurrently(
        model.spark,
        lambda: build_supply_system(model.inputs.entities),
        lambda: model.fuel_links.dropna(subset=["flow_uuid", "provider_id"]),
    )
    reversed_edges = edges.selectExpr(
        "via AS node", "node AS via", "1 AS weight"
    ).distinct()
    start_nodes = providers.selectExpr(
        "provider_id AS node", "0 AS source", "0 AS cost"
    )
    reachable = compute_shortest_paths(reversed_edges, start_nodes).select("node")
    co2_flows = model.inputs.crosswalk.filter("source_name = 'CO2'").selectExpr(
        "target_uuid AS item"
    )
    co2 = join_small_lookup(
        direct_emissions, co2_flows, ["item"], "left_semi"
    ).withColumn("item", lit("CO2"))
    return solve_path_sums(
        *(join_lookup(df, reachable, ["node"], "left_semi") for df in (edges, co2))
    )


def well_to_wake_intensity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each valid run's exhaust, fuel supply and total CO2 per tonne-km.

    If the fuel has no known provider, the supply and total are null rather than understated.
    """
    model = Model(spark, source, settings)
    exhaust = expr("g_per_tkm AS exhaust_g")
    upstream_co2, runs, _ = run_concurrently(
        spark,
        lambda: _compute_upstream_fuel_co2(model),
        lambda: model.sound(model.runs, "run_id", "fuel", exhaust, "tkm", *KWH_COLUMNS),
        lambda: model.pollutant_rates,
    )

    providers = model.fuel_links.dropna(subset=["flow_uuid", "provider_id"])
    fuels = providers.join(upstream_co2, expr("provider_id = node"), "left").selectExpr(
        "fuel", "coalesce(total, 0) * conversion_factor AS supply_per_kg"
    )
    return (
        model.with_masses_of(runs, fuel_kg=settings.fuel_pollutant)
        .join(broadcast_if_small(materialize_lookup(fuels)), "fuel", "left")
        .selectExpr(
            "run_id", "exhaust_g", "1000 * supply_per_kg * fuel_kg / tkm AS supply_g"
        )
        .withColumn("total_g", expr("exhaust_g + supply_g"))
    )


def lowest_carbon_itinerary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the minimum CO2 per tonne from the busiest origin to each port, allowing transshipment.

    Each route is an undirected edge, weighted by its valid run with the lowest CO2 per tonne.
    """
    model = Model(spark, source, settings)
    weight = expr(f"g_per_tkm * distance_nm * {KM_PER_NAUTICAL_MILE}D / 1000 AS weight")
    routes = model.sound(model.runs, *ROUTE_KEY, weight).filter(
        "weight > 0 AND origin != destination"
    )
    edges = materialize(
        routes.groupBy(ROUTE_KEY)
        .agg(F.min("weight").alias("weight"))
        .selectExpr(
            "stack(2, origin, destination, destination, origin) AS (node, via)",
            "weight",
        ),
        "sea-links",
    )
    top_origin = (
        model.runs.groupBy("origin").count().orderBy(desc("count"), "origin").limit(1)
    )
    costs = compute_shortest_paths(
        edges, top_origin.selectExpr("origin AS node", "0 AS source", "0D AS cost")
    )

    incoming_edges = join_lookup(
        edges, costs.selectExpr("node AS via", "cost"), ["via"], "inner"
    )
    predecessors = incoming_edges.groupBy("node").agg(
        expr("min_by(via, struct(cost + weight, cost, via)) AS via")
    )
    return costs.join(predecessors, "node", "left").selectExpr(
        "node AS port",
        "cost AS kg_per_tonne",
        "if(cost > 0, via, NULL) AS previous_port",
    )
