"""Exact Jaccard-distance self-join of sets, partitioned by region.

Regions too large for one task are recursively split by pivots (see ``regions``) until they fit.
Pivots cannot split a dense cluster of near-duplicates. Its core is linked without comparisons, and
only its boundary is compared, against itself and the core, in task-sized tiles (block pairs).

Finding connected components does not require comparing sets already known to be connected. A
cluster with a wide boundary is therefore first joined over a ring of adjacent blocks, at two copies
per set, and the largest resulting component becomes its core.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from wakeledger.llm.components import find_component_roots
from wakeledger.llm.regions import (
    N_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    join_region,
    assign_cells,
)
from wakeledger.llm.tables import staged
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

# Each set counts as at least this many elements, which also bounds the number of sets per task.
MIN_LOAD = 1_000

# Above this many boundary blocks, joining all block pairs costs more than a ring join.
WIDE_BOUNDARY_THRESHOLD = 3

_MEMBER_COLUMNS = ["region", "node", "weight", "load", "marks", "elements"]
_ASSIGNMENT_SCHEMA = (
    "region bigint, node bigint, weight bigint, load bigint, marks array<bigint>,"
    " elements array<bigint>, home bigint, cells array<bigint>, off_centre double"
)


def _assign_to_pivots(
    members: DataFrame, large_regions: DataFrame, radius: Fraction
) -> DataFrame:
    """Sample pivots for each large region and assign its members to cells in task-sized chunks."""
    members = join_lookup(members, large_regions, ["region"], "inner")
    sample_hash = xxhash64("region", "node")
    candidates = members.filter(pmod(sample_hash, "n_members") < 8 * N_PIVOTS)
    sampled = top_k_per_group(candidates, ["region"], [sample_hash], N_PIVOTS, "draw")
    pivots = sampled.selectExpr(
        "region", "explode(sequence(0L, n_parts - 1)) AS part", "draw", "elements"
    )
    return (
        members.selectExpr(*_MEMBER_COLUMNS, "pmod(xxhash64(node), n_parts) AS part")
        .groupBy("region", "part")
        .cogroup(materialize(pivots, "pivots").groupBy("region", "part"))
        .applyInArrow(
            lambda chunk, pivot_rows: assign_cells(chunk, pivot_rows, radius),
            _ASSIGNMENT_SCHEMA,
        )
    )


def _flag_core_members(
    assigned: DataFrame, radius: Fraction, count_links: bool
) -> DataFrame:
    """Flag as ``central`` the members of a region that need not be compared with each other.

    By the triangle inequality, all members within half the radius of the centre are linked
    pairwise. If links are not counted, a link to the member nearest the centre is sufficient.
    """
    if count_links:
        is_core = (col("off_centre") <= float(radius) / 2) & (size("marks") == 0)
        return assigned.withColumn("central", is_core)
    min_distances = assigned.groupBy("region").agg(F.min("off_centre").alias("nearest"))
    assigned = join_lookup(assigned, materialize(min_distances, "nearest"), ["region"])
    return assigned.withColumn(
        "central", col("off_centre") + col("nearest") <= float(radius)
    )


def _blocks(capacity: int) -> list[Column]:
    """Return aggregates for a cluster's boundary and core block counts, at two blocks per task."""
    return [
        expr(f"ceil(2 * sum(if(central, 0, load)) / {capacity}) AS n_rim"),
        expr(f"ceil(2 * sum(if(central, load, 0)) / {capacity}) AS n_core"),
    ]


def _plan_splits(assigned: DataFrame, capacity: int) -> DataFrame:
    """Decide whether splitting each large region is ``worthwhile``, and how to tile it if not."""
    split_costs = (
        assigned.selectExpr("region", "explode(cells) AS cell", "double(load) AS load")
        .groupBy("region", "cell")
        .agg(F.sum("load").alias("load"))
        .groupBy("region")
        .agg(expr("sum(load * load) AS cost"))
    )
    region_stats = assigned.groupBy("region").agg(
        expr("pow(sum(load), 2) AS whole_cost"),
        *_blocks(capacity),
        expr("sum(weight) FILTER (WHERE central) AS core_weight"),
        expr("min(node) FILTER (WHERE central) AS core_node"),
    )
    should_split = col("cost") <= MAX_SPLIT_COST_RATIO * col("whole_cost")
    return region_stats.join(split_costs, "region").withColumn(
        "worthwhile", should_split
    )


def _reassign_region(
    copies: DataFrame, region: str, mark: str, skip_mark_condition: str
) -> DataFrame:
    marks = f"if({skip_mark_condition}, marks, array_append(marks, {mark}))"
    return copies.withColumns({"region": expr(region), "marks": expr(marks)}).select(
        _MEMBER_COLUMNS
    )


def _partition_by_cell(assigned: DataFrame) -> DataFrame:
    """Create one region per Voronoi cell, marking members replicated from other cells."""
    cell_key = "xxhash64(region, cell)"
    return _reassign_region(
        assigned.withColumn("cell", explode("cells")), cell_key, cell_key, "cell = home"
    )


def _partition_by_block_pair(assigned: DataFrame) -> DataFrame:
    """Create one region per block pair, except core-core pairs, marking members by block."""
    block_expr = (
        "if(central, n_rim + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_rim))"
    )
    copies = (
        assigned.filter("n_rim > 0")
        .withColumn("block", expr(block_expr))
        .selectExpr(
            "*", "explode(sequence(0L, n_rim + if(central, 0, n_core) - 1)) AS mate"
        )
    )
    tile_key = "xxhash64(region, least(block, mate), greatest(block, mate))"
    return _reassign_region(copies, tile_key, "xxhash64(region, block)", "block = mate")


def _join_within_regions(members: DataFrame, radius: Fraction) -> DataFrame:
    return members.groupBy("region").applyInArrow(
        lambda region: join_region(region, radius),
        "node bigint, other bigint, n_links bigint",
    )


def _pair_adjacent_blocks(clusters: DataFrame) -> DataFrame:
    """Hash each cluster into a ring of blocks and create an unmarked region per adjacent pair."""
    tile_key = "xxhash64(region, pmod(bigint(hash(node)) + step, n_rim + n_core))"
    copies = clusters.withColumn("step", explode(lit([0, 1])))
    tile_columns = {"region": expr(tile_key), "marks": F.slice("marks", 1, 0)}
    return copies.withColumns(tile_columns).select(_MEMBER_COLUMNS)


def _with_connected_core(
    clusters: DataFrame, links: DataFrame, capacity: int
) -> DataFrame:
    """Set each cluster's core to its largest connected component under ``links``."""
    with_roots = clusters.select(_MEMBER_COLUMNS).join(
        find_component_roots(links), "node", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    components = with_roots.groupBy("region", "root").agg(F.sum("load").alias("load"))
    largest = components.groupBy("region").agg(
        F.max(struct("load", "root")).root.alias("largest")
    )
    with_core = join_lookup(with_roots, materialize(largest, "largest"), ["region"])
    with_core = with_core.withColumn("central", col("root") == col("largest"))
    block_counts = materialize(
        with_core.groupBy("region").agg(*_blocks(capacity)), "blocks"
    )
    return join_lookup(with_core, block_counts, ["region"], keys_from=with_roots)


@staged
def join_regions(
    members: DataFrame, radius: Fraction, capacity: int, count_links: bool = True
) -> DataFrame:
    """Link the sets in each ``region`` that are at most ``radius`` apart and share no ``marks``.

    Each member is a ``node`` with its distinct ``elements`` and a ``weight``. Returns ``node``,
    ``other`` and ``n_links``. The first two form edges with the same connected components as the
    full link graph. With ``count_links``, a node's ``n_links`` sum to the total weight of its
    neighbours. Each task holds about ``capacity`` elements.
    """
    load = greatest(size("elements"), lit(MIN_LOAD)).cast("long")
    members = materialize(
        members.withColumn("load", load).select(_MEMBER_COLUMNS), "members"
    )
    ready_dfs, link_dfs = [], []
    while True:
        region_sizes = members.groupBy("region").agg(
            count("*").alias("n_members"),
            ceil(F.sum("load") / capacity).alias("n_parts"),
        )
        large_regions = materialize(region_sizes.filter("n_parts > 1"), "large")
        ready_dfs.append(join_lookup(members, large_regions, ["region"], "left_anti"))
        if large_regions.isEmpty():
            break
        materialized = materialize(
            _assign_to_pivots(members, large_regions, radius), "placed"
        )
        assigned = _flag_core_members(materialized, radius, count_links)
        split_plan = materialize(_plan_splits(assigned, capacity), "outlook")
        assigned = join_lookup(assigned, split_plan, ["region"], keys_from=materialized)
        clusters = assigned.filter("NOT worthwhile")
        core = clusters.filter("central")
        link_dfs.append(core.selectExpr("node", "core_node", "core_weight - weight"))
        is_wide = ~col("worthwhile") & (col("n_rim") > WIDE_BOUNDARY_THRESHOLD)
        if not count_links and not split_plan.filter(is_wide).isEmpty():
            wide_clusters = clusters.filter(is_wide)
            clusters = clusters.filter(~is_wide)
            link_dfs[-1] = materialize(
                _join_within_regions(
                    _pair_adjacent_blocks(wide_clusters), radius
                ).union(link_dfs[-1]),
                "connected",
            )
            ready_dfs.append(
                _partition_by_block_pair(
                    _with_connected_core(wide_clusters, link_dfs[-1], capacity)
                )
            )
        ready_dfs.append(_partition_by_block_pair(clusters))
        members = _partition_by_cell(assigned.filter("worthwhile"))
    return reduce(
        DataFrame.union,
        link_dfs,
        _join_within_regions(reduce(DataFrame.unionByName, ready_dfs), radius),
    )
