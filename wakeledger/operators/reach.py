"""Exact per-node reachability counts, without materializing the transitive closure.

Nodes with identical adjacency lists share one breadth-first search (BFS), so all the spokes of a
hub need a single search. Searches are packed 64 per row as the bits of a ``mask``, and each
iteration writes only newly visited nodes.

When many distinct searches each reach much of the graph, the state still grows quadratically.
Searches then run in batches, each within a row budget proportional to the number of links, and only
a batch's aggregated counts are retained. The budget affects the iteration count, never the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    collect_set,
    count_distinct,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from wakeledger.operators.graph import Steps, Table, follow
from wakeledger.operators.scaling import join_lookup
from wakeledger.session import parallel_map
from wakeledger.sources.scratch import materialize

# Row budget of a batch: rows allowed per link, and the minimum regardless of graph size.
ROWS_PER_LINK, LEAST_BUDGET = 32, 500_000

_WORD_BITS = 64

# Number of hash buckets (lanes) for bitmask words. Each batch processes a contiguous range.
_NUM_LANES = 1 << 48


def _init_searches(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their search ids (``word`` and ``bit``), and the one-hop frontier."""
    adjacency = links.groupBy("node").agg(sort_array(collect_set("via")).alias("vias"))
    adjacency = materialize(
        adjacency.withColumn("digest", sha2(to_json("vias"), 256)), "lists"
    )
    # Searches with similar adjacency lists tend to visit nodes together, so give them adjacent ids.
    distinct_adjacency = adjacency.dropDuplicates(["digest"]).orderBy("vias")
    searches = materialize(
        distinct_adjacency.withColumn("number", monotonically_increasing_id()),
        "searches",
    )
    searches = searches.selectExpr(
        "digest",
        "vias",
        f"number div {_WORD_BITS} AS word",
        f"int(number % {_WORD_BITS}) AS bit",
    )
    nodes = adjacency.selectExpr(
        "node", "digest", "bigint(size(array_remove(vias, node))) AS n_direct"
    )
    first_hop = (
        searches.selectExpr("explode(vias) AS node", "word", "1 AS cost", "bit")
        .groupBy("node", "word", "cost")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    return join_lookup(nodes, searches.drop("vias"), ["digest"], "inner"), first_hop


def _expand_frontier(
    paths: DataFrame, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Return, per ``node`` and ``word``, the ``mask`` of searches first visiting it at ``cost``."""
    candidates = follow(paths, frontier).selectExpr(
        "node", "word", "cost + weight", "mask"
    )
    active_visited = visited.join(
        frontier.select("word").distinct(), "word", "left_semi"
    )
    cost_window = Window.partitionBy("node", "word").orderBy("cost")
    visited_mask = bit_or("mask").over(
        cost_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        active_visited.selectExpr("node", "word", "0 AS cost", "mask")
        .union(candidates)
        .groupBy("node", "word", "cost")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("met", visited_mask)
        .selectExpr("node", "word", "cost", "mask & ~nvl(met, 0L) AS mask")
        .filter("cost > 0 AND mask != 0")
    )


def _estimate_max_new_rows(
    paths: DataFrame, frontier: DataFrame, max_per_node: int
) -> int:
    """Return an upper bound on the rows written by the next iteration, using only counts."""
    incoming_counts = (
        follow(paths, frontier.groupBy("node").count()).groupBy("node").sum("count")
    )
    return (
        incoming_counts.agg(F.sum(least("sum(count)", lit(max_per_node)))).first()[0]
        or 0
    )


class _SearchBatch:
    """The searches in a range of lanes. ``tables`` holds the nodes visited after the first hop."""

    def __init__(self, first_hop: Table, start: int, width: int):
        self._first = first_hop
        self.start = start
        self.tables = []
        self._take(width)

    def _take(self, width: int) -> None:
        self.width = max(width, 1)
        lane = pmod(xxhash64("word"), lit(_NUM_LANES))
        self._is_own = lane.between(self.start, self.start + self.width - 1)
        counts = (
            count_distinct(col) for col in (when(self._is_own, F.col("word")), "node")
        )
        self._n_words, self._n_nodes = self._first.rows.agg(*counts).first()

    @property
    def size(self) -> int:
        return sum(table.size for table in self.tables)

    def reached(self) -> DataFrame:
        return Table.scan([self._first, *self.tables]).filter(self._is_own)

    def discard(self) -> None:
        while self.tables:
            self.tables.pop().discard()

    def run(self, links: DataFrame, budget: int) -> None:
        """Run BFS to completion, shrinking the lane range if an iteration may exceed the budget."""

        def expand(paths: DataFrame) -> Table:
            return Table(_expand_frontier(paths, visited, frontier))

        depth, is_running = 1, True
        with Steps(links, expr("min(weight + onward)")) as steps:
            while is_running and self._n_words:
                visited, n_rows, max_per_node = (
                    self.reached(),
                    self.size,
                    self._n_words * steps.stride,
                )
                frontier = visited.filter(F.col("cost") > depth - steps.stride)
                if self._n_words > 1 and n_rows + self._n_nodes * max_per_node > budget:
                    n_rows += _estimate_max_new_rows(
                        steps.links, frontier, max_per_node
                    )
                if self._n_words > 1 and n_rows > budget:
                    self._take(self.width * budget // (2 * n_rows))
                    pruned_table = Table(self.reached().filter("cost > 1"))
                    self.discard()
                    self.tables.append(pruned_table)
                else:
                    depth += steps.stride
                    self.tables.append(steps.take(expand))
                    is_running = self.tables[-1].size > 0


def _run_search_batches(links: DataFrame, first_hop: Table) -> Iterator[DataFrame]:
    """Yield the visited nodes of each batch. The first batch attempts to cover all lanes.

    Each DataFrame is valid only until the next one is requested.
    """
    reversed_links = links.selectExpr("via AS node", "node AS via", "1 AS weight")
    budget = max(ROWS_PER_LINK * links.count(), LEAST_BUDGET)
    start = 0
    width = _NUM_LANES
    while start < _NUM_LANES:
        batch = _SearchBatch(first_hop, start, width)
        batch.run(reversed_links, budget)
        yield batch.reached()
        start = start + batch.width
        width = int(batch.width * min(0.7 * budget / (batch.size + 1), 4))
        batch.discard()


def _summarize_reached_nodes(nodes: DataFrame, visited: DataFrame) -> list[DataFrame]:
    """Return per-search node counts (total and at maximum depth) and per-node cycle lengths."""
    bit_counts = array(
        *(expr(f"sum(getbit(mask, {bit}))") for bit in range(_WORD_BITS))
    )
    search_stats = (
        visited.groupBy("word", "cost")
        .agg(bit_counts.alias("per_bit"))
        .selectExpr("word", "cost", "posexplode(per_bit) AS (bit, n_met)")
        .filter("n_met > 0")
        .groupBy("word", "bit")
        .agg(expr("sum(n_met) AS n_reached"), expr("max(struct(cost, n_met)) AS last"))
    )
    cycles = (
        nodes.join(visited, ["node", "word"])
        .filter("getbit(mask, bit) = 1")
        .selectExpr("node", "cost AS round_trip")
    )
    return parallel_map(
        nodes.sparkSession, partial(materialize, label="reach"), [search_stats, cycles]
    )


def compute_reachability(links: DataFrame) -> DataFrame:
    """Compute transitive reachability statistics for each ``node`` that links to a ``via``.

    ``n_direct`` and ``n_upstream`` count the other nodes at one hop and at any distance, ``depth``
    is the distance to the farthest one, and ``in_loop`` indicates whether the node is in a cycle.
    """
    links = materialize(links.select("node", "via"), "links")
    nodes, first_hop = _init_searches(links)
    summaries = [
        _summarize_reached_nodes(nodes, visited)
        for visited in _run_search_batches(links, Table(first_hop))
    ]
    search_stats, cycles = (reduce(DataFrame.union, dfs) for dfs in zip(*summaries))
    return (
        join_lookup(nodes, search_stats, ["word", "bit"], "inner")
        .join(cycles, "node", "left")
        .selectExpr(
            "node",
            "n_direct",
            "n_reached - int(round_trip IS NOT NULL) AS n_upstream",
            "last.cost - int(last.n_met = 1 AND round_trip <=> last.cost) AS depth",
            "round_trip IS NOT NULL AS in_loop",
        )
    )
