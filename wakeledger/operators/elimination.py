"""Path sums over a supply chain graph, including cycles, computed by node elimination.

Each node's total is its direct amount plus a weighted sum of other totals. A low-degree node is
eliminated by substituting its equation into those that reference it, and each pass eliminates many
nodes. Chains shrink by a third, all spokes of a hub are removed at once, and a cycle reduces to a
self-loop, which is a geometric series. The number of passes is therefore independent of how slowly
a cycle converges.

The equations are stored as one table of *terms*: links to a ``via``, and amounts of an ``item``.
In addition to ``weight``, a link has ``gross``, the sum of the absolute weights of its paths, and
``length``, if all its paths have the same length. A loop is summed only if its gross weight is
below 1, because absolute convergence makes the summation order irrelevant. The remaining *core* is
summed iteratively by path length (see ``graph``).

Most cycles converge quickly, so when a pass no longer halves the number of terms, iterative
summation is tried once, limited to the number of passes that eliminating the rest would take. This
affects only the run time, never the result.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wakeledger.functions.numbers import is_finite
from wakeledger.operators.graph import (
    MIN_LOOP_LOSS,
    DivergentTotalError,
    ConvergenceError,
    IdEncoding,
    Table,
    follow,
    compute_shortest_paths,
    sums_by_length,
)
from wakeledger.operators.scaling import is_small, join_lookup, split_by_bloom_filter
from wakeledger.session import parallel_map

# A node is eliminated only if doing so creates at most this many links per link removed.
FILL_IN_ALLOWANCE = 4


def _merge_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("node", "via", "item").agg(
        expr("sum(weight) AS weight"),
        expr("sum(gross) AS gross"),
        expr("if(min(nvl(length, -1)) = max(length), max(length), NULL) AS length"),
    )


def _select_pivots(terms: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of nodes with low fill-in, each with its ``loop`` weight."""
    endpoints = terms.selectExpr("""stack(2,
            node, 0D, double(via != node), if(via = node, weight, 0D), if(via = node, gross, 0D),
            via, double(via != node), 0D, 0D, 0D
        ) AS (node, n_in, n_out, loop, gross_loop)""")
    candidates = (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *(expr(f"nvl(sum({name}), 0D) AS {name}") for name in endpoints.columns[1:])
        )
        .filter(f"gross_loop < 1 - {MIN_LOOP_LOSS}")
        .filter(f"n_in * n_out <= {FILL_IN_ALLOWANCE} * (n_in + n_out)")
    )
    priority = f"struct(n_in * n_out, n_in + n_out, xxhash64(node, {seed}), node)"
    candidates = Table(
        candidates.selectExpr("node", "loop", "gross_loop", f"{priority} AS turn")
    ).rows
    links = terms.filter("via != node").select("node", "via")
    candidate_links = join_lookup(links, candidates, ["node"], "inner")
    via_priorities = candidates.selectExpr("node AS via", "turn AS their_turn")
    deferred = join_lookup(
        candidate_links, via_priorities, ["via"], "inner", keys_from=links
    ).selectExpr("if(turn < their_turn, via, node) AS node")
    return candidates.join(deferred.distinct(), "node", "left_anti").drop("turn")


def _solve_pivots(terms: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the pivots' equations with their self-loops resolved as geometric series."""
    return (
        join_lookup(terms, pivots, ["node"], "inner")
        .filter("via IS NULL OR via != node")
        .selectExpr(
            "node",
            "via",
            "item",
            "weight / (1 - loop) AS weight",
            "gross / (1 - gross_loop) AS gross",
            "if(gross_loop = 0, length, NULL) AS length",
        )
    )


def _substitute_pivots(
    terms: DataFrame, pivots: DataFrame, solved: DataFrame
) -> DataFrame:
    """Return the non-pivot equations, with each link to a pivot replaced by that pivot's terms."""
    links = terms.filter("via IS NOT NULL")
    non_pivot_links = join_lookup(links, pivots, ["node"], "left_anti")
    amounts = join_lookup(terms.filter("via IS NULL"), pivots, ["node"], "left_anti")
    pivot_terms = solved.toDF(
        "via", "next_via", "next_item", "next_weight", "next_gross", "next_length"
    )
    substituted = join_lookup(
        non_pivot_links, pivot_terms, ["via"], "inner", keys_from=links
    ).selectExpr(
        "node",
        "next_via",
        "next_item",
        "weight * next_weight",
        "gross * next_gross",
        "length + next_length",
    )
    pivot_keys = pivots.selectExpr("node AS via")
    unchanged_links = join_lookup(
        non_pivot_links, pivot_keys, ["via"], "left_anti", keys_from=links
    )
    unchanged_terms = unchanged_links.unionByName(amounts).select(terms.columns)
    return _merge_terms(unchanged_terms.union(substituted)).filter("gross != 0")


def _check_divergent_loops(core: DataFrame) -> None:
    """Raise if any node's equation has been reduced to an amount and a divergent self-loop.

    A loop diverges if its weight is 1 or more. It also diverges if its weight is -1 or less and
    its paths all have the same length, since they then cannot cancel out.
    """
    is_divergent = (
        f"via = node AND if(length IS NULL, weight, abs(weight)) >= 1 - {MIN_LOOP_LOSS}"
    )
    divergent_row = (
        core.groupBy("node")
        .agg(
            expr(
                f"bool_and({is_divergent}) FILTER (WHERE via IS NOT NULL) AS lossless"
            ),
            expr("min(item) FILTER (WHERE abs(weight) > 1e-9 * gross) AS item"),
        )
        .filter("lossless AND item IS NOT NULL")
        .first()
    )
    if divergent_row:
        raise DivergentTotalError(divergent_row.item, divergent_row.node)


def _sum_terms_iteratively(
    terms: Table, patience: float = math.inf
) -> DataFrame | None:
    amounts = terms.rows.filter("via IS NULL").selectExpr(
        "node", "item", "weight AS direct"
    )
    if not terms.counts["links"]:
        return amounts.withColumnRenamed("direct", "total")
    links = terms.rows.filter("via IS NOT NULL").select("node", "via", "weight")
    return sums_by_length(links, amounts, patience)


def _solve_core_by_path_length(
    core: Table, links: DataFrame, direct: DataFrame
) -> DataFrame:
    """Compute the totals of a core that contains negative weights (credits).

    Negative and positive weights cancel correctly only if paths keep their original length, so
    the original links are summed again, restricted to the nodes that the core depends on.
    """
    core_nodes = Table(core.rows.select("node").distinct()).rows
    reversed_links = links.selectExpr(
        "via AS node", "node AS via", "1 AS weight"
    ).distinct()
    reachable = compute_shortest_paths(
        reversed_links, core_nodes.selectExpr("node", "0 AS source", "0 AS cost")
    )
    subsystem = (
        join_lookup(df, reachable, ["node"], "left_semi") for df in (links, direct)
    )
    return join_lookup(sums_by_length(*subsystem), core_nodes, ["node"], "left_semi")


def _join_upstream_totals(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Join links to the totals of their ``via``.

    A Bloom filter drops most unmatched totals before any shuffle. It is skipped when ``links`` is
    small, since the join itself then does the filtering.
    """
    if not is_small(links):
        join_keys = links.select(
            col("via").cast(totals.schema["node"].dataType).alias("node")
        )
        _, totals = split_by_bloom_filter(totals, join_keys, ["node"])
    return follow(links, totals)


def _back_substitute(eliminated: list[Table], core: DataFrame) -> DataFrame:
    """Compute all totals by back-substituting the core totals into the eliminated equations."""
    totals = [core]
    for solved in reversed(eliminated):
        links = solved.rows.filter("via IS NOT NULL").select("node", "via", "weight")
        upstream = _join_upstream_totals(links, reduce(DataFrame.union, totals))
        amounts = solved.rows.filter("via IS NULL").selectExpr(
            "node", "item", "weight AS total"
        )
        contributions = amounts.union(
            upstream.selectExpr("node", "item", "weight * total")
        )
        summed = contributions.groupBy("node", "item").agg(
            F.sum("total").alias("total")
        )
        pivot_totals = solved.replaced_by(summed, overflowed=~is_finite("total"))
        if pivot_totals.counts["overflowed"]:
            raise ConvergenceError(
                f"{pivot_totals.counts['overflowed']} totals are too large to be stated"
            )
        totals.append(pivot_totals.rows)
    return reduce(DataFrame.union, totals)


def solve_path_sums(links: DataFrame, direct: DataFrame) -> DataFrame:
    """Solve ``total = direct + sum of weight * total of via`` for each ``node`` and ``item``.

    The total is the limit over paths of every length. Duplicate links and duplicate direct rows
    are summed. Raises ``ConvergenceError`` if and only if some total does not converge.

    String node and item ids are encoded as integers because every pass shuffles and writes them.
    """
    if dict(direct.dtypes)["node"] != "string":
        return _solve_by_elimination(links, direct)
    node_ids = links.selectExpr("explode(array(node, via))").union(
        direct.select("node")
    )
    node_encoding, item_encoding = parallel_map(
        links.sparkSession, IdEncoding, (node_ids, direct.select("item"))
    )
    links = node_encoding.numbered(node_encoding.numbered(links, "node"), "via")
    direct = node_encoding.numbered(item_encoding.numbered(direct, "item"), "node")
    try:
        totals = _solve_by_elimination(links, direct)
    except DivergentTotalError as error:
        item, node = error.args
        raise DivergentTotalError(
            item_encoding.id_of(item), node_encoding.id_of(node)
        ) from None
    return item_encoding.named(node_encoding.named(totals, "node"), "item")


def _solve_by_elimination(links: DataFrame, direct: DataFrame) -> DataFrame:
    amounts = direct.selectExpr("node", "item", "direct AS weight", "0L AS length")
    input_terms = links.selectExpr("*", "1L AS length").unionByName(
        amounts, allowMissingColumns=True
    )
    merged = _merge_terms(input_terms.withColumn("gross", lit(0.0))).withColumn(
        "gross", F.abs("weight")
    )
    is_link = col("via").isNotNull()
    count_conditions = {
        "links": is_link,
        "signed": is_link & expr(f"weight < gross * (1 - {MIN_LOOP_LOSS})"),
    }
    terms = Table(merged.filter("weight != 0"), **count_conditions)
    eliminated = []
    tried_iterative_sum = False
    while (
        terms.counts["links"]
        and (pivots := Table(_select_pivots(terms.rows, len(eliminated)))).size
    ):
        previous_size = terms.size
        eliminated.append(solved := Table(_solve_pivots(terms.rows, pivots.rows)))
        terms = terms.replaced_by(
            _substitute_pivots(terms.rows, pivots.rows, solved.rows), **count_conditions
        )
        if 2 * terms.size > previous_size and not (
            tried_iterative_sum or terms.counts["signed"]
        ):
            tried_iterative_sum = True
            core = _sum_terms_iteratively(
                terms, patience=2 * math.log2(terms.counts["links"] or 1)
            )
            if core is not None:
                return _back_substitute(eliminated, core)

    _check_divergent_loops(terms.rows)
    core = (
        _solve_core_by_path_length(terms, links, direct)
        if terms.counts["signed"]
        else _sum_terms_iteratively(terms)
    )
    return _back_substitute(eliminated, core)
