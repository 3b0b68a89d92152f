"""Propagate values along the links of a graph until convergence.

Links are edges with ``node``, ``via`` and ``weight`` columns: ``node`` receives the value of
``via``, adjusted by the weight. Each iteration is one join and one aggregation, checkpointed to
shared storage to truncate lineage and limit recomputation after executor loss to that iteration.

Long paths and slowly converging cycles would need one iteration per hop. Path doubling reduces
this: whenever it is cheap relative to the work done so far, the links are self-joined so that an
iteration covers twice as many hops. Sparse graphs then need a logarithmic number of iterations,
while expensive self-joins around high-degree nodes are skipped.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from wakeledger.functions.numbers import is_finite
from wakeledger.operators.scaling import join_lookup
from wakeledger.session import run_concurrently
from wakeledger.sources import files
from wakeledger.sources.scratch import materialize, create_scratch_folder, write_table

# Maximum ratio of self-join output rows to links processed so far. An iteration's cost is linear
# in its link count, so none can cost much more than all previous iterations combined.
DOUBLING_ALLOWANCE = 2

# Relative tolerance: a sum has converged when an iteration adds less than this fraction of it.
TOLERANCE = 1e-13

# Below this loss, rounding error makes a cycle indistinguishable from a lossless one.
MIN_LOOP_LOSS = 1e-12


class ConvergenceError(ArithmeticError):
    """A sum over ever longer chains does not settle, as when a loop uses up all that it makes."""


class DivergentTotalError(ConvergenceError):
    """A ``ConvergenceError`` whose ``args`` are the item and node of a divergent total."""

    def __str__(self) -> str:
        return "the total of {} at {} has no limit".format(*self.args)


class IdEncoding:
    """Encodes long ids as integers to reduce the data shuffled in each iteration."""

    def __init__(self, ids: DataFrame):
        distinct_ids = ids.toDF("id").dropna().distinct()
        mapping = distinct_ids.withColumn("number", monotonically_increasing_id())
        self._pairs = materialize(mapping, "numbering")

    def _swapped(
        self, df: DataFrame, column: str, from_col: str, to_col: str
    ) -> DataFrame:
        mapping = self._pairs.selectExpr(
            f"{from_col} AS {column}", f"{to_col} AS swapped"
        )
        joined = join_lookup(df, mapping, [column])
        return joined.withColumn(column, col("swapped")).select(df.columns)

    def numbered(self, df: DataFrame, column: str) -> DataFrame:
        return self._swapped(df, column, "id", "number")

    def named(self, df: DataFrame, column: str) -> DataFrame:
        return self._swapped(df, column, "number", "id")

    def id_of(self, number: int | None) -> object:
        row = self._pairs.filter(col("number") == number).first()
        return row and row.id


class Table:
    """A DataFrame checkpointed to shared storage, with ``size`` and ``counts`` observed on write."""

    def __init__(self, df: DataFrame, **predicates: Column):
        observation = Observation()
        count_exprs = (
            count_if(predicate).alias(name) for name, predicate in predicates.items()
        )
        observed_df = df.observe(observation, count(lit(1)).alias("size"), *count_exprs)
        self._folder = create_scratch_folder(df.sparkSession, "graph")
        self.rows = write_table(observed_df, f"{self._folder}/rows")
        self.size = observation.get["size"]
        self.counts = observation.get

    @staticmethod
    def scan(tables: Sequence["Table"]) -> DataFrame:
        """Read tables that share a schema in a single scan."""
        reader = tables[0].rows.sparkSession.read.schema(tables[0].rows.schema)
        return reader.parquet(*(f"{table._folder}/rows" for table in tables))

    def replaced_by(self, df: DataFrame, **predicates: Column) -> "Table":
        new_table = Table(df, **predicates)
        self.discard()
        return new_table

    def discard(self) -> None:
        files.discard(self.rows.sparkSession, self._folder)


def follow(links: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join each link to the values of its ``via`` node."""
    return join_lookup(
        links, node_values.withColumnRenamed("node", "via"), ["via"], "inner"
    )


class Steps:
    """Path-doubling state, in which each link represents all paths of exactly ``stride`` hops.

    ``weight_agg`` aggregates the ``weight`` and ``onward`` weight of all two-hop paths between
    two nodes into the weight of one link.
    """

    def __init__(self, links: DataFrame, weight_agg: Column):
        self._table = Table(links)
        self._chain_weight = weight_agg
        self._n_followed, self._n_chains = 0, None
        self.stride, self.just_doubled = 1, False

    @property
    def links(self) -> DataFrame:
        return self._table.rows

    def take(self, step_fn: Callable[[DataFrame], Table]) -> Table:
        """Run one iteration, concurrently doubling the stride for the next if cheap enough."""
        links = self._table.rows
        self._n_followed += self._table.size
        result, doubled = run_concurrently(
            links.sparkSession, partial(step_fn, links), self._doubled
        )
        self.just_doubled = doubled is not None
        if self.just_doubled:
            self._table.discard()
            self._table, self._n_chains, self.stride = doubled, None, 2 * self.stride
        return result

    def _doubled(self) -> Table | None:
        links = self._table.rows
        if self._n_chains is None:
            endpoints = links.selectExpr(
                "stack(2, via, 1D, 0D, node, 0D, 1D) AS (middle, n_in, n_out)"
            )
            path_counts = endpoints.groupBy("middle").agg(
                expr("sum(n_in) * sum(n_out) AS chains")
            )
            self._n_chains = path_counts.agg(F.sum("chains")).first()[0] or 0
        if self._n_chains > DOUBLING_ALLOWANCE * self._n_followed:
            return None
        next_hops = links.selectExpr("node", "via AS far_end", "weight AS onward")
        grouped_paths = follow(links, next_hops).groupBy(
            "node", col("far_end").alias("via")
        )
        return Table(grouped_paths.agg(self._chain_weight.alias("weight")))

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self._table.discard()


def compute_shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` for each ``node`` that can reach a ``source``.

    Weights must be positive. ``sources`` holds the initial ``node``, ``source`` and ``cost``.
    Returns one row per node with its nearest source, breaking ties by the smallest source.
    """

    def select_min_cost(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("node").agg(
            expr("min(struct(cost, source)) AS best"),
            expr("min(struct(cost, source)) FILTER (WHERE known) AS former"),
            expr("bool_or(sent) AS sent"),
        )
        return best.selectExpr(
            "node", "best.*", "sent", "NOT (best <=> former) AS improved"
        )

    def run_iteration(step_links: DataFrame) -> Table:
        frontier_filter = "improved OR sent" if steps.just_doubled else "improved"
        previous = state.rows.selectExpr(
            "node", "source", "cost", "true AS known", f"{frontier_filter} AS sent"
        )
        messages = follow(step_links, state.rows.filter(frontier_filter))
        messages = messages.selectExpr(
            "node", "source", "cost + weight", "false", "false"
        )
        return state.replaced_by(
            select_min_cost(previous.union(messages)), changed=col("improved")
        )

    initial = select_min_cost(
        sources.selectExpr("*", "false AS known", "false AS sent")
    )
    state = Table(initial, changed=col("improved"))
    with Steps(links, expr("min(weight + onward)")) as steps:
        while state.counts["changed"]:
            state = steps.take(run_iteration)
    return state.rows.select("node", "source", "cost")


def sums_by_length(
    links: DataFrame, direct_amounts: DataFrame, patience: float = math.inf
) -> DataFrame | None:
    """Sum the ``total`` per ``node`` and ``item`` over increasing path lengths until convergence.

    Raises ``ConvergenceError`` only on evidence of divergence: a total overflows, oscillates, or
    still changes at path lengths where the smallest detectable loss would make updates negligible.
    Callers with a fallback can cap the iterations with ``patience``; returns None if more are needed.
    """

    def exceeds_tolerance(term: str) -> Column:
        return expr(f"abs({term}) > {TOLERANCE} * abs(total)")

    def run_iteration(step_links: DataFrame) -> Table:
        delta_sql = "sent + received" if steps.just_doubled else "received"
        previous = state.rows.selectExpr(
            "node", "item", "direct", "total", f"{delta_sql} AS sent", "0D AS received"
        )
        messages = follow(
            step_links,
            previous.filter(exceeds_tolerance("sent")).select("node", "item", "sent"),
        )
        updates = messages.selectExpr(
            "node", "item", "0D", "weight * sent", "0D", "weight * sent"
        )
        sums = (expr(f"sum({name}) AS {name}") for name in previous.columns[2:])
        return state.replaced_by(
            previous.union(updates).groupBy("node", "item").agg(*sums), **predicates
        )

    predicates = {
        "moving": exceeds_tolerance("received"),
        "overflowed": ~is_finite("total"),
    }
    initial = direct_amounts.groupBy("node", "item").agg(
        F.sum("direct").alias("direct")
    )
    initial = initial.selectExpr(
        "*", "direct AS total", "0D AS sent", "direct AS received"
    )
    state = Table(initial, **predicates)
    with Steps(links, expr("sum(weight * onward)")) as steps:
        while state.counts["moving"] and not state.counts["overflowed"]:
            if (1 - MIN_LOOP_LOSS) ** steps.stride < TOLERANCE**4:
                raise ConvergenceError(
                    f"{state.counts['moving']} totals lie on loops without loss"
                )
            if patience < 1:
                return None
            state, patience = steps.take(run_iteration), patience - 1
    _check_balance(links, state.rows)
    return state.rows.select("node", "item", "total")


def _check_balance(links: DataFrame, totals: DataFrame) -> None:
    """Check residuals for false convergence from overflow or oscillations that cancel in pairs."""
    upstream_terms = follow(links, totals).selectExpr("node", "item", "weight * total")
    local_terms = totals.selectExpr(
        "node", "item", "explode(array(direct, -total)) AS term"
    )
    residuals = (
        local_terms.union(upstream_terms)
        .groupBy("node", "item")
        .agg(expr("abs(sum(term)) AS gap"), expr("sum(abs(term)) AS scale"))
    )
    divergent = residuals.filter(
        ~is_finite("gap") | expr("gap > 1e-6 * scale + 1e-300")
    ).first()
    if divergent:
        raise DivergentTotalError(divergent.item, divergent.node)
