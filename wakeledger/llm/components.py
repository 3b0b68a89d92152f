"""Distributed connected components over an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``other``. Roots have no output row of their own. In each
    iteration, every node reconnects its other neighbours to its smallest one, then links to that
    node's smallest neighbour. This halves path lengths until every component is a star.
    """
    oriented_cols = ("greatest(node, other) AS node", "least(node, other) AS other")
    edges = materialize(
        edges.filter("node != other").selectExpr(*oriented_cols).distinct(), "links"
    )
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("other").alias("least")), "least"
        )
        next_hops = min_neighbours.selectExpr("node AS other", "least AS onward")
        observation = Observation()
        updated = (
            join_lookup(
                join_lookup(edges, min_neighbours, ["node"]),
                next_hops,
                ["other"],
                keys_from=edges,
            )
            .observe(
                observation,
                expr("count_if(other != least OR onward IS NOT NULL) AS n_moved"),
            )
            .selectExpr(
                "if(other = least, node, least) AS node", "nvl(onward, other) AS other"
            )
        )
        edges = materialize(
            updated.filter("node != other").selectExpr(*oriented_cols), "links"
        ).distinct()
        if not observation.get["n_moved"]:
            return min_neighbours.withColumnRenamed("least", "root")
