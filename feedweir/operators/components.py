"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedweir.operators.skew import join_lookup
from feedweir.workspace import StagingTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list to ``root``, the smallest node in its component."""
    star_edges = links_to_roots(edges)
    return star_edges.union(star_edges.select("root", "root").distinct())


def links_to_roots(edges: DataFrame) -> DataFrame:
    """Return ``connected_components`` as a materialized table, excluding the rows for the roots themselves."""
    pairs = edges.toDF("a", "b").where("a != b")
    with StagingTables() as staging:
        edges = staging.store(
            pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
        )
        while not _has_converged(edges):
            previous_edges, large_star_edges = edges, staging.store(_large_star(edges))
            edges = staging.store(_small_star(large_star_edges))
            staging.release(previous_edges, large_star_edges)
        return materialize(edges)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    return (
        join_lookup(edges, _min_root_per_node(edges), ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1").alias("open"))
        .where("open")
        .isEmpty()
    )
