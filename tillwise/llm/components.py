"""Distributed connected components using alternating small-star and large-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge
count, and a long chain converges in a logarithmic number of steps. Adjacency lists are never collected: each
step is a pre-aggregated minimum and a lookup join that salts hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join
from tillwise.storage import materialized, replace_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges in two integer columns, where ``root`` is the smallest reachable node.

    Root nodes are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    endpoints = edge_list.toDF("one", "other")
    oriented_edges = endpoints.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = materialized(oriented_edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = replace_materialized(edges, step(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if it has a smaller one."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("root", "lowest"), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    larger_endpoint = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    roles = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)")
    return (
        roles.groupBy("id")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )
