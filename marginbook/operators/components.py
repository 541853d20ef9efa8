"""Find the connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.totals import with_group_aggregates
from marginbook.storage.scratch import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``node_pairs`` has two id columns, in either order. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    edge count never grows, path lengths halve in each iteration, and the edges of a high-degree
    node stay distributed across tasks.
    """
    endpoints = node_pairs.toDF("one", "other").where(F.col("one") != F.col("other"))
    edges = endpoints.select(F.greatest("one", "other"), F.least("one", "other")).toDF(
        "node", "root"
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points") == 1) & (F.col("links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    node, neighbor = F.col("node"), F.col("other")
    symmetric_edges = edges.toDF("node", "other").union(edges.select("root", "node"))
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["node"], ["other"], lowest=(F.min, neighbor)
    )
    return (
        edges_with_min.where(neighbor > node)
        .select(neighbor, F.least(node, "lowest"))
        .toDF("node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    node = F.col("node")
    root = F.col("root")
    min_neighbor = F.col("lowest")
    edges_with_min = with_group_aggregates(
        edges.distinct(), ["node"], ["root"], lowest=(F.min, root)
    )
    return edges_with_min.select(
        F.when(root == min_neighbor, node).otherwise(root), min_neighbor
    ).toDF("node", "root")
