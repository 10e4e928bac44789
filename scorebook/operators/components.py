"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Each step redirects
edges to smaller nodes without increasing the edge count, until every component is a star around its smallest node.
Even a path graph converges in a logarithmic number of steps. The steps use joins and partial aggregation, so the
edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(a, b)`` edges.

    Nodes must be non-null integers. ``component`` is the component's smallest node. A self-loop only declares its node.
    """
    directed_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    distinct_edges = materialize(directed_edges.distinct(), "edges")
    parent_edges = distinct_edges.where(F.col("node") != F.col("parent"))
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "edges")
    assignments = parent_edges.union(distinct_edges.select("parent", "parent"))
    return assignments.groupBy("node").agg(F.min("parent").alias("component"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest parent."""
    joined = lookup_join(
        edges, _min_parents(edges).toDF("parent", "least"), ["parent"], "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _min_parents(edges), ["node"])
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    nodes = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("max(has_parent) = 1 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
