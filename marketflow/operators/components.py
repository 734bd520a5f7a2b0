"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even on long chains, and handles high-degree nodes with a join rather
than by collecting their neighbors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from marketflow.operators.rows import aggregate_by_key, with_group_aggregates
from marketflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, the smallest reachable node ID.

    ``edges`` has two columns, the endpoints of an undirected edge.
    """
    endpoints = edges.columns
    parent_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    parent_edges = materialize(parent_edges.where(col("node") != col("parent")))
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    min_parents = aggregate_by_key(
        edges, [col("node").alias("parent")], least=F.min("parent")
    )
    joined = edges.join(min_parents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = with_group_aggregates(edges, ["node"], least=F.min("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes = edges.select("node").union(edges.select("parent").distinct())
    return nodes.groupBy("node").count().where(col("count") > 1).isEmpty()
