"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.operators.skew import Stage


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to only one root and no root has an outgoing edge."""
    roles = edges.select("node", F.lit(1).alias("points"), F.lit(0).alias("is_root"))
    roles = roles.union(edges.select("root", F.lit(0), F.lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("points") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` of a two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent. Its other edges are rewired to the parents of their
    endpoints, and its parent edge is shortcut to the grandparent (after Liu and Tarjan, 2019), so even long chains
    converge quickly. Adjacency lists are never collected: parents come from a partial aggregation and are
    materialized so that adaptive query execution can split the skewed join partitions of a very large component.
    """
    edges = stage(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(
            parents.toDF("root", "above"), "root", "left"
        ).join(parents, "node")
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = stage(
            _orient_edges(
                edges_with_parents.select(
                    src.alias("one"), F.coalesce("above", "root").alias("other")
                )
            )
        )
    return edges
