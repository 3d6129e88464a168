"""Connected components of an edge list, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the iteration count scales with the logarithm of a component's size, not its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.llm.groups import SaltedGroups
from tallymeans.sources.reuse import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of non-null node ids. Edges are undirected.
    """
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    oriented_edges = non_loop_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return SaltedGroups(edges, ["node"], "other").with_totals(least=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", F.least("node", "least")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0
