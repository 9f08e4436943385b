"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the minimum reachable node.

    Nodes with only self-loops are excluded.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots = edges.selectExpr("lower AS node", "lower").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != lower").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root (no smaller neighbour) or a leaf (degree one)."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("degree > 1 AND least < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, least) AS lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges.toDF("node", "neighbour"))
    return edges_with_min.selectExpr(
        "explode(array(node, neighbour)) AS node", "least AS lower"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("lower", "node")).toDF("node", "neighbour")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    return salted_join(
        edges, min_neighbours, find_hot_keys(edges, ["node"]), ["neighbour"]
    )
