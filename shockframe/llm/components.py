"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shockframe.operators.skew import join_lookup
from shockframe.workspace import materialize

EDGES_DDL = "high bigint, low bigint"


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node except each component's minimum. Edges must have ``high > low``.

    Alternating large-star and small-star steps turn each component into a star rooted at its minimum node,
    in a number of steps logarithmic in its size. Neighbours are aggregated to their minimum and
    never collected. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    while True:
        edges_df = materialize(edges_df.distinct())
        adjacency_df = edges_df.selectExpr(
            "inline(array((high AS node, low AS other), (low AS node, high AS other)))"
        )
        node_stats_df = adjacency_df.groupBy("node").agg(
            F.min("other").alias("root"), count("*").alias("degree")
        )
        non_roots_df = materialize(node_stats_df.where("root < node"))
        if non_roots_df.where("degree > 1").isEmpty():
            return non_roots_df.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        joined_df = join_lookup(
            edges_df, non_roots_df.selectExpr("node AS low", "root"), ["low"], "left"
        )
        edges_df = joined_df.selectExpr("high", "coalesce(root, low) AS low")
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("root"))
        )
        edges_df = join_lookup(edges_df, min_neighbours_df, ["high"]).selectExpr(
            "IF(low = root, high, low) AS high", "root AS low"
        )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local ``(2, n)`` edge array to a minimal set of edges with the same connectivity.

    The first row of the result holds the nodes, and the second holds the minimum node of their components.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
