"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and path lengths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.operators.groups import with_group_aggregate
from tiffin.runtime.scratch import Scratch, keep


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) as high", "least(a, b) as low"
    )
    with Scratch(edges_df.sparkSession) as scratch:
        current_edges_df = scratch.keep(oriented_df.filter("high != low").distinct())
        while not _has_converged(current_edges_df):
            current_edges_df = scratch.keep(_small_star(_large_star(current_edges_df)))
        return keep(current_edges_df.toDF("node", "root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) as (node, neighbour)"
    )
    with_min_df = with_group_aggregate(
        symmetric_df, ["node"], "min", "neighbour", "lowest", ["neighbour"]
    )
    return (
        with_min_df.filter("neighbour > node")
        .selectExpr("neighbour as high", "least(node, lowest) as low")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_aggregate(
        edges_df, ["high"], "min", "low", "lowest", ["low"]
    )
    return with_min_df.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("any(points_down) and count(*) > 1 as unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
