"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and a
chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from tillwise.operators.skew import add_group_totals
from tillwise.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node with an edge. ``root`` is the smallest node in its component."""
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbour = F.min("neighbour").alias("lowest")
    is_smaller = expr("lowest < node")
    adjacency = add_group_totals(
        _symmetrize_edges(edges),
        "node",
        min_neighbour,
        spread_by="neighbour",
        having=is_smaller,
    )
    return adjacency.filter("neighbour > node").selectExpr(
        "neighbour AS high", "coalesce(lowest, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    adjacency = add_group_totals(
        edges, "high", F.min("low").alias("lowest"), spread_by="low"
    )
    return adjacency.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
