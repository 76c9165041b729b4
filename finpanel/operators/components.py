"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
paths shrink geometrically, and every step is an aggregation and a join, so the edges of a
high-degree node are never collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from finpanel.operators.joins import lookup_join, with_group_aggregate
from finpanel.session import Store, pin


def link_by_shared_key(
    df: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with the same key: one edge per member, not per pair."""
    members = df.selectExpr(*keys, f"{node_column} AS node")
    shared_keys = (
        members.groupBy(*keys)
        .agg(F.min("node").alias("parent"), F.max("node").alias("greatest"))
        .where("parent < greatest")
    )
    return (
        lookup_join(members, shared_keys, keys)
        .where("node > parent")
        .select("node", "parent")
        .distinct()
    )


def connected_components(edges: DataFrame, store: Store = pin) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. Component roots have no row
    in the result. ``store`` materializes the edges of each iteration.
    """
    edges = store(edges)
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    is_unconverged = expr("min(neighbour) < centre AND count(*) > 1").alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged)
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_node = expr("least(centre, min(neighbour)) AS parent")
    neighbours = with_group_aggregate(_symmetrize_edges(edges), ["centre"], min_node)
    return neighbours.where("neighbour > centre").selectExpr(
        "neighbour AS node", "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    return (
        with_group_aggregate(edges, ["node"], F.min("parent").alias("least"))
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )
