"""Connected components.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count grows with the logarithm of a component's size, not with its
diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum node.

    Roots and nodes that only have self-loops get no row of their own.
    """
    parent_edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    parent_edges = checkpoint(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint(_merge_roots(_compress_paths(parent_edges)))
    return parent_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return (
        lookup_join(edges, min_roots, "root")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    return (
        lookup_join(edges, _min_root_per_node(edges), "node", "inner")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("any(is_node) AND count(*) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").isEmpty()
