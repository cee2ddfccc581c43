"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from tabweave.operators.lookups import lookup_join
from tabweave.workspace import stage_and_reset_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of steps and never adds
    edges. Each step is a min aggregation by node and a salted join, so no single task receives all the
    edges of a high-degree node.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    parent_edges = stage_and_reset_stats(
        oriented.filter("node != parent").distinct()
    ).frame
    while not _is_star_forest(parent_edges):
        large_star = _with_min_parent(parent_edges, "parent").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        small_star = _with_min_parent(
            stage_and_reset_stats(large_star).frame, "node"
        ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        parent_edges = stage_and_reset_stats(small_star.distinct()).frame
    return parent_edges.withColumnRenamed("parent", "component")


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum parent of the node in ``endpoint_col``."""
    min_parents = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, [endpoint_col], may_broadcast=False)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("has_parent").alias("has_parent")
    )
    return not degrees.filter("has_parent AND degree > 1").count()
