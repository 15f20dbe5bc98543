"""Distributed connected components using hooking and pointer jumping (Liu and Tarjan 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spark_valuation.llm.frames import prepare_lookup
from spark_valuation.storage import materialize_with_counts


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their `component`, given (`node`, `other`) edges.

    A component's id is its smallest node, which is omitted from the output. A node's parent is its smallest
    neighbour with a lower id. Each iteration redirects parent edges to the grandparent, and all other edges to
    the parents of both endpoints, until every component is a star. Path lengths halve in each iteration, and
    the edge count never grows. High-degree nodes are only aggregated and joined, never collected.
    """
    edges = edges.selectExpr("node AS a", "other AS b", "true AS moved")
    while True:
        oriented_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other", "moved"
        )
        distinct_edges = oriented_edges.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        edges, n_edges, n_changed = materialize_with_counts(
            distinct_edges, col("moved")
        )
        if not n_changed:
            return edges.selectExpr("node", "other AS component")
        parents = prepare_lookup(
            edges.groupBy("node").agg(F.min("other").alias("parent")), n_edges
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        edges = edges_with_parents.selectExpr(
            "if(other = parent, node, parent) AS a",
            "coalesce(other_parent, other) AS b",
            "other != parent OR other_parent IS NOT NULL AS moved",
        )
