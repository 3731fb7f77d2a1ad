"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from backbeat.llm.frames import salted_left_join, materialize, with_group_totals


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where the root is its component's smallest id.

    ``input_edges`` has two columns of node ids. Direction, duplicate edges and self-loops are ignored.
    Each iteration hooks a node's other parents onto its smallest parent and then applies pointer jumping,
    so even a long path converges in a logarithmic number of iterations, with the root as ``component``.
    Every iteration is materialised to truncate the lineage.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("smallest")
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("parent")
    edges = materialize(input_edges.select(*endpoints).where(node != parent).distinct())
    while not _is_star_forest(edges):
        hooked = with_group_totals(
            edges, ["node"], {"smallest": F.min(parent)}, spread_by=parent
        )
        child = when(parent == min_parent, node).otherwise(parent)
        hooked = materialize(
            hooked.select(child.alias("node"), min_parent.alias("parent"))
        )
        parents = hooked.groupBy("node").agg(F.min(parent).alias("grandparent"))
        joined = salted_left_join(hooked, parents, {"node": parent}, spread_by=node)
        edges = materialize(
            joined.select(
                node, coalesce("grandparent", parent).alias("parent")
            ).distinct()
        )
    return edges.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_edges")
    )
    return degrees.where("is_child = 1 AND n_edges > 1").isEmpty()
