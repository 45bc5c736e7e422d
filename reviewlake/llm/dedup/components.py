"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, keeping `roots[node]` the smallest node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (node, other), return (node, root) for each non-root node. The root is the component's smallest node.

    Edges are directed from the larger node to the smaller. Each iteration redirects a node's minimum edge
    to its target's minimum neighbor (pointer jumping), which halves path depth, and rewires its other edges
    to connect the nodes its targets point to. The edge count never grows, no task collects a node's
    adjacency list, and the loop converges when every component is a star. Each iteration is materialized,
    so losing an executor costs at most one iteration.
    """
    edges = materialize(
        _deduplicate_edges(input_edges, col("node"), col("other"), lit(True))
    )
    while not edges.filter("moved").isEmpty():
        min_neighbors = materialize(
            edges.groupBy("node").agg(F.min("target").alias("lowest"))
        )
        joined = skew_join(edges, min_neighbors, "node")
        joined = skew_join(
            joined,
            min_neighbors.toDF("target", "ahead"),
            "target",
            "left",
            origin=edges,
        )
        is_min_edge = col("target") == col("lowest")
        src = when(is_min_edge, col("node")).otherwise(col("lowest"))
        dst = coalesce("ahead", "target")
        edges = materialize(
            _deduplicate_edges(
                joined, src, dst, ~is_min_edge | col("ahead").isNotNull()
            )
        )
    return edges.select("node", col("target").alias("root"))


def _deduplicate_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("target")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )
