"""Connected components, computed in memory for a bounded graph or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stocktide.workspace import materialize


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's minimum id, given undirected edges (``src``, ``dst``)."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``id`` and ``root``, return each ``id`` with its component's minimum id as ``root``.

    The root of a component has no output row. Each iteration takes a node's minimum neighbour as its parent,
    applies pointer jumping to the parent edge, and moves the node's other edges to the parent. Paths shrink
    geometrically and the edge count never grows. Each iteration is materialized, so losing an executor costs
    at most one iteration.
    """
    max_id = greatest("id", "root").alias("id")
    min_id = least("id", "root").alias("root")
    edges = materialize(
        edges.select(max_id, min_id).where(col("id") != col("root")), "links"
    )
    while True:
        parents = materialize(
            edges.groupBy("id").agg(F.min("root").alias("parent")), "lowest"
        )
        edges_with_parents = edges.join(parents, "id").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("id")).otherwise(col("parent")).alias("id"),
            coalesce("beyond", "root").alias("root"),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        )
        distinct_edges = (
            updated_edges.where(col("id") != col("root"))
            .groupBy(max_id, min_id)
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(distinct_edges, "links")
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
