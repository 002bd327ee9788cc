"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node in ``edges_df`` (node, other) to its ``root``, the smallest node in its component.

    Each iteration hooks a node's smaller neighbours to the smallest of them, then applies one pointer-jumping step to
    every edge. Components converge to stars in a logarithmic number of iterations. Neighbours are aggregated with
    ``min`` rather than collected, and the joins are plain equi-joins so that AQE can split skewed partitions at
    high-degree nodes.
    """
    edges_df = edges_df.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    while True:
        min_neighbours_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        hooked_df = edges_df.join(min_neighbours_df, "node").selectExpr(
            "IF(root = lowest, node, root) AS node",
            "lowest AS root",
            "root != lowest AS moved",
        )
        shortcut_df = hooked_df.join(
            min_neighbours_df.withColumnRenamed("node", "root"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(lowest, root) AS root",
            "moved OR lowest IS NOT NULL AS moved",
        )
        result_df = materialize(
            shortcut_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        edges_df = result_df.drop("moved")
        if not result_df.agg(F.max("moved")).first()[0]:
            return edges_df
