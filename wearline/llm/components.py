"""Connected components of a graph whose edges point from a ``node`` to a smaller ``parent``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from wearline.workspace import materialize


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's local edges so each non-root node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.r_[left, right], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    Each iteration hooks a node onto its smallest parent and shortcuts to its grandparent. Its other edges are
    relinked to the parents of both endpoints (Liu and Tarjan, 2019). The edge count never grows, and path lengths
    halve on each iteration. Both sides of each join are materialized so that adaptive query execution can split
    the skewed partitions of a very large component.
    """
    edges_df = materialize(edges_df.distinct().withColumn("moved", lit(True)), "edges")
    while not edges_df.filter("moved").isEmpty():
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("hook")), "hooks"
        )
        grandparents_df = min_parents_df.selectExpr("node AS parent", "hook AS above")
        relinked_df = (
            edges_df.join(min_parents_df, "node")
            .join(grandparents_df, "parent", "left")
            .selectExpr(
                "if(parent = hook, node, hook) AS one",
                "coalesce(above, parent) AS other",
                "parent != hook OR above IS NOT NULL AS moved",
            )
        )
        deduplicated_df = (
            relinked_df.filter("one != other")
            .groupBy(
                greatest("one", "other").alias("node"),
                least("one", "other").alias("parent"),
            )
            .agg(F.max("moved").alias("moved"))
        )
        edges_df = materialize(deduplicated_df, "edges")
    return edges_df.selectExpr("node", "parent AS root")
