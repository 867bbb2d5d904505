"""Distributed connected components for graphs of any size, without collecting the graph to one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.operators.joins import skew_aware_join
from finclose.sources.workspace import Materializer

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    links: DataFrame, checkpoint: Materializer, links_per_task: int = 1_000_000
) -> DataFrame:
    """Given materialized ``(node, parent)`` edges, return each node with its component's smallest node as parent.

    Root nodes are omitted. In each iteration, tasks contract their partition of the edges into stars, then
    pointer jumping moves each node to its grandparent. A node's edges to smaller nodes are co-located in one
    task, but its edges from larger nodes are not, so the centre of a large star does not become a hot key.
    """
    task_count = math.ceil(links.count() / links_per_task)

    def contract_partitions(edges: DataFrame, *partition_cols: str) -> DataFrame:
        partitioned = edges.withColumn(
            "share", F.pmod(F.xxhash64(*partition_cols), F.lit(max(task_count, 1)))
        )
        return checkpoint(
            partitioned.groupBy("share").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )

    stars = contract_partitions(links, "node", "parent")
    while task_count > 1:
        parents = checkpoint(
            stars.groupBy("node").agg(
                F.min("parent").alias("lowest"), F.max("parent").alias("highest")
            )
        )
        grandparents = parents.select(F.col("node").alias("parent"), "lowest")
        joined = checkpoint(
            skew_aware_join(stars, grandparents, "parent", "node", "left")
        )
        if (
            joined.filter("lowest IS NOT NULL").isEmpty()
            and parents.filter("lowest < highest").isEmpty()
        ):
            return parents.select("node", F.col("lowest").alias("parent"))
        stars = contract_partitions(
            joined.select(
                "node", F.coalesce("lowest", "parent").alias("parent")
            ).distinct(),
            "node",
        )
    return stars


def local_connected_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, given one task's edges. Node ids are zero-based."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[local_connected_components(len(nodes), *np.split(node_indices, 2))]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)
