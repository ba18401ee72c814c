"""Compute connected components by contracting a graph until each component is a star.

Alternates the two steps from Kiveris et al., "Connected Components in MapReduce and Beyond".
The large-star step is a join, which Spark splits to handle skew when many edges share a hub. The
small-star step is extended to a union-find over all edges in a task, which saves most iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.llm.batches import Batches, coalesce_batches, find_roots, rebatch_by_group
from inkprint.operators.relational import salted_join
from inkprint.session import checkpoint_reliably

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, hub long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges that link each non-root ``node`` to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        parents = find_roots(parents)
        edges = parents[edges]
    is_leaf = nodes[parents] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "hub": nodes[parents[is_leaf]]})


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``hub``, the smallest node in its component. Hubs get no row.

    ``edges_df`` holds the endpoints of each edge in ``node`` and ``hub``, in either order.
    """

    def contract(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, links_per_task):
            yield build_star_edges(batch["node"].to_numpy(), batch["hub"].to_numpy())

    def contract_by_node(batches: Batches) -> Batches:
        return contract(rebatch_by_group(batches, "node", links_per_task))

    edges_df = checkpoint_reliably(edges_df)
    n_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    edges_df = checkpoint_reliably(
        edges_df.coalesce(n_partitions).mapInArrow(contract, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy("node").agg(F.min("hub")).toDF("hub", "above")
        relinked_df = salted_join(edges_df, parents_df, "hub", spread_by=["node"])
        relinked_df = relinked_df.select(
            "node", F.ifnull("above", "hub").alias("hub")
        ).distinct()
        sorted_df = relinked_df.repartition(n_partitions, "node").sortWithinPartitions(
            "node"
        )
        edges_df = checkpoint_reliably(
            sorted_df.mapInArrow(contract_by_node, EDGE_SCHEMA)
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a hub appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("hub", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return (
        degrees_df.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).count() == 0
    )
