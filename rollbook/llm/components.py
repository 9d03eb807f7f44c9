"""Connected components by distributed union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import join_aggregate
from rollbook.llm.steps import IntermediateStore

EDGE_SCHEMA = "id long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, store: IntermediateStore, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``links`` is a materialised edge table in which each ``id`` points to a smaller ``root``. Each iteration runs
    union-find within each partition, followed by one step of pointer jumping. Edges are hash-partitioned by ``id``
    rather than ``root`` to avoid skew, so a task holds about ``links_per_task`` edges regardless of component size.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    while True:
        partitioned_links = links.withColumn(
            "part", F.pmod(F.xxhash64("id"), num_partitions)
        )
        forest = store.save(
            partitioned_links.groupBy("part").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _all_point_to_roots(forest):
            return forest
        parents = forest.groupBy("id").agg(F.min("root")).toDF("root", "further")
        links = join_aggregate(forest, parents, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root")
        )


def union_find(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Compute the components of an in-memory edge list, in the ``(id, root)`` format of ``connected_components``."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    roots = nodes[parent]
    return pa.record_batch({"id": nodes[roots != nodes], "root": roots[roots != nodes]})


def _contract_edges(links: pa.Table) -> pa.Table:
    return pa.table(union_find(links["id"].to_numpy(), links["root"].to_numpy()))


def _all_point_to_roots(forest: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "id")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("mentions")
    )
    return nodes.where((F.col("points") == 1) & (F.col("mentions") > 1)).isEmpty()
