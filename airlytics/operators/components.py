"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration merges every node into the node with the lowest random
priority that it is known to be connected to, so the iteration count is logarithmic in graph size.
Each task first finds its local components, so an iteration can merge well beyond direct neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from airlytics.functions.tasks import runs_in_tasks
from airlytics.operators.joins import Lookup
from airlytics.storage.scratch import materialize, materialize_and_measure

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    Nodes are 64-bit integers, and each component is identified by one of its nodes. A task
    processes ``edges_per_task`` edges at a time, so an iteration starting with fewer is the last.
    """
    find_components = partial(_find_local_components, edges_per_task)
    mappings: list[DataFrame] = []
    for iteration in count():
        edges, metrics = materialize_and_measure(edges, edges=F.count("*"))
        num_partitions = metrics["edges"] // edges_per_task + 1
        priorities = [xxhash64(c, lit(iteration)).alias(f"{c}_priority") for c in "ab"]
        ranked_edges = edges.coalesce(num_partitions).select("a", "b", *priorities)
        local_roots = materialize(
            ranked_edges.mapInArrow(
                find_components, "node long, root long, priority long"
            )
        )
        if num_partitions == 1:
            break
        representatives = local_roots.groupBy("node").agg(
            min_by("root", "priority").alias("to")
        )
        mapping = Lookup(representatives, ["node"])
        mappings.append(mapping.table)
        contracted_edges = mapping.renamed(node="root", to="other").join(
            mapping.join(local_roots)
        )
        edges = (
            contracted_edges.filter(col("to") != col("other"))
            .select(least("to", "other").alias("a"), greatest("to", "other").alias("b"))
            .distinct()
        )

    # Propagate labels back through the contraction mappings, starting with the last and smallest.
    labels = local_roots.select("node", col("root").alias("component"))
    for mapping in reversed(mappings):
        joined_df = Lookup(labels.toDF("to", "component"), ["to"]).join(mapping)
        labels = joined_df.select(
            "node", coalesce("component", "to").alias("component")
        )
    return labels


@runs_in_tasks
def _find_local_components(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node in its component, within each chunk of edges."""
    while chunk := _take_rows(batches, limit):
        a, b, a_priority, b_priority = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[a_priority, b_priority][first_idx]
        priority_order = np.argsort(priorities)
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        roots = priority_order[min_connected_nodes(endpoints, len(nodes))]
        yield pa.record_batch(
            [nodes[priority_order], nodes[roots], priorities[roots]],
            ["node", "root", "priority"],
        )


def _take_rows(
    batches: Iterator[pa.RecordBatch], num_rows: int
) -> list[pa.RecordBatch]:
    """Consume batches until they total at least ``num_rows`` rows or the iterator is exhausted."""
    chunk = []
    while num_rows > 0 and (batch := next(batches, None)) is not None:
        chunk.append(batch)
        num_rows -= len(batch)
    return chunk


def min_connected_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node ID in the component of each node in ``0..num_nodes-1``.

    ``endpoints`` has shape ``(2, num_edges)``, with one column per edge.
    """
    parents = np.arange(num_nodes)
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        edge_roots = parents[endpoints]
        np.minimum.at(parents, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
