"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration assigns every node to the locally reachable node of lowest random priority, then contracts
the graph to those roots. The iteration count is logarithmic in component size, even for a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from starfold.plans.joins import lookup_join
from starfold.plans.staging import materialize

# Number of Arrow batches (10,000 edges each by default) that a task runs union-find on at a time.
BATCHES_IN_MEMORY = 200
# Coalesce small partitions up to this many edges, since larger partitions need fewer iterations.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node``, its ``component`` (lowest node id) and the component ``size``.

    ``edges`` has two columns of integer ids. Nodes without an edge to another node are excluded.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        roots = materialize(_choose_roots(edges, seed=len(contractions)))
        contractions.append(roots)
        source_relabelled = lookup_join(edges, roots, "node").select(
            col("other").alias("node"), "root"
        )
        edges = _normalize_edges(
            lookup_join(source_relabelled, roots.toDF("node", "other"), "node").drop(
                "node"
            )
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved = lookup_join(contraction, labels.toDF("root", "final"), "root")
        labels = resolved.select("node", coalesce("final", "root").alias("root"))
    summary = labels.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, summary, "root").drop("root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    oriented = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("other")
    )
    return materialize(oriented.filter(col("node") != col("other")).distinct())


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's lowest-priority ``root``. Edges are not shuffled, so hubs cause no skew."""
    batches_in_memory = BATCHES_IN_MEMORY

    def priority(column: str) -> Column:
        return xxhash64(column, lit(seed))

    # Closures are serialized by value, so executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_in_memory)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, first_indices, endpoints = np.unique(
                columns[:2], return_index=True, return_inverse=True
            )
            priority_order = np.argsort(np.concatenate(columns[2:])[first_indices])
            nodes = nodes[priority_order]
            endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    with_priorities = coalesced.select(
        "node", "other", priority("node"), priority("other")
    )
    candidate_roots = with_priorities.mapInArrow(
        find_local_roots, "node bigint, root bigint"
    )
    return candidate_roots.groupBy("node").agg(
        min_by("root", priority("root")).alias("root")
    )
