"""Consistent-hash sharding with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (SODA 2018).
Keys are processed in ring order and assigned to the first virtual node clockwise whose shard has
spare capacity. The assignment depends only on the key count of each arc between adjacent nodes, so
Spark sorts and counts the keys, the driver resolves overflow from the per-node counts, and each
row's rank determines its shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, to_json, xxhash64

from starfold.errors import require_positive_int
from starfold.llm.columns import unique_column_name, build_struct
from starfold.llm.keys import with_struct_fields
from starfold.plans.ordering import with_ordinal

# Cap the ring size: it is serialized to every task, and the driver collects one count per node.
MAX_RING_NODES = 2_000_000


def build_hash_ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of all virtual nodes and their shard IDs."""
    require_positive_int("shards", shards)
    require_positive_int("virtual_nodes", virtual_nodes)
    if shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(f"shards times virtual_nodes must not exceed {MAX_RING_NODES}")
    node_keys = (
        f"{shard}:{node}".encode()
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    node_hashes = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
        np.int64
    )
    sort_order = np.argsort(node_hashes, kind="stable")
    return node_hashes[sort_order], sort_order // virtual_nodes


def assign_shards(
    rows: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and a contiguous, zero-based ``slot`` within that shard.

    Total capacity is ``1 + slack`` times the row count, split evenly across shards. With no slack,
    shard sizes differ by at most one. More slack or more virtual nodes reduces overflow, so fewer
    keys are reassigned when shards or rows are added.

    The result is independent of input partitioning. Null is treated as a regular key. Rows with
    duplicate keys get distinct slots and overflow like any other rows once their shard is full.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    node_hashes, node_shards = build_hash_ring(shards, virtual_nodes)
    row_struct = build_struct(rows.drop("shard", "slot").columns)
    hashed_df = rows.select(
        row_struct.alias("row"),
        xxhash64(key_col).alias("point"),
        xxhash64(to_json(row_struct)).alias("tie"),
    )
    ranked_df, row_count = with_ordinal(hashed_df, ["point", "tie"], "rank")

    @arrow_udf("long")
    def find_arc_index(key_hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_hashes, key_hashes.to_numpy()))

    arc_counts = dict(ranked_df.groupBy(find_arc_index("point")).count().collect())
    base_capacity, remainder = divmod(row_count + math.ceil(row_count * slack), shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(shards)]
    ranges = np.array(
        list(_allocate_shard_ranges(arc_counts, node_shards.tolist(), capacities)),
        np.int64,
    ).reshape(-1, 3)

    @arrow_udf("shard int, slot long")
    def lookup_assignment(rank_array: pa.Array) -> pa.Array:
        ranks = rank_array.to_numpy()
        first_rank, shard, first_slot = ranges[
            np.searchsorted(ranges[:, 0], ranks, "right") - 1
        ].T
        fields = [shard.astype(np.int32), first_slot + ranks - first_rank]
        return pa.StructArray.from_arrays(fields, ["shard", "slot"])

    assignment_col = unique_column_name("place", rows)
    assigned_df = ranked_df.select(
        "row.*", lookup_assignment("rank").alias(assignment_col)
    )
    return with_struct_fields(assigned_df, col(assignment_col)).drop(assignment_col)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Reading a shard's files in name order yields rows in slot order. A large shard is written by
    multiple tasks.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _allocate_shard_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(first_rank, shard, first_slot)`` for each contiguous key range assigned to a shard."""
    loads = [0] * len(capacities)
    rank = node = 0
    for arc, remaining in sorted(arc_counts.items()):
        # Nodes skipped by earlier keys stay full, so there is no need to revisit them.
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield rank, shard, loads[shard]
                loads[shard] += allocated
                rank += allocated
                remaining -= allocated
            else:
                node += 1
