from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from starfold.llm import queries
from starfold.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import make_dataframe, edge_case_rows, read_rows, collect_results
from tests.support import assert_same_rows, collect_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    loads = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(loads[s])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


def test_assignments_match_sequential_hash_ring_traversal(spark, many_tasks):
    keys_df = spark.range(3003).select(
        col("id").alias("doc_id"), xxhash64("id").alias("point")
    )
    ring_points, node_shards = build_hash_ring(7, 3)
    loads, expected = Counter(), []
    for key, point in sorted(collect_rows(keys_df), key=lambda row: row[1]):
        node = bisect_left(ring_points, point)
        while loads[shard := int(node_shards[node % 21])] == 429:
            node += 1
        expected.append((key, point, shard, loads[shard]))
        loads[shard] += 1
    assert_same_rows(assign_shards(keys_df, 7, virtual_nodes=3), expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.07), (0.25, 0.03)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(80_000).toDF("doc_id")
    sharded_dfs = (
        assign_shards(keys_df, num_shards, slack=slack) for num_shards in (40, 41)
    )
    before, after = (dict(collect_rows(df.drop("slot"))) for df in sharded_dfs)
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)
    assert max(Counter(before.values()).values()) <= 2000 * (1 + slack)


@pytest.mark.parametrize("shards", [1, 4, 500])
def test_edge_cases_and_hot_key_are_balanced_regardless_of_partitioning(spark, shards):
    docs = make_dataframe(
        spark, [*edge_case_rows("twice"), *((7, str(n)) for n in range(200))]
    )
    assignments, repartitioned_assignments = (
        collect_results(assign_shards(df, shards), "doc_id", "text", "shard", "slot")
        for df in (docs, docs.repartition(5).withColumn("shard", lit("stale")))
    )
    assert_balanced_and_contiguous([row[2:] for row in assignments], shards)
    assert_same_rows(assignments, repartitioned_assignments)


def test_written_shards_are_in_slot_order(spark, many_tasks, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


@pytest.mark.parametrize(
    "options", [{"shards": 0}, {"shards": 10**6}, {"shards": 2, "slack": -1}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_dataframe(spark, []), **options)


def test_ring_shards_on_sample_documents(spark, sample_dir):
    assignments = collect_rows(queries.ring_shards(spark, sample_dir))
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in read_rows(sample_dir)]
    expected = [
        (doc_id, len(payload) + 16, crc32(payload), "rows")
        for doc_id, payload in encoded_rows
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    assert_balanced_and_contiguous(
        [row[4:6] for row in assignments], queries.NUM_SHARDS
    )
