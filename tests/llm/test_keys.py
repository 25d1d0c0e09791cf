"""Joins to wide rows return the same result under all three strategies and shuffle few rows."""

import re

import pytest
from pyspark.sql.functions import col, count_if, when

from starfold.llm import bloom, keys, queries
from starfold.llm.keys import KeySet, LookupTable, join_lookup
from starfold.plans.staging import materialize
from tests.llm.corpus import make_dataframe, edge_case_rows, collect_results
from tests.support import assert_same_rows, get_executed_plan, collect_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def each_plan(request, monkeypatch, configure):
    configure(NO_BROADCASTS)
    if request.param != "broadcast":
        monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(bloom, "CAPACITY", -1)


@pytest.mark.parametrize("wanted", [[], [None, 9004, 9004, 7, 123_456]])
def test_key_set_splits_rows_by_membership(spark, each_plan, wanted):
    rows = [*edge_case_rows("text"), *((key, "text") for key in range(300))]
    key_set = KeySet(spark.createDataFrame([(key,) for key in wanted], "narrower int"))
    docs = make_dataframe(spark, rows)
    matched_df = key_set.keep(docs, col("doc_id"))
    unmatched_df = key_set.drop(docs, col("doc_id"))
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert_same_rows(
        collect_results(matched_df, "doc_id", "text"),
        [r for r in rows if r[0] in wanted],
    )
    assert_same_rows(
        collect_results(unmatched_df, "doc_id", "text"),
        [r for r in rows if r[0] not in wanted],
    )


def test_lookup_table_overwrites_columns_with_same_name(spark, each_plan):
    text_by_key = {None: "no id", 2: "two"}
    lookup = LookupTable(
        spark.createDataFrame(list(text_by_key.items()), "key long, text string")
    )
    ids = [None, 2, 2, *range(10, 40)]
    joined_df = lookup.attach_to(
        make_dataframe(spark, ((key, "old") for key in ids)), col("doc_id")
    )
    assert_same_rows(
        collect_results(joined_df, "doc_id", "text"),
        [(key, text_by_key.get(key)) for key in ids],
    )


@pytest.mark.parametrize(
    ("max_blocks", "false_share"), [(bloom.MAX_BLOCKS, 0.01), (200, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_blocks, false_share
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    num_members, num_non_members = 50_000, 200_000
    bloom_filter = bloom.BloomFilter(spark.range(num_members), num_members)
    candidates_df, rejected_df = bloom_filter.split(
        spark.range(num_members + num_non_members), col("id")
    )
    is_member = col("id") < num_members
    true_positives, false_positives = candidates_df.select(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == num_members
    assert false_positives < false_share * num_non_members
    assert rejected_df.count() == num_non_members - false_positives
    assert "hashpartitioning" not in get_executed_plan(candidates_df)


def test_join_lookup_splits_skewed_key_across_tasks(spark, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCASTS | {f"spark.sql.adaptive.{name}": "20k" for name in size_settings}
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_key = when(col("id") % 3 > 0, col("id"))
    df = materialize(
        spark.range(60_000, numPartitions=8).select(skewed_key.alias("key"), "id")
    )
    joined_df = join_lookup(df, col("key"), df.groupBy("key").count())
    assert re.search(
        r"Join\(skew=true\)",
        get_executed_plan(joined_df.groupBy("key").max("count", "id")),
    )


@pytest.mark.parametrize(
    "run",
    [
        queries.secret_spans,
        queries.benchmark_overlap,
        queries.exact_copy_groups,
        queries.near_copy_components,
    ],
)
def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch, configure, run
):
    expected = collect_rows(run(spark, sample_dir))
    configure(NO_BROADCASTS)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(run(spark, sample_dir), expected)
