"""Tests for the shared plan helpers on skewed data, where one key holds most rows."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from starfold.operators.quality import validate_rows
from starfold.plans import joins, ordering
from starfold.plans.ranking import mark_first, top_per_group
from starfold.schema import USERS
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.fixture
def rows():
    rng = random.Random(1)
    return [
        (rng.choice([5] * 8 + [None, 1, 2, 9]), rng.randrange(300) / 4)
        for _ in range(1500)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "key long, value double")


def get_max_partition_share(df, column):
    sizes = [size for _, size in df.groupBy(column).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 13])
def test_ordinals_are_independent_of_partitioning(frame, rows, partitions):
    numbered, total = ordering.with_ordinal(
        frame.repartition(partitions), ["key", "value"]
    )
    assert total == len(rows)
    assert_same_rows(
        numbered, [(*row, n) for n, row in enumerate(sorted(rows, key=nulls_last))]
    )


def test_identical_rows_are_sorted_across_multiple_tasks(spark):
    duplicates = spark.range(0, 8000, numPartitions=16).select(
        (col("id") * 0).alias("same")
    )
    assert (
        get_max_partition_share(
            ordering.sort_into_slices(duplicates, ["same"]), ordering.SLICE
        )
        < 0.3
    )


@pytest.fixture(params=[10**6, 200, 1], ids=["none hot", "one hot", "most hot"])
def group_limit(request, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", request.param)


def test_running_sums_accumulate_across_partitions(frame, rows, group_limit):
    sums, counts, expected = Counter(), Counter(), []
    for key, value in sorted(rows, key=nulls_last):
        sums[key] += value
        counts[key] += 1
        expected.append((key, counts[key], sums[key]))
    sum_exprs = {"n": lit(1), "total": col("value")}
    running_sums = ordering.with_running_sums(frame, ["key"], ["value"], sum_exprs)
    assert_same_rows(running_sums["key", "n", "total"], expected)


def test_hot_key_is_summed_across_multiple_tasks(frame, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 200)
    running_sums = ordering.with_running_sums(frame, ["key"], ["value"], {"n": lit(1)})
    result = running_sums.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in result if row.key == 5}) > 3


def test_medians_are_exact(spark, rows, group_limit):
    rows += [
        (20, 1.0),
        (21, 1.0),
        (21, 2.0),
        (22, 1.0),
        (22, 1.0),
        (22, 4.0),
        (22, 4.0),
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = spark.createDataFrame(
        [*rows, (20, None), (23, None)], "key long, value double"
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(ordering.exact_medians(df, ["key"], "value", "median"), expected)


def test_mark_first_flags_one_row_per_group_without_partition_skew(spark):
    skewed_df = spark.range(0, 8000, numPartitions=32).withColumn(
        "key", least("id", lit(3))
    )
    marked = mark_first(skewed_df, ["key"], ["id"], "first").withColumn(
        "task", spark_partition_id()
    )
    result = marked.collect()
    assert sorted(row.id for row in result if row.first) == [0, 1, 2, 3]
    assert (
        len(result) == 8000 and max(Counter(row.task for row in result).values()) < 3000
    )


def test_unskewed_keys_are_validated_with_one_hash_shuffle(spark):
    users = spark.range(5000).select(
        (col("id") % 4000).alias("userid"), lit("x").alias("name")
    )
    validated = validate_rows(users, USERS, {}, now=0)
    assert get_executed_plan(validated).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        validated.groupBy("verdict").count(), [("kept", 4000), ("duplicate_key", 1000)]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(frame):
    plan = get_executed_plan(top_per_group(frame, ["key"], ["value"], 3))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 3, Partial"
    )


def test_top_per_group_handles_limit_above_pushdown_threshold(frame, configure):
    expected = top_per_group(frame, ["key"], ["value"], 30).collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert_same_rows(top_per_group(frame, ["key"], ["value"], 30), expected)


def test_salted_join_distributes_key_skewed_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    left = spark.range(100).select(
        least("id", lit(5)).alias("key"), col("id").alias("a")
    )
    right = left.withColumnRenamed("a", "b").filter("b > 2")
    joined = joins.salted_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    rows_per_task = Counter(
        row.task for row in joined.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(0, 40_000, numPartitions=16).withColumn(
        "key", least("id", lit(2000))
    )
    joined = joins.lookup_join(facts, facts.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.sum("id"), F.sum("count"))
    )
