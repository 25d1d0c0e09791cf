import math
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from starfold.errors import IntegrityError
from starfold.jobs import layouts, ratings
from starfold.operators.partitioning import (
    EqualRanges,
    LeastLoaded,
    ExplicitRanges,
    Placement,
    RoundRobin,
    count_partition_rows,
)
from starfold.queries.common import store_partitioned
from starfold.schema import RATING_REQUESTS, RATINGS
from starfold.sources.database import Change
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    inject_failure,
)

RATING_VALUES = [
    5,
    4.5,
    4,
    3.5,
    3,
    2.5,
    2,
    1.5,
    1,
    0.5,
    0,
    3.5,
    5,
    4,
    5,
    2.5,
    5,
    3.5,
    5,
    1.5,
]
SCHEMES = [EqualRanges(5), RoundRobin(5)]


@pytest.fixture
def ratings_file(tmp_path):
    lines = [
        f"1::{movieid}::{rating}::1000"
        for movieid, rating in enumerate(RATING_VALUES, start=1)
    ]
    path = tmp_path / "ratings.dat"
    path.write_text("\n".join([*lines[:3], "userid::movieid::rating::ts", *lines[3:]]))
    return str(path)


@pytest.fixture
def stored(database, ratings_file):
    with database.change() as txn:
        ratings.load_base_table(txn, ratings_file)
        ratings.partition_base_table(txn, SCHEMES, ["line_no"])
    return database


def insert(database, ratings_by_id):
    arrival_time = datetime(2024, 1, 1)
    rows = [
        (insert_id, 100, 1, rating, 0, True, arrival_time)
        for insert_id, rating in ratings_by_id.items()
    ]
    with database.change() as txn:
        ratings.insert_requests(
            txn, database.spark.createDataFrame(rows * 2, RATING_REQUESTS)
        )


def get_inserted_partition_ids(database, layout):
    return dict(
        database.read(layout)
        .dropna(subset="insert_id")["insert_id", "part_id"]
        .collect()
    )


def test_file_is_loaded_into_range_and_round_robin_partitions(stored):
    assert_same_rows(
        stored.read("ratings_quarantine"), [(4, "userid::movieid::rating::ts")]
    )
    assert count_partition_rows(stored.read("ratings_range"), 5) == [3, 3, 3, 5, 6]
    first_partition = layouts.read_partition(stored, "ratings_round_robin", 0)
    assert_same_rows(first_partition.select("movieid"), [(1,), (6,), (11,), (16,)])
    properties = stored.properties("ratings_range")
    assert (properties["partitions"], properties["bounds"]) == (
        5,
        [[i, i + 1] for i in range(5)],
    )


def test_strict_load_of_malformed_file_writes_nothing(spark, ratings_file, tmp_path):
    with pytest.raises(IntegrityError, match="line 4"):
        ratings.load_ratings(spark, ratings_file, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("partitions", [0, -1, 2.5, True, "5", None])
def test_invalid_partition_count_writes_nothing(
    spark, ratings_file, tmp_path, partitions
):
    with pytest.raises(ValueError):
        RoundRobin(partitions)
    with pytest.raises(ValueError):
        output = str(tmp_path / "out")
        ratings.load_query_and_export(spark, ratings_file, output, partitions, 1, 2, 3)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("partitions", [1, 3, 6, 7, 9, 61])
def test_range_partitioning_matches_exact_arithmetic(spark, partitions):
    valid_ratings = [step / 2 for step in range(11)]
    df = spark.createDataFrame(
        zip([*valid_ratings, None, math.nan, -0.1, 5.1]), "rating double"
    )
    expected = [
        (rating, max(math.ceil(Fraction(rating) * partitions / 5) - 1, 0))
        for rating in valid_ratings
    ]
    assert_same_rows(EqualRanges(partitions).place(df).rows, expected)


def test_value_on_duplicate_bound_is_assigned_to_lowest_partition(spark):
    assigned = ExplicitRanges("id", 1, [2, 2, 2, 4]).place(spark.range(6)).rows
    assert_same_rows(assigned, [(1, 0), (2, 0), (3, 3), (4, 3)])


@given(
    sizes=st.lists(st.integers(0, 12), min_size=1, max_size=7), count=st.integers(0, 40)
)
@example(sizes=[10**12, 0, 10**12 + 1], count=5)
def test_least_loaded_batch_matches_sequential_inserts(spark, sizes, count):
    assigned, updated_scheme = LeastLoaded(sizes).place(spark.range(count), ["id"])
    sizes, expected = list(sizes), []
    for row_id in range(count):
        expected.append((row_id, sizes.index(min(sizes))))
        sizes[expected[-1][1]] += 1
    assert_same_rows(assigned, expected)
    assert updated_scheme.sizes == sizes


def test_inserts_apply_once_per_layout_across_batches_and_failures(stored):
    with stored.change() as txn:
        skewed_df = txn.read("ratings").withColumn(
            "part_id", (col("movieid") > 1).cast("int")
        )
        ratings.import_skewed_layout(txn, skewed_df, 3)
    insert(stored, {1: 3.0, 2: 0.0, 3: 5.5, 4: None})
    with inject_failure(Change, "publish"), pytest.raises(InterruptedError):
        insert(stored, {2: 0.0, 5: 5.0})
    insert(stored, {2: 0.0, 5: 5.0})
    assert stored.read("ratings").count() == 23
    assert get_inserted_partition_ids(stored, "ratings_range") == {1: 2, 2: 0, 5: 4}
    assert get_inserted_partition_ids(stored, "ratings_round_robin") == {
        1: 0,
        2: 1,
        5: 2,
    }
    assert get_inserted_partition_ids(stored, "ratings_least_loaded") == {
        1: 2,
        2: 0,
        5: 2,
    }
    assert stored.properties("ratings_round_robin")["next_insert"] == 3


def test_single_inserts_continue_round_robin_sequence(stored):
    for movieid, rating in enumerate([3, 0]):
        with stored.change() as txn:
            ratings.insert_rating(txn, 100, movieid, rating, now=0)
    result = ratings.query_range(stored, 0, 5).filter("userid = 100")
    expected = [
        ("RangeRatingsPart2", 100, 0, 3.0),
        ("RangeRatingsPart0", 100, 1, 0.0),
        ("RoundRobinRatingsPart0", 100, 0, 3.0),
        ("RoundRobinRatingsPart1", 100, 1, 0.0),
    ]
    assert_same_rows(result, expected)


def test_duplicate_key_rolls_back_inserts_and_layout_builds(spark, stored):
    insert(stored, {1: 3.0})

    def insert_with_key_check(insert_id, rating):
        request = [(insert_id, 100, 1, rating, 0, True, datetime(2024, 1, 1))]
        with stored.change() as txn:
            df = spark.createDataFrame(request, RATING_REQUESTS)
            ratings.insert_requests(txn, df, check_keys=True)

    with pytest.raises(IntegrityError, match="duplicate_key"):
        insert_with_key_check(2, 2.5)
    insert_with_key_check(3, 5.0)
    with pytest.raises(IntegrityError, match="duplicate_key"), stored.change() as txn:
        ratings.partition_base_table(txn, [EqualRanges(1)], (), check_keys=True)
    assert get_inserted_partition_ids(stored, "ratings_range") == {1: 2, 3: 4}
    assert stored.read("ratings").count() == 22


def test_archive_and_insert_is_idempotent(spark, database):
    existing_rows = [
        (1, movieid, 3.0, 10 if movieid % 2 else 500) for movieid in range(6)
    ]
    with database.change() as txn:
        schemes = [RoundRobin(2), EqualRanges(2)]
        store_partitioned(
            txn, spark.createDataFrame(existing_rows, RATINGS.schema), schemes
        )
    new_rows = [(n, 2, n, 1.0, 900, True, datetime(2024, 1, 1)) for n in range(4)]
    requests = spark.createDataFrame(new_rows, RATING_REQUESTS)
    for _ in range(2):
        ratings.archive_and_insert(database, 100, "old", requests)
    assert_same_rows(
        database.read("old")["movieid", "part_id"], [(1, 1), (3, 1), (5, 1)]
    )
    assert get_inserted_partition_ids(database, "ratings_round_robin") == {
        0: 1,
        1: 1,
        2: 1,
        3: 0,
    }
    assert (
        database.read("ratings").count() == database.read("ratings_range").count() == 7
    )
    assert layouts.load_scheme(database, "ratings_round_robin") == LeastLoaded([4, 3])


def test_reload_drops_layouts_and_inserted_rows(spark, stored, ratings_file):
    insert(stored, {1: 3.0})
    assert ratings.load_ratings(spark, ratings_file, stored.root).count() == 20
    assert stored.table_names() == ["ratings", "ratings_quarantine"]


@pytest.mark.parametrize(
    ("low", "high"),
    [(1.5, 3.5), (1, 2), (3, 3), (4, 2), (-9, 0), (5, math.inf), (6, 7)],
)
def test_range_query_returns_each_match_once_per_layout(stored, low, high):
    result = ratings.query_range(stored, low, high).select("rating")
    assert_same_rows(
        result,
        [(float(rating),) for rating in RATING_VALUES * 2 if low <= rating <= high],
    )


def test_range_query_prunes_partitions(stored):
    scan = layouts.read_range(stored, "ratings_range", "rating", 1.5, 3)
    filters = get_executed_plan(scan).split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 1)" in filters and "<= 2)" in filters


def test_query_results_are_exported_without_storing_base_table(
    spark, database, ratings_file
):
    for _ in range(2):
        lines = ratings.load_query_and_export(
            spark, ratings_file, database.root, 5, 4, 4.2, 4.5
        )
    assert "ratings" not in database
    expected = ["RangeRatingsPart4,1,2,4.5", "RoundRobinRatingsPart1,1,2,4.5"]
    assert_same_rows(spark.read.text(f"{database.root}/PointQueryOut"), zip(expected))
    assert collect_rows(lines["RangeQueryOut"]).count(("RangeRatingsPart3,1,3,4",)) == 1


def test_repartitioning_matches_full_rebuild(stored):
    with stored.change() as txn:
        layouts.repartition_range_layout(txn, "ratings_range", EqualRanges(2))
        with pytest.raises(ValueError):
            layouts.repartition_range_layout(
                txn, "ratings_range", EqualRanges(2, high=4)
            )
    expected = EqualRanges(2).place(stored.read("ratings")).rows
    assert_same_rows(stored.read("ratings_range").drop("insert_id"), expected)
    summary = layouts.summarize_partitions(stored, "ratings_range")
    assert_same_rows(summary, [(0, 0.0, 2.5, 8, None), (1, 2.5, 5.0, 12, None)])


@pytest.mark.parametrize(
    ("damage", "failing"),
    [
        ({}, set()),
        (
            {"movieid": "if(movieid = 13, 15, movieid)"},
            {"completeness", "disjointness", "reconstruction"},
        ),
        ({"part_id": "if(movieid = 13, 0, part_id)"}, {"placement"}),
        ({"part_id": "if(movieid = 13, 5, part_id)"}, {"placement", "partition_count"}),
    ],
)
def test_audit_detects_corruption_with_unchanged_row_count(stored, damage, failing):
    with stored.change() as txn:
        df = txn.read("ratings_range").withColumns(
            {k: expr(v) for k, v in damage.items()}
        )
        layouts.store_layout(txn, "ratings_range", Placement(df, SCHEMES[0]))
    assert ratings.audit_layouts(stored, SCHEMES, ["line_no"]).isEmpty() == (
        not failing
    )
    failed_checks = stored.read("ratings_checks").filter("NOT passed")[
        "layout", "check"
    ]
    assert_same_rows(failed_checks, [("range", check) for check in failing])
