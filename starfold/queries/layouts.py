"""Build, append to and query partitioned layouts of the ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from starfold.jobs import ratings
from starfold.jobs.exports import export_table
from starfold.jobs.layouts import repartition_range_layout
from starfold.jobs.ratings import VALUES, layout_name
from starfold.operators.partitioning import (
    PART_ID,
    EqualRanges,
    RoundRobin,
    PartitionScheme,
)
from starfold.plans.joins import union_labelled
from starfold.plans.staging import scratch_folder
from starfold.queries.common import (
    HAS_IDS,
    NUMBERED_RATINGS,
    PARTITIONS,
    RANGE_PARTITION_INDEX,
    USABLE_REQUESTS,
    IS_VALID_RATING,
    create_partitioned_database,
)
from starfold.queries.loading import LOAD_RATINGS_SQL, PLAIN_RATING
from starfold.sources.database import Database
from starfold.sources.tables import read_table, table_path

RANGES = EqualRanges(PARTITIONS)
ROUND_ROBIN = RoundRobin(PARTITIONS)

# Rating bounds for the range query and the rating value for the point query.
LOW, HIGH, POINT = 1.5, 3.5, 4.5

# Ratings from before this cutoff, 2020-01-01 UTC, are archived.
ARCHIVE_BEFORE = 1_577_836_800


def _create_database_with_inserts(
    spark: SparkSession, data_dir: str, *schemes: PartitionScheme
) -> Database:
    database = create_partitioned_database(spark, data_dir, *schemes)
    with database.change() as transaction:
        ratings.insert_requests(
            transaction, read_table(spark, data_dir, "rating_inserts")
        )
    return database


def _load_and_insert(spark: SparkSession, data_dir: str, job: Callable) -> DataFrame:
    input_path = table_path(data_dir, "rating_lines")
    output_dir = scratch_folder(spark, "database")
    requests = read_table(spark, data_dir, "rating_inserts")
    return job(spark, input_path, output_dir, PARTITIONS, requests).select(
        when(col("insert_id").isNull(), "file").otherwise("insert").alias("origin"),
        coalesce("insert_id", "line_no").alias("seq"),
        *VALUES,
        PART_ID,
    )


def _both_layouts_sql(numbered_ratings: str, condition: str) -> str:
    return f"""
    SELECT 'RangeRatingsPart' || {RANGE_PARTITION_INDEX} AS tablename, userid, movieid, rating
    FROM {numbered_ratings} WHERE {condition}
    UNION ALL
    SELECT 'RoundRobinRatingsPart' || (ordinal % 5), userid, movieid, rating
    FROM {numbered_ratings} WHERE {condition}"""


_NUMBERED_REQUESTS = f"""(
    SELECT *, (SELECT count(*) FROM ratings) + row_number() OVER (ORDER BY insert_id) - 1 AS ordinal
    FROM {USABLE_REQUESTS})"""
_FILE_AND_REQUESTS = f"""(
    SELECT 'file' AS origin, line_no AS seq, userid, movieid, rating FROM ({LOAD_RATINGS_SQL})
    UNION ALL SELECT 'insert', insert_id, userid, movieid, rating FROM {USABLE_REQUESTS})"""


def range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings to five equal-width range partitions by rating value."""
    layout = create_partitioned_database(spark, data_dir, RANGES).read(
        layout_name(RANGES)
    )
    return layout.select(*VALUES, PART_ID)


RANGE_PARTITION_SQL = f"""
SELECT userid, movieid, rating, {RANGE_PARTITION_INDEX} AS part_id FROM ratings WHERE {IS_VALID_RATING}
"""


def round_robin_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings to five evenly sized round-robin partitions."""
    layout = create_partitioned_database(spark, data_dir, ROUND_ROBIN).read(
        layout_name(ROUND_ROBIN)
    )
    return layout.select(col("turn").alias("ordinal"), *VALUES, PART_ID)


ROUND_ROBIN_PARTITION_SQL = f"""
SELECT ordinal, userid, movieid, rating, (ordinal % 5)::INT AS part_id FROM {NUMBERED_RATINGS}
"""


def range_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests to the range layout and return the new rows with partition ids."""
    layout = _create_database_with_inserts(spark, data_dir, RANGES).read(
        layout_name(RANGES)
    )
    return layout.filter(col("insert_id").isNotNull()).select(
        "insert_id", *VALUES, PART_ID
    )


RANGE_INSERT_SQL = f"""
SELECT insert_id, userid, movieid, rating, {RANGE_PARTITION_INDEX} AS part_id FROM {USABLE_REQUESTS}
"""


def round_robin_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests to the round-robin layout and return the new rows with partition ids."""
    layout = _create_database_with_inserts(spark, data_dir, ROUND_ROBIN).read(
        layout_name(ROUND_ROBIN)
    )
    return layout.filter(col("insert_id").isNotNull()).select(
        "insert_id", *VALUES, PART_ID
    )


ROUND_ROBIN_INSERT_SQL = f"""
SELECT insert_id, userid, movieid, rating, (ordinal % 5)::INT AS part_id FROM {_NUMBERED_REQUESTS}
"""


def range_load_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file into five range partitions, verify them, and insert requests."""
    return _load_and_insert(spark, data_dir, ratings.load_into_ranges)


RANGE_LOAD_AND_INSERT_SQL = f"""
SELECT *, {RANGE_PARTITION_INDEX} AS part_id FROM {_FILE_AND_REQUESTS} WHERE {IS_VALID_RATING}
"""


def round_robin_load_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file into five round-robin partitions, verify them, and insert requests."""
    return _load_and_insert(spark, data_dir, ratings.load_round_robin)


ROUND_ROBIN_LOAD_AND_INSERT_SQL = f"""
SELECT *, ((row_number() OVER (ORDER BY origin, seq) - 1) % 5)::INT AS part_id
FROM {_FILE_AND_REQUESTS}
"""


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bounds, row count and next insert target for each partition of both layouts."""
    return ratings.summarize_layouts(
        create_partitioned_database(spark, data_dir, RANGES, ROUND_ROBIN)
    )


PARTITION_SUMMARY_SQL = f"""
SELECT 'range' AS layout, p::INT AS part_id, p::DOUBLE AS min_rating, (p + 1)::DOUBLE AS max_rating,
       (SELECT count(*) FROM ({RANGE_PARTITION_SQL}) r WHERE r.part_id = p) AS row_count,
       NULL::INT AS next_insert
FROM range(5) parts(p)
UNION ALL
SELECT 'round_robin', p::INT, NULL, NULL, (n + 4 - p) // 5, (n % 5)::INT
FROM range(5) parts(p), (SELECT count(*) AS n FROM ratings)
"""


def range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and export the ratings from 1.5 to 3.5 in both layouts, labelled by partition."""
    database = create_partitioned_database(spark, data_dir, RANGES, ROUND_ROBIN)
    matches = ratings.query_range(database, LOW, HIGH)
    export_table(matches, scratch_folder(spark, "export"))
    return matches


RANGE_QUERY_SQL = _both_layouts_sql(
    NUMBERED_RATINGS, f"rating BETWEEN {LOW} AND {HIGH}"
)


def point_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests to both layouts, then find and export the ratings of exactly 4.5."""
    database = _create_database_with_inserts(spark, data_dir, RANGES, ROUND_ROBIN)
    matches = ratings.query_point(database, POINT)
    export_table(matches, scratch_folder(spark, "export"))
    return matches


POINT_QUERY_SQL = _both_layouts_sql(
    f"({NUMBERED_RATINGS} UNION ALL BY NAME {_NUMBERED_REQUESTS})", f"rating = {POINT}"
)


def partition_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and partition the ratings file, then export the results of a range and a point query."""
    input_path = table_path(data_dir, "rating_lines")
    output_dir = scratch_folder(spark, "database")
    exports = ratings.load_query_and_export(
        spark, input_path, output_dir, PARTITIONS, LOW, HIGH, POINT
    )
    return union_labelled(exports, "out_name")


PARTITION_QUERY_EXPORT_SQL = f"""
WITH loaded AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS ordinal FROM ({LOAD_RATINGS_SQL}))
SELECT if(rating = {POINT}, 'PointQueryOut', 'RangeQueryOut') AS out_name,
       concat_ws(',', tablename, userid, movieid, {PLAIN_RATING}) AS line
FROM ({_both_layouts_sql("loaded", f"rating BETWEEN {LOW} AND {HIGH} OR rating = {POINT}")})
"""


def range_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition a stored layout from nine rating ranges to six, and report how its rows moved."""
    old_scheme = EqualRanges(9)
    new_scheme = EqualRanges(6)
    with create_partitioned_database(
        spark, data_dir, old_scheme
    ).change() as transaction:
        return repartition_range_layout(
            transaction, layout_name(old_scheme), new_scheme
        )


RANGE_RELAYOUT_SQL = f"""
SELECT list_filter(range(9), lambda p: rating * 9 <= 5 * (p + 1))[1]::INT AS old_part,
       list_filter(range(6), lambda p: rating * 6 <= 5 * (p + 1))[1]::INT AS new_part,
       count(*) AS row_count, min(rating) AS lowest, max(rating) AS highest
FROM ratings WHERE {IS_VALID_RATING} GROUP BY 1, 2
"""


def layout_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requests to both layouts and list null or duplicate keys within each partition."""
    return ratings.check_layout_keys(
        _create_database_with_inserts(spark, data_dir, RANGES, ROUND_ROBIN)
    )


LAYOUT_KEY_CHECK_SQL = f"""
WITH everything AS ({NUMBERED_RATINGS} UNION ALL BY NAME {_NUMBERED_REQUESTS})
SELECT layout, part_id, userid, movieid, if({HAS_IDS}, 'duplicate_key', 'null_key') AS problem,
       count(*) - count(insert_id) AS stored_rows, count(insert_id) AS new_rows
FROM (SELECT *, 'range' AS layout, {RANGE_PARTITION_INDEX} AS part_id FROM everything WHERE {IS_VALID_RATING}
      UNION ALL SELECT *, 'round_robin', (ordinal % 5)::INT FROM everything)
GROUP BY ALL HAVING count(*) > 1 OR problem = 'null_key'
"""


def archive_and_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the round-robin layout's pre-2020 ratings, then insert requests to rebalance it."""
    database = create_partitioned_database(spark, data_dir, ROUND_ROBIN)
    requests = read_table(spark, data_dir, "rating_inserts")
    ratings.archive_and_insert(database, ARCHIVE_BEFORE, "archive", requests)
    tables = {
        "archived": database.read("archive"),
        "kept": database.read(layout_name(ROUND_ROBIN)),
    }
    return union_labelled(tables, "origin").select(
        when(col("insert_id").isNull(), col("origin"))
        .otherwise("insert")
        .alias("origin"),
        coalesce("insert_id", "turn").alias("seq"),
        *VALUES,
        PART_ID,
    )


ARCHIVE_AND_REFILL_SQL = f"""
WITH dealt AS (
    SELECT if(ts >= 0 AND ts < {ARCHIVE_BEFORE}, 'archived', 'kept') AS origin, ordinal AS seq,
           userid, movieid, rating, (ordinal % 5)::INT AS part_id
    FROM {NUMBERED_RATINGS}),
requests AS (SELECT *, row_number() OVER (ORDER BY insert_id) AS turn FROM {USABLE_REQUESTS}),
sizes AS (
    SELECT p::INT AS part_id,
           (SELECT count(*) FROM dealt WHERE dealt.part_id = p AND origin = 'kept') AS size
    FROM range(5) parts(p)),
free_slots AS (
    SELECT part_id, row_number() OVER (ORDER BY size + requests.turn, part_id) AS turn
    FROM sizes, requests)
SELECT * FROM dealt
UNION ALL
SELECT 'insert', insert_id, userid, movieid, rating, part_id
FROM requests JOIN free_slots USING (turn)
"""
