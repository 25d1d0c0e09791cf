"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfold.jobs.buckets import BUCKET_COLUMN
from starfold.jobs.ratings import VALUES, layout_name
from starfold.operators.partitioning import PART_ID, PartitionScheme
from starfold.queries.common import (
    ARRIVAL_TIME,
    FOOD_SEARCH,
    LINKS,
    MATCHES_SEARCH,
    MILES_FROM_SEARCH,
    NOW,
    IS_VALID_TIMESTAMP,
    USABLE_REQUESTS,
    IS_VALID_RATING,
    output_database,
    read_links,
    store_partitioned,
)
from starfold.queries.directory import NEWEST_DOCUMENTS
from starfold.queries.integrity import CHECKED_REQUESTS
from starfold.queries.layouts import RANGE_INSERT_SQL, RANGES, ROUND_ROBIN
from starfold.schema import RATINGS, SCHEMAS
from starfold.sources.tables import read_table, read_tables, table_path
from starfold.streaming import ingest, views
from starfold.streaming.runner import read_feed


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str = "rating_inserts"
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, name), SCHEMAS[name])


def _stream_into_layout(
    ratings: DataFrame, scheme: PartitionScheme, data_dir: str, output: str | None
) -> DataFrame:
    database = output_database(ratings.sparkSession, output)
    stream = _read_input_stream(database.spark, data_dir)
    init_table = partial(store_partitioned, ratings=ratings, schemes=[scheme])
    ingest.insert_into_layouts(stream, database, prepare=init_table).awaitTermination()
    return database.read(layout_name(scheme)).filter(col("insert_id").isNotNull())


def stream_range_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream insert requests into an empty range-partitioned table with exactly-once semantics."""
    empty_ratings = spark.read.schema(RATINGS.schema).parquet()
    return _stream_into_layout(empty_ratings, RANGES, data_dir, output).select(
        "insert_id", *VALUES, PART_ID
    )


STREAM_RANGE_INSERT_SQL = RANGE_INSERT_SQL


def stream_round_robin_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream insert requests into the round-robin-partitioned ratings table in arrival order."""
    inserted = _stream_into_layout(
        read_table(spark, data_dir, "ratings"), ROUND_ROBIN, data_dir, output
    )
    return inserted.select("insert_id", *VALUES, "turn", PART_ID)


def stream_insert_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split streamed requests into accepted and rejected, and return each constraint violation."""
    database = output_database(spark)
    users, movies = read_tables(spark, data_dir, "users", "movies")
    ingest.validate_requests(
        _read_input_stream(spark, data_dir), database, users, movies
    ).awaitTermination()
    return database.read("rejected_requests").select("insert_id", "rule_name")


STREAM_INSERT_VALIDATION_SQL = f"""
SELECT insert_id, unnest(broken) AS rule_name FROM {CHECKED_REQUESTS}
"""


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per user and movie from a stream with late and duplicate rows."""
    database = output_database(spark)
    ingest.upsert_latest_ratings(
        _read_input_stream(spark, data_dir), database, NOW
    ).awaitTermination()
    return database.read("latest_ratings").drop(BUCKET_COLUMN)


STREAM_RATINGS_UPSERT_SQL = f"""
SELECT * FROM (
    SELECT userid, movieid, insert_id, rating,
           CASE WHEN ts_sent AND {IS_VALID_TIMESTAMP} THEN ts ELSE {ARRIVAL_TIME} END AS ts
    FROM {USABLE_REQUESTS})
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, insert_id DESC) = 1
"""


def stream_genre_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each genre's rating count and average from the ratings stream."""
    database = output_database(spark)
    ratings = read_table(spark, data_dir, "ratings")
    links = read_links(spark, data_dir)
    views.track_genre_averages(
        _read_input_stream(spark, data_dir), database, ratings, links
    ).awaitTermination()
    return database.read("genre_averages").drop("rating_sum")


STREAM_GENRE_AVERAGES_SQL = f"""
SELECT genreid, count(*) AS rating_count, count(insert_id) AS new_ratings, avg(rating) AS average
FROM (SELECT * FROM ratings WHERE {IS_VALID_RATING} UNION ALL BY NAME {USABLE_REQUESTS})
JOIN {LINKS} USING (movieid) GROUP BY 1
"""


def stream_frequent_movie_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per movie when streamed ratings bring its total to ten rating rows."""
    database = output_database(spark)
    stream = _read_input_stream(spark, data_dir)
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    views.announce_frequent_movies(stream, database, ratings, movies).awaitTermination()
    return database.read("announcements")


STREAM_FREQUENT_MOVIE_ALERTS_SQL = f"""
SELECT movieid, title, count(*) - count(insert_id) AS stored_rows
FROM (SELECT * FROM ratings UNION ALL BY NAME {USABLE_REQUESTS}) JOIN movies USING (movieid)
GROUP BY ALL HAVING stored_rows < 10 AND count(*) >= 10
"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten movies by rating count for each seven-day sliding window."""
    database = output_database(spark)
    views.track_trending_movies(
        _read_input_stream(spark, data_dir), database, NOW
    ).awaitTermination()
    return database.read("trending_movies")


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movieid)::INT AS place,
       movieid, count(*) AS rating_count, avg(rating) AS average
FROM (SELECT *, DATE '1970-01-01' + (ts // 86400 - unnest(range(7)))::INT AS window_start
      FROM {USABLE_REQUESTS} WHERE {IS_VALID_TIMESTAMP})
GROUP BY window_start, movieid QUALIFY place <= 10
"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed ratings. A gap of over 30 minutes starts a new session."""
    database = output_database(spark)
    views.track_sessions(
        _read_input_stream(spark, data_dir), database, NOW
    ).awaitTermination()
    return database.read("rating_sessions").drop("rating_sum", BUCKET_COLUMN)


STREAM_RATING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800 AS after_pause
    FROM {USABLE_REQUESTS} WHERE {IS_VALID_TIMESTAMP})
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rating_count,
       avg(rating) AS average
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS sitting
      FROM marked)
GROUP BY userid, sitting
"""


def stream_nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the results of a fixed proximity search from the document stream."""
    database = output_database(spark)
    documents = _read_input_stream(spark, data_dir, "business_docs")
    views.track_nearby_matches(documents, database, FOOD_SEARCH).awaitTermination()
    return database.read("nearby_matches").drop(BUCKET_COLUMN)


STREAM_NEARBY_SEARCH_SQL = f"""
SELECT business_id, doc_id, name, {MILES_FROM_SEARCH} AS miles
FROM {NEWEST_DOCUMENTS} WHERE {MATCHES_SEARCH}
"""
