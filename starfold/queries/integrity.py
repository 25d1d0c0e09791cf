"""Integrity constraint checks and validated writes for the movie database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfold.jobs import movie_db
from starfold.operators import quality
from starfold.operators.requests import deduplicate_requests, fill_missing_timestamps
from starfold.plans.joins import union_all
from starfold.queries.common import (
    ARRIVAL_TIME,
    HAS_IDS,
    NOW,
    IS_VALID_TIMESTAMP,
    USABLE_RATINGS,
    USABLE_REQUESTS,
    IS_VALID_RATING,
    create_input_database,
    output_database,
)
from starfold.schema import DIMENSION_TABLES, FACT_TABLES, MOVIE_TABLES, RATINGS, TAGS
from starfold.sources.tables import read_table

# Union of the three fact tables, with each row's primary key as both a list and a string.
_FACTS = """(
    SELECT *, array_to_string([coalesce(id::VARCHAR, '') FOR id IN ids], ',') AS row_key
    FROM (
        SELECT 'ratings' AS table_name, ['userid', 'movieid'] AS names, [userid, movieid] AS ids, *
        FROM ratings
        UNION ALL BY NAME
        SELECT 'tags' AS table_name, ['userid', 'movieid', 'tagid'] AS names,
               [userid, movieid, tagid] AS ids, *
        FROM tags
        UNION ALL BY NAME
        SELECT 'hasagenre' AS table_name, ['movieid', 'genreid'] AS names,
               [movieid, genreid] AS ids, *
        FROM hasagenre))"""
_KEY_VALUES = (
    f"(SELECT *, unnest(names) AS column_name, unnest(ids) AS id FROM {_FACTS})"
)
_KNOWN_IDS = """(
    SELECT 'userid' AS column_name, userid AS id FROM users
    UNION ALL SELECT 'movieid', movieid FROM movies
    UNION ALL SELECT 'tagid', tagid FROM taginfo
    UNION ALL SELECT 'genreid', genreid FROM genres)"""


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null key values and strings that exceed their column's maximum length."""
    return union_all(
        quality.column_violations(read_table(spark, data_dir, spec.name), spec)
        for spec in MOVIE_TABLES
    )


CHECK_COLUMNS_SQL = f"""
SELECT table_name, column_name, 'not_null' AS rule_name, row_key, NULL::INT AS found_length
FROM {_KEY_VALUES} WHERE id IS NULL
UNION ALL
SELECT table_name, column_name, 'max_length', id::VARCHAR, length(rtrim(text, ' '))::INT
FROM (SELECT 'users', 'name', userid, name, 20 FROM users
      UNION ALL SELECT 'genres', 'name', genreid, name, 20 FROM genres
      UNION ALL SELECT 'taginfo', 'content', tagid, content, 255 FROM taginfo
) texts(table_name, column_name, id, text, most)
WHERE length(rtrim(text, ' ')) > most
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    return union_all(
        quality.find_duplicate_keys(read_table(spark, data_dir, spec.name), spec)
        for spec in FACT_TABLES
    )


CHECK_PRIMARY_KEY_SQL = f"""
SELECT table_name, row_key, count(*) AS copies, count(DISTINCT (rating, ts)) AS versions
FROM {_FACTS} WHERE list_count(ids) = len(ids) GROUP BY ALL HAVING copies > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys that reference a missing user, movie, tag or genre."""
    parent_tables = {
        spec.name: read_table(spark, data_dir, spec.name) for spec in DIMENSION_TABLES
    }
    return union_all(
        quality.foreign_key_violations(
            read_table(spark, data_dir, spec.name), spec, parent_tables
        )
        for spec in FACT_TABLES
    )


CHECK_FOREIGN_KEY_SQL = f"""
SELECT table_name, column_name, row_key, id AS missing_id
FROM {_KEY_VALUES} ANTI JOIN {_KNOWN_IDS} USING (column_name, id) WHERE id IS NOT NULL
"""


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range ratings and negative or future timestamps."""
    violations = union_all(
        quality.range_violations(read_table(spark, data_dir, spec.name), spec, NOW)
        for spec in (RATINGS, TAGS)
    )
    return violations.select("table_name", "rule_name", *TAGS.key, "rating", "ts")


CHECK_RANGES_SQL = f"""
SELECT table_name, 'valid_rating' AS rule_name, userid, movieid, tagid, rating, ts
FROM {_FACTS} WHERE NOT {IS_VALID_RATING}
UNION ALL
SELECT table_name, 'valid_time', userid, movieid, tagid, rating, ts FROM {_FACTS} WHERE NOT {IS_VALID_TIMESTAMP}
"""


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default the timestamp to the arrival time for requests that omitted it."""
    requests = deduplicate_requests(read_table(spark, data_dir, "rating_inserts"))
    is_defaulted = (~col("ts_sent")).alias("defaulted")
    return fill_missing_timestamps(requests).select(
        "insert_id", *RATINGS.columns, is_defaulted
    )


DEFAULT_TIMESTAMP_SQL = f"""
SELECT DISTINCT insert_id, userid, movieid, rating, if(ts_sent, ts, {ARRIVAL_TIME}) AS ts,
       NOT ts_sent AS defaulted
FROM rating_inserts
"""


def enforce_integrity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fact rows that satisfy all constraints, quarantine the rest, and count by outcome."""
    read = partial(read_table, spark, data_dir)
    return movie_db.enforce_constraints(output_database(spark), read, NOW)


ENFORCE_INTEGRITY_RULES_SQL = f"""
WITH checked AS (
    SELECT table_name, row_key, CASE
        WHEN list_count(ids) < len(ids) THEN 'null_key'
        WHEN NOT ({IS_VALID_RATING} AND {IS_VALID_TIMESTAMP}) THEN 'out_of_range'
        WHEN is_orphan THEN 'orphan' END AS fault
    FROM {_FACTS} LEFT JOIN (
        SELECT DISTINCT table_name, row_key, true AS is_orphan FROM ({CHECK_FOREIGN_KEY_SQL})
    ) USING (table_name, row_key)),
assessed AS (
    SELECT table_name,
           coalesce(fault, if(row_number() OVER same_key = 1, 'kept', 'duplicate_key')) AS verdict
    FROM checked WINDOW same_key AS (PARTITION BY table_name, row_key, fault))
SELECT table_name, verdict, count(*) AS row_count FROM assessed GROUP BY ALL
"""


def insert_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append requests that satisfy the table's constraints and return every request's outcome."""
    database = create_input_database(spark, data_dir, "ratings", "users", "movies")
    return movie_db.validate_and_append_requests(
        database, read_table(spark, data_dir, "rating_inserts")
    )


# Each distinct request with the list of constraints it violates, in order of precedence.
CHECKED_REQUESTS = f"""(
    SELECT DISTINCT r.*, list_filter([
        CASE WHEN r.userid IS NULL OR r.movieid IS NULL THEN 'null_key' END,
        CASE WHEN NOT {IS_VALID_RATING} THEN 'bad_rating' END,
        CASE WHEN ts_sent AND ts NOT BETWEEN 0 AND {ARRIVAL_TIME} THEN 'bad_time' END,
        CASE WHEN r.userid IS DISTINCT FROM u.userid THEN 'unknown_user' END,
        CASE WHEN r.movieid IS DISTINCT FROM m.movieid THEN 'unknown_movie' END
    ], lambda rule_name: rule_name IS NOT NULL) AS broken
    FROM rating_inserts r
    LEFT JOIN users u ON u.userid = r.userid LEFT JOIN movies m ON m.movieid = r.movieid)"""

INSERT_ADMISSION_SQL = f"""
SELECT insert_id, CASE
    WHEN len(broken) > 0 THEN broken[1]
    WHEN is_stored OR insert_id > min(insert_id) OVER (PARTITION BY userid, movieid, broken)
        THEN 'duplicate_key'
    ELSE 'inserted' END AS verdict
FROM {CHECKED_REQUESTS}
LEFT JOIN (SELECT DISTINCT userid, movieid, true AS is_stored FROM ratings WHERE {HAS_IDS})
    USING (userid, movieid)
"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requests into the ratings table, keeping one current rating per user and movie."""
    database = create_input_database(spark, data_dir, "ratings")
    return movie_db.upsert_ratings(
        database, read_table(spark, data_dir, "rating_inserts")
    )


RATINGS_UPSERT_SQL = f"""
WITH kept AS (
    SELECT * FROM {USABLE_RATINGS}
    QUALIFY row_number() OVER (
        PARTITION BY userid, movieid ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
offered AS (
    SELECT * REPLACE (if(ts_sent, ts, {ARRIVAL_TIME}) AS ts) FROM {USABLE_REQUESTS}
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY insert_id DESC) = 1)
SELECT userid, movieid, coalesce(o.rating, k.rating) AS rating,
       if(o.rating IS NULL, k.ts, o.ts) AS ts,
       CASE WHEN o.rating IS NULL THEN 'kept' WHEN k.rating IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM kept k FULL JOIN offered o USING (userid, movieid)
"""
