"""Queries that ingest raw text and JSON, and export tables as delimited text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from starfold.jobs import movie_db, ratings
from starfold.jobs.exports import export_tables
from starfold.operators.reports import genre_overview, movie_totals
from starfold.plans.joins import union_labelled
from starfold.plans.staging import scratch_folder
from starfold.queries.common import (
    NOW,
    PARSED_DOCUMENTS,
    REPORTED_USER,
    IS_VALID_TIMESTAMP,
    IS_VALID_RATING,
)
from starfold.schema import MOVIE_TABLES
from starfold.sources.documents import parse_businesses
from starfold.sources.tables import read_table, table_path


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file into a table, quarantining malformed lines."""
    path = table_path(data_dir, "rating_lines")
    return ratings.load_ratings(spark, path, scratch_folder(spark, "database"))


LOAD_RATINGS_SQL = r"""
SELECT line_no,
       TRY_CAST(split_part(line, '::', 1) AS BIGINT) AS userid,
       TRY_CAST(split_part(line, '::', 2) AS BIGINT) AS movieid,
       TRY_CAST(split_part(line, '::', 3) AS DOUBLE) AS rating
FROM rating_lines
WHERE regexp_full_match(line, '-?\d{1,18}::-?\d{1,18}::-?\d{1,18}(\.\d+)?::-?\d{1,18}')
"""


def load_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seven dump files into typed rows without enforcing integrity constraints."""
    path = table_path(data_dir, "dump_lines")
    database = movie_db.parse_files(spark, path, scratch_folder(spark, "database"))
    df = union_labelled(
        {spec.name: database.read(spec.name) for spec in MOVIE_TABLES}, "file_name"
    )
    id_columns = ["userid", "movieid", "tagid", "genreid"]
    text_value = coalesce("name", "title", "content").alias("text_value")
    return df.select("line_no", "file_name", *id_columns, text_value, "rating", "ts")


# Two Unicode noncharacters act as placeholders for escaped backslashes and delimiters during the split.
LOAD_DELIMITED_SQL = r"""
WITH layouts(file_name, names) AS (VALUES
    ('users', ['userid', 'text']), ('movies', ['movieid', 'text']),
    ('taginfo', ['tagid', 'text']), ('genres', ['genreid', 'text']),
    ('ratings', ['userid', 'movieid', 'rating', 'ts']),
    ('tags', ['userid', 'movieid', 'tagid', 'ts']), ('hasagenre', ['movieid', 'genreid'])),
parked AS (
    SELECT line_no, file_name, names,
           replace(replace(line, '\\', chr(64976)), '\%', chr(64977)) AS line
    FROM dump_lines JOIN layouts USING (file_name)),
raw_fields AS (
    SELECT line_no, file_name, unnest(names) AS field, unnest(string_split(line, '%')) AS raw
    FROM parked WHERE len(string_split(line, '%')) = len(names) AND NOT suffix(line, '\')),
fields AS (
    SELECT line_no, file_name, field,
           CASE WHEN raw <> '\N' THEN translate(
               replace(replace(replace(replace(raw, '\n', chr(10)), '\r', chr(13)), '\t', chr(9)),
                       '\', ''),
               chr(64976) || chr(64977), '\%') END AS v
    FROM raw_fields)
SELECT line_no, file_name,
       TRY_CAST(max(v) FILTER (field = 'userid') AS BIGINT) AS userid,
       TRY_CAST(max(v) FILTER (field = 'movieid') AS BIGINT) AS movieid,
       TRY_CAST(max(v) FILTER (field = 'tagid') AS BIGINT) AS tagid,
       TRY_CAST(max(v) FILTER (field = 'genreid') AS BIGINT) AS genreid,
       max(if(file_name = 'movies', v, rtrim(v, ' '))) FILTER (field = 'text') AS text_value,
       TRY_CAST(max(v) FILTER (field = 'rating') AS DOUBLE) AS rating,
       TRY_CAST(max(v) FILTER (field = 'ts') AS BIGINT) AS ts
FROM fields GROUP BY line_no, file_name
HAVING bool_and(v IS NULL OR field = 'text' OR regexp_full_match(v, '-?\d{1,18}')
                OR (field = 'rating' AND regexp_full_match(v, '-?\d{1,18}\.\d+')))
"""


def _verdicts_sql(parsed_sql: str) -> str:
    """Build the validation CTEs. The last one, ``assessed``, holds each parsed line's status."""
    foreign_keys = {
        "userid": "users",
        "movieid": "movies",
        "tagid": "taginfo",
        "genreid": "genres",
    }
    is_orphan = " OR ".join(
        f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM sound WHERE file_name = '{name}'))"
        for key, name in foreign_keys.items()
    )
    return f"""
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN list_count([userid, movieid, tagid, genreid]) < CASE file_name
                WHEN 'tags' THEN 3 WHEN 'ratings' THEN 2 WHEN 'hasagenre' THEN 2 ELSE 1 END
                THEN 'null_key'
            WHEN file_name <> 'movies' AND length(text_value) > if(file_name = 'taginfo', 255, 20)
                THEN 'too_long'
            WHEN NOT ({IS_VALID_RATING} AND {IS_VALID_TIMESTAMP}) THEN 'out_of_range' END AS fault
        FROM ({parsed_sql})),
    sound AS (SELECT * FROM checked WHERE fault IS NULL),
    linked AS (
        SELECT * REPLACE (coalesce(fault, CASE WHEN {is_orphan} THEN 'orphan' END) AS fault)
        FROM checked),
    assessed AS (
        SELECT *, coalesce(
            fault, if(line_no = min(line_no) OVER same_key, 'loaded', 'duplicate_key')) AS verdict
        FROM linked
        WINDOW same_key AS (PARTITION BY file_name, fault, userid, movieid, tagid, genreid))"""


def movie_db_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven dump files, enforcing integrity constraints, and return each line's status."""
    path = table_path(data_dir, "dump_lines")
    return movie_db.load(spark, path, scratch_folder(spark, "database"), NOW).read(
        "load_log"
    )


MOVIE_DB_LOAD_SQL = f"""
WITH {_verdicts_sql(LOAD_DELIMITED_SQL)}
SELECT line_no, file_name, coalesce(verdict, 'malformed') AS verdict
FROM dump_lines LEFT JOIN assessed USING (line_no, file_name)
WHERE file_name IN ('users', 'movies', 'taginfo', 'genres', 'ratings', 'tags', 'hasagenre')
"""


def movie_db_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dump file atomically and report the first invalid line of any failed file."""
    path = table_path(data_dir, "dump_lines")
    return movie_db.load_strict(spark, path, scratch_folder(spark, "database"), NOW)


MOVIE_DB_STRICT_LOAD_SQL = f"""
WITH files(file_name, parents) AS (VALUES
    ('ratings', ['users', 'movies']), ('tags', ['users', 'movies', 'taginfo']),
    ('hasagenre', ['movies', 'genres']),
    ('users', []), ('movies', []), ('taginfo', []), ('genres', [])),
counted AS (
    SELECT file_name, parents, count(line_no) AS line_count,
           min(line_no) FILTER (verdict <> 'loaded') AS first_bad
    FROM files LEFT JOIN ({MOVIE_DB_LOAD_SQL}) USING (file_name) GROUP BY ALL),
decided AS (
    SELECT *, CASE
        WHEN parents && (SELECT list(file_name) FROM counted WHERE first_bad IS NOT NULL)
            THEN 'blocked'
        WHEN first_bad IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status
    FROM counted)
SELECT file_name, status, line_count, if(status = 'loaded', line_count, 0) AS loaded_rows,
       CASE WHEN status = 'failed' THEN first_bad END AS first_bad_line
FROM decided
"""


def movie_db_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the dump files, write the reports, and return a per-genre summary."""
    path = table_path(data_dir, "dump_lines")
    output_dir = scratch_folder(spark, "database")
    database = movie_db.load_and_report(spark, path, output_dir, REPORTED_USER, NOW)
    totals = movie_totals(database.read("ratings"))
    return genre_overview(totals, database.read("hasagenre"), database.read("genres"))


MOVIE_DB_LOAD_AND_REPORT_SQL = f"""
WITH {_verdicts_sql(LOAD_DELIMITED_SQL)},
loaded AS (SELECT * FROM assessed WHERE verdict = 'loaded')
SELECT g.genreid, g.text_value AS name, count(DISTINCT h.movieid) AS moviecount,
       count(r.rating) AS rating_count, avg(r.rating) AS rating
FROM loaded g
JOIN loaded h ON g.file_name = 'genres' AND h.file_name = 'hasagenre' AND g.genreid = h.genreid
LEFT JOIN (SELECT * FROM loaded WHERE file_name = 'ratings') r ON r.movieid = h.movieid
GROUP BY ALL
"""


def movie_db_dump_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the seven tables as text, reload with validation, and count lines by file and status."""
    dump_dir = scratch_folder(spark, "dump")
    movie_db.dump(spark, partial(read_table, spark, data_dir), dump_dir)
    log = movie_db.load(spark, dump_dir, scratch_folder(spark, "database"), NOW).read(
        "load_log"
    )
    return log.groupBy("file_name", "verdict").agg(count("*").alias("line_count"))


_ALL_TABLES = """
SELECT row_number() OVER () AS line_no, * FROM (
    SELECT 'users' AS file_name, userid, rtrim(name, ' ') AS text_value FROM users
    UNION ALL BY NAME SELECT 'movies' AS file_name, movieid FROM movies
    UNION ALL BY NAME
    SELECT 'taginfo' AS file_name, tagid, rtrim(content, ' ') AS text_value FROM taginfo
    UNION ALL BY NAME
    SELECT 'genres' AS file_name, genreid, rtrim(name, ' ') AS text_value FROM genres
    UNION ALL BY NAME SELECT 'ratings' AS file_name, * FROM ratings
    UNION ALL BY NAME SELECT 'tags' AS file_name, * FROM tags
    UNION ALL BY NAME SELECT 'hasagenre' AS file_name, * FROM hasagenre)"""

# The loader only accepts finite numbers with at most 18 digits before the decimal point.
_WRITABLE_LINES = """
SELECT * FROM lines WHERE list_max([
    abs(number::DOUBLE) FOR number IN [userid, movieid, tagid, genreid, rating, ts, 0]]) < 1e18"""

MOVIE_DB_DUMP_AND_RESTORE_SQL = f"""
WITH lines AS MATERIALIZED ({_ALL_TABLES}), {_verdicts_sql(_WRITABLE_LINES)}
SELECT file_name, coalesce(verdict, 'malformed') AS verdict, count(*) AS line_count
FROM lines LEFT JOIN assessed USING (line_no, file_name) GROUP BY ALL
"""


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every business document into typed columns and flag malformed records."""
    return parse_businesses(read_table(spark, data_dir, "business_docs")).drop("doc")


SCAN_DOCUMENTS_SQL = f"SELECT * FROM {PARSED_DOCUMENTS}"


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export movies and ratings as lossless comma-separated text and return the written lines."""
    tables = {name: read_table(spark, data_dir, name) for name in ("movies", "ratings")}
    lines_by_table = export_tables(spark, tables, scratch_folder(spark, "export"))
    return union_labelled(lines_by_table, "table_name")


# Stored ratings never need scientific notation, so plain formatting only has to strip ".0".
PLAIN_RATING = r"""
    CASE WHEN isnan(rating) THEN 'NaN'
         ELSE replace(regexp_replace(CAST(rating AS VARCHAR), '\.0$', ''), 'inf', 'Infinity') END"""

EXPORT_DELIMITED_SQL = rf"""
SELECT 'movies' AS table_name,
       movieid || ',' || coalesce(
           replace(replace(replace(replace(replace(
               title, '\', '\\'), ',', '\,'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'),
           '\N') AS line
FROM movies
UNION ALL
SELECT 'ratings',
       concat_ws(',', coalesce(userid::VARCHAR, '\N'), coalesce(movieid::VARCHAR, '\N'),
                 coalesce({PLAIN_RATING}, '\N'), coalesce(ts::VARCHAR, '\N'))
FROM ratings
"""
