"""Standard report queries, each materialized as a named table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfold.jobs.reports import (
    COMEDY,
    ROMANCE,
    create_table_as,
    publish_report,
    run_standard_reports,
)
from starfold.operators import reports
from starfold.operators.genres import intersect_movies, subtract_movies, members
from starfold.plans.joins import union_labelled
from starfold.queries.common import (
    LINKS,
    REPORTED_USER,
    IS_VALID_RATING,
    create_input_database,
    output_database,
    read_links,
)
from starfold.sources.tables import read_table, read_tables

_RATINGS = f"(SELECT movieid, CASE WHEN {IS_VALID_RATING} THEN rating END AS rating FROM ratings)"


def _genre_members_sql(name: str) -> str:
    return f"""
    SELECT movieid, genreid FROM {LINKS} JOIN genres USING (genreid)
    WHERE rtrim(name, ' ') = '{name}'"""


def _average_sql(movies_sql: str) -> str:
    return f"SELECT avg(rating) AS average FROM {_RATINGS} SEMI JOIN ({movies_sql}) USING (movieid)"


def _read_genre_members(
    spark: SparkSession, data_dir: str, name: str, strict: bool = False
) -> DataFrame:
    return members(*read_tables(spark, data_dir, "hasagenre", "genres"), name, strict)


def _read_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_totals(read_table(spark, data_dir, "ratings"))


def _store_report(name: str, rows: DataFrame) -> DataFrame:
    return publish_report(output_database(rows.sparkSession), name, rows)


def genre_members(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return Comedy's movie-genre links. With ``strict``, the genre name must be unambiguous."""
    return _store_report(
        "comedyonly", _read_genre_members(spark, data_dir, COMEDY, strict)
    )


GENRE_MEMBERS_SQL = _genre_members_sql(COMEDY)


def genre_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that are both Romance and Comedy."""
    romance, comedy = (
        _read_genre_members(spark, data_dir, name) for name in (ROMANCE, COMEDY)
    )
    return _store_report("romcom", intersect_movies(romance, comedy))


GENRE_INTERSECTION_SQL = f"""
SELECT movieid FROM ({_genre_members_sql(ROMANCE)}) INTERSECT SELECT movieid FROM ({GENRE_MEMBERS_SQL})
"""


def genre_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that are Romance but not Comedy."""
    romance, comedy = (
        _read_genre_members(spark, data_dir, name) for name in (ROMANCE, COMEDY)
    )
    return _store_report("romancebutnotcomedy", subtract_movies(romance, comedy))


GENRE_DIFFERENCE_SQL = f"""
SELECT movieid FROM ({_genre_members_sql(ROMANCE)}) EXCEPT SELECT movieid FROM ({GENRE_MEMBERS_SQL})
"""


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by genre name."""
    genres = read_table(spark, data_dir, "genres")
    return _store_report(
        "query1", reports.movies_per_genre(read_links(spark, data_dir), genres)
    )


MOVIES_PER_GENRE_SQL = f"""
SELECT rtrim(name, ' ') AS name, count(*) AS moviecount
FROM {LINKS} JOIN genres USING (genreid) GROUP BY 1
"""


def avg_rating_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per genre."""
    links = read_links(spark, data_dir)
    genres = read_table(spark, data_dir, "genres")
    return _store_report(
        "query2",
        reports.average_per_genre(_read_movie_totals(spark, data_dir), links, genres),
    )


AVG_RATING_PER_GENRE_SQL = f"""
SELECT genreid, rtrim(name, ' ') AS name, avg(rating) AS rating
FROM {_RATINGS} JOIN {LINKS} USING (movieid) JOIN genres USING (genreid) GROUP BY 1, 2
"""


def frequently_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that have ten or more rating rows."""
    movies = read_table(spark, data_dir, "movies")
    return _store_report(
        "query3", reports.frequently_rated(_read_movie_totals(spark, data_dir), movies)
    )


FREQUENTLY_RATED_MOVIES_SQL = f"""
SELECT movieid, title, count(rating) AS countofratings
FROM {_RATINGS} JOIN movies USING (movieid) GROUP BY ALL HAVING count(*) >= 10
"""


def movies_in_genre(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the comedies with their titles. With ``strict``, the genre name must be unambiguous."""
    comedies = _read_genre_members(spark, data_dir, COMEDY, strict)
    return _store_report(
        "query4", reports.lookup_titles(comedies, read_table(spark, data_dir, "movies"))
    )


MOVIES_IN_GENRE_SQL = (
    f"SELECT * FROM movies SEMI JOIN ({GENRE_MEMBERS_SQL}) USING (movieid)"
)


def avg_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating per movie."""
    movies = read_table(spark, data_dir, "movies")
    return _store_report(
        "query5", reports.average_per_movie(_read_movie_totals(spark, data_dir), movies)
    )


AVG_RATING_PER_MOVIE_SQL = f"""
SELECT movieid, title, avg(rating) AS average
FROM {_RATINGS} JOIN movies USING (movieid) GROUP BY ALL
"""


def avg_rating_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall average rating of Comedy movies."""
    comedies = _read_genre_members(spark, data_dir, COMEDY)
    return _store_report(
        "query6",
        reports.average_for_movies(_read_movie_totals(spark, data_dir), comedies),
    )


AVG_RATING_IN_GENRE_SQL = _average_sql(GENRE_MEMBERS_SQL)


def avg_rating_both_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall average rating of movies that are both Romance and Comedy."""
    movie_ids = intersect_movies(
        *(_read_genre_members(spark, data_dir, name) for name in (ROMANCE, COMEDY))
    )
    return _store_report(
        "query7",
        reports.average_for_movies(_read_movie_totals(spark, data_dir), movie_ids),
    )


AVG_RATING_BOTH_GENRES_SQL = _average_sql(GENRE_INTERSECTION_SQL)


def avg_rating_genre_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall average rating of movies that are Romance but not Comedy."""
    movie_ids = subtract_movies(
        *(_read_genre_members(spark, data_dir, name) for name in (ROMANCE, COMEDY))
    )
    return _store_report(
        "query8",
        reports.average_for_movies(_read_movie_totals(spark, data_dir), movie_ids),
    )


AVG_RATING_GENRE_EXCLUDING_SQL = _average_sql(GENRE_DIFFERENCE_SQL)


def user_ratings(
    spark: SparkSession, data_dir: str, userid: int = REPORTED_USER
) -> DataFrame:
    """Return the raw ratings of the given user."""
    return _store_report(
        "query9",
        reports.get_user_ratings(read_table(spark, data_dir, "ratings"), userid),
    )


USER_RATINGS_SQL = f"SELECT movieid, rating FROM ratings WHERE userid = {REPORTED_USER}"


def movie_db_reports(
    spark: SparkSession, data_dir: str, userid: int = REPORTED_USER
) -> DataFrame:
    """Write all 13 standard tables in one run and union the nine reports into a common schema."""
    read_input = partial(read_table, spark, data_dir)
    results = run_standard_reports(output_database(spark), userid, read_input)
    column_mapping = {"name": "label", "title": "label"}
    column_mapping |= dict.fromkeys(
        ["moviecount", "countofratings", "rating", "average"], "value"
    )
    renamed_reports = {
        name: df.withColumnsRenamed(column_mapping)
        for name, df in results.items()
        if name.startswith("query")
    }
    value = col("value").cast("double")
    return union_labelled(renamed_reports, "result").select(
        "result", "movieid", "label", value
    )


MOVIE_DB_REPORTS_SQL = f"""
SELECT 'query1' AS result, NULL::BIGINT AS movieid, name AS label, moviecount::DOUBLE AS value
FROM ({MOVIES_PER_GENRE_SQL})
UNION ALL SELECT 'query2', NULL, name, rating FROM ({AVG_RATING_PER_GENRE_SQL})
UNION ALL SELECT 'query3', * FROM ({FREQUENTLY_RATED_MOVIES_SQL})
UNION ALL SELECT 'query4', *, NULL FROM ({MOVIES_IN_GENRE_SQL})
UNION ALL SELECT 'query5', * FROM ({AVG_RATING_PER_MOVIE_SQL})
UNION ALL SELECT 'query6', NULL, NULL, * FROM ({AVG_RATING_IN_GENRE_SQL})
UNION ALL SELECT 'query7', NULL, NULL, * FROM ({AVG_RATING_BOTH_GENRES_SQL})
UNION ALL SELECT 'query8', NULL, NULL, * FROM ({AVG_RATING_GENRE_EXCLUDING_SQL})
UNION ALL SELECT 'query9', movieid, NULL, rating FROM ({USER_RATINGS_SQL})
"""


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the Comedy movies as a table, then build a rating histogram table from it."""
    database = create_input_database(spark, data_dir, "genres", "hasagenre", "ratings")
    comedies_sql = """
        SELECT DISTINCT movieid FROM hasagenre JOIN genres USING (genreid)
        WHERE rtrim(name) = :genre"""
    histogram_sql = """
        SELECT rating, count(*) AS rating_count FROM ratings SEMI JOIN comedies USING (movieid)
        WHERE rating BETWEEN 0 AND 5 GROUP BY rating"""
    create_table_as(database, "comedies", comedies_sql, genre=COMEDY)
    return create_table_as(database, "comedy_histogram", histogram_sql)


MATERIALIZE_TABLE_SQL = f"""
SELECT rating, count(*) AS rating_count FROM ratings SEMI JOIN ({GENRE_MEMBERS_SQL}) USING (movieid)
WHERE {IS_VALID_RATING} GROUP BY rating
"""
