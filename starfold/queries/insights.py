"""Rankings, profiles and trends beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.jobs.reports import publish_report
from starfold.operators import profiles, reports
from starfold.operators.cube import build_ratings_cube
from starfold.queries.common import (
    HAS_IDS,
    LINKS,
    NOW,
    IS_VALID_TIMESTAMP,
    USABLE_RATINGS,
    IS_VALID_RATING,
    output_database,
    read_links,
)
from starfold.sources.tables import read_table, read_tables


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each genre pair, return the count and mean rating of movies in both or only the first."""
    totals = reports.movie_totals(read_table(spark, data_dir, "ratings"))
    return reports.genre_pair_ratings(totals, read_links(spark, data_dir))


GENRE_PAIR_RATINGS_SQL = f"""
WITH links AS {LINKS},
totals AS (
    SELECT movieid, count(*) AS n, sum(rating) AS total FROM ratings WHERE {IS_VALID_RATING} GROUP BY 1),
placed AS (
    SELECT a.genreid AS genre_a, g.genreid AS genre_b, b.movieid IS NOT NULL AS in_b, n, total
    FROM links a JOIN (SELECT DISTINCT genreid FROM links) g ON a.genreid <> g.genreid
    LEFT JOIN links b ON b.movieid = a.movieid AND b.genreid = g.genreid
    LEFT JOIN totals t ON t.movieid = a.movieid)
SELECT genre_a, genre_b,
       count(*) FILTER (in_b) AS both_movies,
       sum(total) FILTER (in_b) / sum(n) FILTER (in_b) AS both_average,
       count(*) FILTER (NOT in_b) AS only_a_movies,
       sum(total) FILTER (NOT in_b) / sum(n) FILTER (NOT in_b) AS only_a_average
FROM placed GROUP BY ALL
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's ten highest-rated movies among those with ten or more ratings."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movie_genres = read_links(spark, data_dir)
    return reports.top_movies_per_genre(
        reports.movie_totals(ratings), movie_genres, movies
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genreid,
       row_number() OVER (
           PARTITION BY genreid ORDER BY round(average, 9) DESC, rating_count DESC, movieid
       )::INT AS place,
       movieid, title, rating_count, average
FROM (SELECT movieid, count(*) AS rating_count, avg(rating) AS average FROM ratings
      WHERE {IS_VALID_RATING} GROUP BY 1 HAVING rating_count >= 10)
JOIN movies USING (movieid) JOIN {LINKS} USING (movieid)
QUALIFY place <= 10
"""


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per movie with its genres, rating statistics and top tags."""
    movies, genres = read_tables(spark, data_dir, "movies", "genres")
    ratings, tags = read_tables(spark, data_dir, "ratings", "tags")
    report = profiles.movie_profiles(
        movies, read_links(spark, data_dir), genres, ratings, tags
    )
    return publish_report(output_database(spark), "movie_profile", report)


MOVIE_PROFILE_SQL = f"""
WITH named AS (
    SELECT movieid, list_sort(list(DISTINCT rtrim(name, ' '))) AS genre_names
    FROM {LINKS} JOIN genres USING (genreid) WHERE name IS NOT NULL GROUP BY 1),
rated AS (
    SELECT movieid, count(*) AS rating_count, count(DISTINCT userid) AS raters,
           avg(rating) AS average, median(rating) AS median_rating
    FROM ratings WHERE {IS_VALID_RATING} GROUP BY 1),
tagged AS (
    SELECT movieid, list(tagid ORDER BY taggers DESC, tagid)[1:3] AS top_tags
    FROM (SELECT movieid, tagid, count(DISTINCT userid) AS taggers FROM tags
          WHERE {HAS_IDS} AND tagid IS NOT NULL GROUP BY ALL)
    GROUP BY 1)
SELECT movieid, title, coalesce(genre_names, []) AS genre_names,
       coalesce(rating_count, 0) AS rating_count, coalesce(raters, 0) AS raters,
       average, median_rating, coalesce(top_tags, []) AS top_tags
FROM movies
LEFT JOIN named USING (movieid) LEFT JOIN rated USING (movieid) LEFT JOIN tagged USING (movieid)
"""


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and share of ratings per genre."""
    ratings = read_table(spark, data_dir, "ratings")
    return profiles.user_genre_profiles(ratings, read_links(spark, data_dir))


USER_GENRE_PROFILE_SQL = f"""
SELECT userid, genreid, count(*) AS rating_count, avg(rating) AS genre_average, user_average,
       count(*) / n AS share
FROM (SELECT *, avg(rating) OVER own AS user_average, count(*) OVER own AS n
      FROM {USABLE_RATINGS} WINDOW own AS (PARTITION BY userid))
JOIN {LINKS} USING (movieid)
GROUP BY userid, genreid, user_average, n
"""


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's monthly rating count and mean, with a twelve-month trailing mean."""
    ratings = read_table(spark, data_dir, "ratings")
    return reports.genre_monthly_trend(ratings, read_links(spark, data_dir), NOW)


GENRE_MONTHLY_TREND_SQL = f"""
SELECT genreid, month_start, rating_count, total / rating_count AS average,
       sum(total) OVER last_year / sum(rating_count) OVER last_year AS trailing_average
FROM (SELECT genreid, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month_start,
             count(*) AS rating_count, sum(rating) AS total
      FROM ratings JOIN {LINKS} USING (movieid) WHERE {IS_VALID_RATING} AND {IS_VALID_TIMESTAMP} GROUP BY ALL)
WINDOW last_year AS (PARTITION BY genreid ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's running rating count and average over time."""
    return reports.running_averages(read_table(spark, data_dir, "ratings"), NOW)


MOVIE_RUNNING_AVERAGE_SQL = f"""
SELECT DISTINCT ON (movieid, ts)
       movieid, ts, count(*) OVER so_far AS rating_count, avg(rating) OVER so_far AS average
FROM ratings WHERE movieid IS NOT NULL AND {IS_VALID_RATING} AND {IS_VALID_TIMESTAMP}
WINDOW so_far AS (PARTITION BY movieid ORDER BY ts)
"""


def tag_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's usage counts and the mean rating its users gave the movies they tagged."""
    return profiles.tag_ratings(
        *read_tables(spark, data_dir, "tags", "taginfo", "ratings")
    )


TAG_RATINGS_SQL = f"""
SELECT tag_text, count(*) AS uses, count(DISTINCT movieid) AS movie_count,
       count(score) AS rated_uses, avg(score) AS average
FROM (SELECT DISTINCT lower(trim(content, ' ')) AS tag_text, userid, movieid
      FROM tags JOIN taginfo USING (tagid) WHERE {HAS_IDS} AND tag_text <> '')
LEFT JOIN (SELECT userid, movieid, avg(rating) AS score FROM {USABLE_RATINGS} GROUP BY ALL)
    USING (userid, movieid)
GROUP BY 1
"""


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts, raters and means by genre, release decade and rating year, with subtotals."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    cube = build_ratings_cube(ratings, movies, read_links(spark, data_dir), NOW)
    return publish_report(output_database(spark), "rating_cube", cube)


RATING_CUBE_SQL = rf"""
WITH described AS (
    SELECT userid, rating, coalesce(genres, ['unknown']) AS genres,
           regexp_extract_all(title, '\(([0-9]{{4}})\)', 1)[-1]::INT // 10 * 10 AS decade,
           CASE WHEN {IS_VALID_TIMESTAMP} THEN year(DATE '1970-01-01' + (ts // 86400)::INT) END AS year
    FROM ratings LEFT JOIN movies USING (movieid)
    LEFT JOIN (SELECT movieid, list(genreid::VARCHAR) AS genres FROM {LINKS} GROUP BY 1)
        USING (movieid)
    WHERE {IS_VALID_RATING})
SELECT genre, release_decade, rating_year, count(*) AS rating_count,
       count(DISTINCT userid) AS raters, avg(rating) AS average
FROM described, unnest(list_append(genres, 'all')) g(genre),
     unnest([coalesce(decade::VARCHAR, 'unknown'), 'all']) d(release_decade),
     unnest([coalesce(year::VARCHAR, 'unknown'), 'all']) y(rating_year)
GROUP BY ALL
"""
