"""Rating reports by movie and genre.

Most reports take ``totals``, the output of ``movie_totals``. It pre-aggregates ratings to one row
per movie before any shuffle or join, so heavily rated movies do not cause join skew. Duplicate
rows and unknown users are included; out-of-range ratings are treated as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    month,
    sort_array,
    trunc,
    try_divide,
    year,
)

from starfold.functions.numbers import rank_key
from starfold.functions.ratings import (
    mean_rating,
    merge_rating_totals,
    rating_totals,
    is_valid_rating,
    is_valid_timestamp,
)
from starfold.functions.times import utc_date
from starfold.operators.genres import cross_join_genres, genre_names
from starfold.plans.ordering import with_running_sums
from starfold.plans.ranking import aggregate_by_key, top_per_group
from starfold.plans.staging import materialize

FREQUENT_MIN_ROWS = 10


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate per movie: ``row_count`` of all rows, ``rating_count`` and ``rating_sum`` of valid ones."""
    rated = ratings.filter(col("movieid").isNotNull())
    return rated.groupBy("movieid").agg(count("*").alias("row_count"), *rating_totals())


def genre_totals(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Roll up movie totals by genre. A rating counts once in each genre of its movie."""
    return totals.join(links, "movieid").groupBy("genreid").agg(*merge_rating_totals())


def movies_per_genre(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Count movie-genre links per genre name, combining genres that share a name."""
    per_genre = links.groupBy("genreid").count().join(genre_names(genres), "genreid")
    return per_genre.groupBy("name").agg(F.sum("count").alias("moviecount"))


def average_per_genre(
    totals: DataFrame, links: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the mean ``rating`` of each genre whose movies have rating rows."""
    named_totals = genre_totals(totals, links).join(genre_names(genres), "genreid")
    return named_totals.select("genreid", "name", mean_rating().alias("rating"))


def frequently_rated(
    totals: DataFrame, movies: DataFrame, min_rows: int = FREQUENT_MIN_ROWS
) -> DataFrame:
    """Return movies with at least ``min_rows`` rating rows, and their count of valid ratings."""
    frequent = totals.filter(col("row_count") >= min_rows).join(movies, "movieid")
    return frequent.select(
        "movieid", "title", col("rating_count").alias("countofratings")
    )


def lookup_titles(selection: DataFrame, movies: DataFrame) -> DataFrame:
    """Look up the id and title of each selected movie in the catalogue."""
    return movies.join(selection, "movieid", "left_semi").select("movieid", "title")


def average_per_movie(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``average`` rating of each catalogued movie that has rating rows."""
    return totals.join(movies, "movieid").select(
        "movieid", "title", mean_rating().alias("average")
    )


def average_for_movies(totals: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one row with the ``average`` of the selected movies' ratings, weighted equally."""
    selected = totals.join(selection, "movieid", "left_semi")
    return selected.agg(*merge_rating_totals()).select(mean_rating().alias("average"))


def get_user_ratings(ratings: DataFrame, userid: int) -> DataFrame:
    """Return one user's rating rows without validation or deduplication."""
    return ratings.filter(col("userid") == userid).select("movieid", "rating")


def genre_overview(totals: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return movie count, rating count and mean rating for each genre with movies, rated or not."""
    per_genre = (
        links.join(totals, "movieid", "left")
        .groupBy("genreid")
        .agg(count("*").alias("moviecount"), *merge_rating_totals())
        .fillna({"rating_count": 0})
    )
    return per_genre.join(genre_names(genres), "genreid").select(
        "genreid", "name", "moviecount", "rating_count", mean_rating().alias("rating")
    )


def top_movies_per_genre(
    totals: DataFrame,
    links: DataFrame,
    movies: DataFrame,
    limit: int = 10,
    min_ratings: int = FREQUENT_MIN_ROWS,
) -> DataFrame:
    """Return each genre's top-rated catalogued movies. Break ties by most ratings, then lowest id."""
    eligible = totals.filter(col("rating_count") >= min_ratings).join(movies, "movieid")
    candidates = eligible.withColumn("average", mean_rating()).join(links, "movieid")
    order = [rank_key(col("average")).desc(), desc("rating_count"), "movieid"]
    return top_per_group(candidates, ["genreid"], order, limit).select(
        "genreid", "place", "movieid", "title", "rating_count", "average"
    )


def genre_pair_ratings(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Return movie count and mean rating for each ordered genre pair's intersection and difference.

    Movies are pre-aggregated by genre combination, so pairs are exploded per combination rather
    than per movie. A genre's intersection with itself is its total, and the difference (movies in
    the first genre only) is that total minus the pair's intersection.
    """
    genres = sort_array(collect_list("genreid")).alias("genres")
    per_movie = links.groupBy("movieid").agg(genres).join(totals, "movieid", "left")
    overlaps = materialize(
        per_movie.groupBy("genres")
        .agg(count("*").alias("movies"), *merge_rating_totals())
        .withColumn("a_genreid", explode("genres"))
        .withColumn("b_genreid", explode("genres"))
        .groupBy("a_genreid", "b_genreid")
        .agg(F.sum("movies").alias("movies"), *merge_rating_totals())
    )
    measures = ["movies", "rating_count", "rating_sum"]
    same_genre = col("a_genreid") == col("b_genreid")
    per_genre = overlaps.filter(same_genre).select(
        col("a_genreid").alias("genreid"), *measures
    )
    pairs = cross_join_genres(per_genre).filter(~same_genre)
    pairs = pairs.join(overlaps, ["a_genreid", "b_genreid"], "left").fillna(0)
    only_a = {name: col(f"a_{name}") - col(name) for name in measures}
    return pairs.select(
        col("a_genreid").alias("genre_a"),
        col("b_genreid").alias("genre_b"),
        col("movies").alias("both_movies"),
        mean_rating().alias("both_average"),
        only_a["movies"].alias("only_a_movies"),
        try_divide(only_a["rating_sum"], only_a["rating_count"]).alias(
            "only_a_average"
        ),
    )


def genre_monthly_trend(
    ratings: DataFrame, links: DataFrame, now: int, trailing_months: int = 12
) -> DataFrame:
    """Return each genre's rating count, mean and trailing mean per UTC month."""
    month_start = trunc(utc_date(col("ts")), "month").alias("month_start")
    monthly = (
        ratings.filter(is_valid_rating() & is_valid_timestamp(now))
        .groupBy("movieid", month_start)
        .agg(*rating_totals())
        .join(links, "movieid")
        .groupBy("genreid", "month_start")
        .agg(*merge_rating_totals())
    )
    month_number = year("month_start") * 12 + month("month_start")
    window = (
        Window.partitionBy("genreid")
        .orderBy(month_number)
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_average = F.sum("rating_sum").over(window) / F.sum("rating_count").over(
        window
    )
    return monthly.select(
        "genreid",
        "month_start",
        "rating_count",
        mean_rating().alias("average"),
        trailing_average.alias("trailing_average"),
    )


def running_averages(ratings: DataFrame, now: int) -> DataFrame:
    """Return each movie's cumulative rating count and mean at every second it was rated."""
    valid_ratings = ratings.filter(
        col("movieid").isNotNull() & is_valid_rating() & is_valid_timestamp(now)
    )
    key = ["movieid", "ts"]
    per_second = aggregate_by_key(
        valid_ratings, key, lambda df: df.groupBy(key).agg(*rating_totals())
    )
    measures = {name: col(name) for name in ("rating_count", "rating_sum")}
    group_sizes = valid_ratings.groupBy("movieid").count()
    running = with_running_sums(
        per_second, ["movieid"], ["ts"], measures, group_sizes, ratings.count()
    )
    return running.select(
        "movieid", "ts", "rating_count", mean_rating().alias("average")
    )
