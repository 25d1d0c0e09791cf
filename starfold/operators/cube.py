"""OLAP cube of rating counts, distinct raters and means by genre, release decade and rating year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    when,
)

from starfold.functions.ratings import (
    mean_rating,
    merge_rating_totals,
    rating_totals,
    is_valid_rating,
    is_valid_timestamp,
)
from starfold.functions.times import utc_date
from starfold.functions.titles import extract_title_year
from starfold.plans.joins import lookup_join
from starfold.plans.ranking import aggregate_by_key

ALL, UNKNOWN = "all", "unknown"

_PERIOD_DIMENSIONS = ("release_decade", "rating_year")
_DIMENSIONS = ("genre", *_PERIOD_DIMENSIONS)

# Subtotal sentinel. Periods stay numeric until final formatting, and real ones are never negative.
_ALL_PERIODS = -1

# Estimated fan-out: about two genres per movie plus the subtotal, times four period combinations.
_CELLS_PER_RATING = 12


def build_ratings_cube(
    ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame, now: int
) -> DataFrame:
    """Return one row per dimension combination that has a valid rating.

    Dimension values are strings, with ``ALL`` marking subtotals. A rating counts once in each of
    its movie's genres and once in ``ALL``. Pre-aggregating by user makes ``raters`` an exact row
    count without collecting sets of users. Ratings are exploded into cube cells only within their
    user's task, so the per-user aggregates are not shuffled.
    """
    genre_id = col("genreid").cast("string")
    genres_df = movie_genres.groupBy("movieid").agg(
        collect_list(genre_id).alias("genres")
    )
    decade = (floor(extract_title_year(col("title")) / 10) * 10).alias("release_decade")
    movie_dim_df = movies.select("movieid", decade).join(genres_df, "movieid", "full")
    genres_or_unknown = coalesce("genres", array(lit(UNKNOWN)))
    year = when(is_valid_timestamp(now), F.year(utc_date(col("ts")))).alias(
        "rating_year"
    )
    valid_df = ratings.filter(is_valid_rating()).select(
        "userid", "movieid", "rating", year
    )

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        df = df.withColumn("genre", explode(array_append(genres_or_unknown, ALL)))
        for period in _PERIOD_DIMENSIONS:
            df = df.withColumn(period, explode(array(period, lit(_ALL_PERIODS))))
        return df.groupBy("userid", *_DIMENSIONS).agg(*rating_totals())

    enriched_df = lookup_join(valid_df, movie_dim_df, "movieid")
    return (
        aggregate_by_key(
            enriched_df, ["userid"], aggregate_per_user, valid_df, _CELLS_PER_RATING
        )
        .groupBy(*_DIMENSIONS)
        .agg(*merge_rating_totals(), count("userid").alias("raters"))
        .withColumns(
            {period: _format_period(col(period)) for period in _PERIOD_DIMENSIONS}
        )
        .select(*_DIMENSIONS, "rating_count", "raters", mean_rating().alias("average"))
    )


def _format_period(period: Column) -> Column:
    return coalesce(
        when(period == _ALL_PERIODS, ALL), period.cast("string"), lit(UNKNOWN)
    )
