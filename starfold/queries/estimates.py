"""Approximate queries that trade a small, documented error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.jobs.analyses import write_time_layout
from starfold.operators import sketches
from starfold.operators.twins import find_similar_users
from starfold.plans.joins import union_all
from starfold.queries.common import NOW, PARTITIONS, output_database, read_links
from starfold.sources.tables import read_table, read_tables


def approx_genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each genre and each pair of genres combined."""
    ratings = read_table(spark, data_dir, "ratings")
    return sketches.estimate_genre_audiences(ratings, read_links(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each day how many users rated or tagged in the last thirty days."""
    activity = union_all(read_tables(spark, data_dir, "ratings", "tags"))
    return sketches.estimate_rolling_active_users(activity, NOW)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies (at least 0.2% of all rating rows), with estimated counts."""
    return sketches.find_heavy_hitter_movies(read_table(spark, data_dir, "ratings"))


def approx_balanced_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings to five similarly sized time-range partitions and return their bounds."""
    ratings = read_table(spark, data_dir, "ratings")
    return write_time_layout(output_database(spark, output), ratings, PARTITIONS, NOW)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active users who have at least half of their movies in common."""
    return find_similar_users(read_table(spark, data_dir, "ratings"))
