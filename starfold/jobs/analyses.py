"""Analysis jobs that persist a model or partition layout in addition to returning results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starfold.functions.ratings import is_valid_timestamp
from starfold.jobs.layouts import store_layout, summarize_partitions
from starfold.jobs.reports import publish_report
from starfold.operators import tastes
from starfold.operators.hubs import compute_hubs
from starfold.operators.partitioning import PART_ID, compute_quantile_ranges
from starfold.sources.database import Database

TIME_LAYOUT = "ratings_by_time"


def write_hubs(
    database: Database, businesses: DataFrame, hubs_per_state: int = 4
) -> DataFrame:
    """Write each state's service hub locations to ``hubs`` and return the hub assignments."""
    hubs = compute_hubs(businesses, hubs_per_state)
    publish_report(database, "hubs", hubs.places)
    return hubs.members


def write_taste_segments(
    database: Database,
    ratings: DataFrame,
    movie_genres: DataFrame,
    num_segments: int = 8,
) -> DataFrame:
    """Write segment centroids and sizes to ``taste_segments`` and return each user's segment."""
    assignments = tastes.segment_users(
        tastes.user_genre_distributions(ratings, movie_genres), num_segments
    )
    publish_report(database, "taste_segments", tastes.describe_segments(assignments))
    return assignments.select("userid", "movie_count", "segment")


def write_time_layout(
    database: Database, ratings: DataFrame, num_partitions: int, now: int
) -> DataFrame:
    """Write ratings with valid timestamps to ``TIME_LAYOUT``, partitioned by ``ts`` quantiles.

    Returns each partition's ``upper_ts`` and ``row_count``. If no rating has a valid timestamp,
    the layout is dropped and the result is empty.
    """
    valid_df = ratings.filter(is_valid_timestamp(now))
    scheme = compute_quantile_ranges(valid_df, "ts", num_partitions)
    with database.change() as txn:
        if scheme is None:
            txn.drop(TIME_LAYOUT)
            return txn.spark.createDataFrame(
                [], "part_id int, upper_ts long, row_count long"
            )
        store_layout(txn, TIME_LAYOUT, scheme.place(valid_df))
    upper_ts = col("upper_bound").cast("bigint").alias("upper_ts")
    return summarize_partitions(database, TIME_LAYOUT).select(
        PART_ID, upper_ts, "row_count"
    )
