"""Sessionization: group each user's ratings into sessions separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from starfold.errors import require_positive_int
from starfold.functions.ratings import mean_rating, merge_rating_totals

SESSION_GAP_SECONDS = 1800


def to_single_event_sessions(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a single-event session."""
    return ratings.select(
        "userid",
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).cast("bigint").alias("rating_count"),
        col("rating").alias("rating_sum"),
    )


def merge_sessions(
    sessions: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a user's sessions that overlap or are at most ``max_pause`` seconds apart.

    Sessions that start in the same ``max_pause``-second bucket always merge, so they are
    pre-aggregated. The window then holds at most one row per bucket, even for very active users.
    """
    require_positive_int("max_pause", max_pause)
    bucketed = _aggregate_sessions(sessions, floor(col("first_ts") / max_pause))
    user_window = Window.partitionBy("userid").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "_after_pause", col("first_ts") - previous_end > max_pause
    )
    numbered = flagged.withColumn(
        "_session", count_if("_after_pause").over(user_window)
    )
    return _aggregate_sessions(numbered, col("_session")).withColumn(
        "average", mean_rating()
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    grouped = sessions.groupBy("userid", group_key.alias("_together"))
    return grouped.agg(*bounds, *merge_rating_totals()).drop("_together")
