"""Predicates and aggregate expressions for ratings. Predicates follow SQL null semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from starfold.schema import MAX_RATING, MIN_RATING

MIN_LIKE_RATING = 4.0

# Sort order of stored ratings for row numbering, partition assignment and train/test splits.
RATING_ORDER = ("userid", "movieid", "ts", "rating")


def is_valid_rating() -> Column:
    """Check that ``rating`` is within the allowed range. NaN is invalid."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_timestamp(now: int | Column) -> Column:
    """Check that ``ts`` is between 0 and ``now`` inclusive, in epoch seconds."""
    return col("ts").between(0, now)


def has_ids() -> Column:
    """Check that ``userid`` and ``movieid`` are both non-null."""
    return col("userid").isNotNull() & col("movieid").isNotNull()


def is_usable_rating() -> Column:
    """Check that the row has non-null user and movie IDs and a valid rating."""
    return has_ids() & is_valid_rating()


def is_like() -> Column:
    """Check that the row has non-null IDs and a valid rating of at least ``MIN_LIKE_RATING``."""
    return has_ids() & col("rating").between(MIN_LIKE_RATING, MAX_RATING)


def rating_totals() -> list[Column]:
    """Return ``rating_count`` and ``rating_sum`` aggregates over a group's valid ratings."""
    valid_rating = when(is_valid_rating(), col("rating"))
    return [
        count(valid_rating).alias("rating_count"),
        F.sum(valid_rating).alias("rating_sum"),
    ]


def merge_rating_totals() -> list[Column]:
    """Return aggregates that merge partial ``rating_totals``."""
    return [
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def mean_rating() -> Column:
    """Compute the mean from the ``rating_totals`` columns, or null if there are no ratings."""
    return try_divide("rating_sum", "rating_count")
