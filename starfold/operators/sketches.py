"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from starfold.functions.ratings import is_valid_timestamp
from starfold.functions.times import utc_day_number
from starfold.operators.genres import cross_join_genres
from starfold.plans.joins import lookup_join
from starfold.plans.staging import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KiB.
REGISTER_BITS = 14

_MERGE_GROUPS = 256


def estimate_genre_audiences(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate the distinct users (``reach``) of each genre and of the union of each genre pair.

    A single scan of the ratings builds one sketch per genre; pairs are unions of two sketches.
    """
    sketches = materialize(
        lookup_join(
            ratings.filter(col("userid").isNotNull()), links, "movieid", "inner"
        )
        .groupBy("genreid")
        .agg(hll_sketch_agg("userid", REGISTER_BITS).alias("users"))
    )
    return (
        cross_join_genres(sketches)
        .filter(col("a_genreid") <= col("b_genreid"))
        .select(
            col("a_genreid").alias("genre_a"),
            col("b_genreid").alias("genre_b"),
            hll_sketch_estimate(hll_union("a_users", "b_users")).alias("reach"),
        )
    )


def estimate_rolling_active_users(
    activity: DataFrame, now: int, days: int = 30
) -> DataFrame:
    """For each UTC day with activity, estimate the distinct users over the last ``days`` days.

    ``activity`` must have ``userid`` and ``ts`` columns. Daily sketches, rather than raw rows, are
    replicated into each rolling window they belong to.
    """
    daily = (
        activity.filter(col("userid").isNotNull() & is_valid_timestamp(now))
        .groupBy(utc_day_number(col("ts")).alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("userid", REGISTER_BITS).alias("users"),
        )
    )
    last_day_rows = when(col("day") == col("last_day"), col("rows"))
    return (
        daily.withColumn("last_day", explode(sequence("day", col("day") + (days - 1))))
        .groupBy(date_from_unix_date("last_day").alias("activity_day"))
        .agg(
            F.sum(last_day_rows).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every movie with at least ``min_share`` of the rating rows, and none below half that.

    Frequent-item sketches are sized for an error under 25% of ``min_share``, and the cutoff is set
    at 75% of it. Sketches are merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        ratings.filter(col("movieid").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(movieid, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant avoids that on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged.select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("movieid"), col("count").alias("estimated_rows"))
    )
