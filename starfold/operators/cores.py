"""K-core filtering of the bipartite user-movie ratings graph."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull

from starfold.errors import require_positive_int
from starfold.functions.ratings import is_usable_rating
from starfold.operators.affinity import viewings
from starfold.plans.blocks import in_blocks
from starfold.plans.joins import lookup_join, union_labelled
from starfold.plans.staging import materialize


class KCore(NamedTuple):
    """Ratings in the k-core, plus ``all_pairs`` and ``core_pairs`` counts for each user and movie."""

    ratings: DataFrame
    members: DataFrame


def compute_k_core(
    ratings: DataFrame, min_movies: int = 20, min_raters: int = 10
) -> KCore:
    """Find the largest subset of usable ratings that meets both distinct-pair count thresholds.

    Users and movies below their threshold are pruned alternately until convergence. The user-movie
    pairs are shuffled once, and each iteration transfers only the remaining IDs.
    """
    require_positive_int("min_movies", min_movies)
    require_positive_int("min_raters", min_raters)
    usable_df = ratings.filter(is_usable_rating())
    pairs_df = materialize(viewings(usable_df))
    with in_blocks(pairs_df, "userid") as pair_blocks:

        def prune_by_degree(
            key: str, min_degree: int, neighbours: DataFrame | None = None
        ) -> DataFrame:
            active_ids_df = (
                None if neighbours is None else neighbours.drop("core_pairs")
            )
            degrees_df = pair_blocks.totals(
                key, {"core_pairs": count("*")}, active_ids_df
            )
            return degrees_df.filter(col("core_pairs") >= min_degree)

        movies_df, previous_count = (
            materialize(prune_by_degree("movieid", min_raters)),
            None,
        )
        while previous_count != (previous_count := movies_df.count()):
            users_df = prune_by_degree("userid", min_movies, movies_df)
            movies_df = materialize(prune_by_degree("movieid", min_raters, users_df))
        users_df = materialize(prune_by_degree("userid", min_movies, movies_df))

    def summarize_degrees(key: str, core_df: DataFrame) -> DataFrame:
        degrees_df = pairs_df.groupBy(key).count().join(core_df, key, "left")
        summary_df = degrees_df.select(key, "count", zeroifnull("core_pairs"))
        return summary_df.toDF("entity_id", "all_pairs", "core_pairs")

    degrees_by_kind = {
        "user": summarize_degrees("userid", users_df),
        "movie": summarize_degrees("movieid", movies_df),
    }
    core_ratings_df = lookup_join(
        lookup_join(usable_df, users_df, "userid", "semi"), movies_df, "movieid", "semi"
    )
    return KCore(core_ratings_df, union_labelled(degrees_by_kind, "kind"))
