"""Set-similarity join that finds pairs of users who rated mostly the same movies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from starfold.operators.affinity import viewings
from starfold.plans.joins import lookup_join, prefix_columns, salted_join
from starfold.plans.ordering import with_running_sums
from starfold.plans.parallel import ensure_parallelism
from starfold.plans.staging import materialize

_PREFIX_MATCHES = 3
_HASHES_PER_BAND = 3
_EPSILON = 1e-9


def find_similar_users(
    ratings: DataFrame,
    min_similarity: float = 0.5,
    min_movies: int = 20,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Find user pairs with at least ``min_movies`` movies each and a high Jaccard similarity.

    There are no false positives and the metrics are exact. Two users are compared if they share a
    MinHash band, which has a false negative rate of at most ``miss_rate``. Within a band they must
    also pass the lossless prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", WWW 2008): with movies sorted rarest first, similar users have overlapping prefixes,
    so popular movies generate no candidates. The same algorithm is used for all input sizes.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    if not 0 < miss_rate < 1:
        raise ValueError(f"miss_rate must lie between 0 and 1, not {miss_rate}")
    user_movies = materialize(viewings(ratings))
    sizes = user_movies.groupBy("userid").agg(count("*").alias("size"))
    active_user_movies = materialize(
        lookup_join(
            user_movies, sizes.filter(col("size") >= min_movies), "userid", "inner"
        )
    )
    min_overlap = max(int(min_similarity * min_movies), 1)
    bands = _shared_lsh_bands(active_user_movies, min_similarity, miss_rate)
    candidates = materialize(
        _find_candidate_pairs(
            active_user_movies, bands, min_similarity, min(_PREFIX_MATCHES, min_overlap)
        )
    )

    movies = active_user_movies.select("userid", "movieid")
    overlap = col("common_movies")
    similarity = overlap / (col("size") + col("other_size") - overlap)
    return (
        salted_join(candidates, movies, ["userid"])
        .join(
            movies.toDF("other_userid", "movieid"),
            ["other_userid", "movieid"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("common_movies"))
        .filter(similarity >= min_similarity)
        .select(
            least("userid", "other_userid").alias("userid"),
            greatest("userid", "other_userid").alias("other_userid"),
            overlap,
            similarity.alias("similarity"),
        )
    )


def _find_candidate_pairs(
    user_movies: DataFrame, bands: DataFrame, min_similarity: float, min_matches: int
) -> DataFrame:
    """Return pairs that share a band and at least ``min_matches`` movies in their prefixes."""
    size = col("size")
    other_size = col("other_size")

    def is_in_prefix(side: str, overlap: Column) -> Column:
        return (
            col(f"{side}size") - col(f"{side}position") + min_matches
            >= overlap - _EPSILON
        )

    movie_frequencies = user_movies.groupBy("movieid").agg(count("*").alias("audience"))
    with_frequency = lookup_join(user_movies, movie_frequencies, "movieid")
    sizes = user_movies.groupBy("userid").count()
    rarest_first = ["audience", "movieid"]
    prefixes = materialize(
        with_running_sums(
            with_frequency, ["userid"], rarest_first, {"position": lit(1)}, sizes
        )
        .filter(is_in_prefix("", min_similarity * size) & (col("audience") > 1))
        .select("userid", "movieid", "size", "position")
    )
    join_keys = ["movieid", "band"]
    entries = lookup_join(ensure_parallelism(prefixes), bands, "userid", "inner")
    min_overlap_ratio = min_similarity / (1 + min_similarity)
    min_overlap = min_overlap_ratio * (size + other_size)
    smaller_set_entries = entries.filter(is_in_prefix("", min_overlap_ratio * 2 * size))
    has_lower_id = col("other_userid") < col("userid")
    return (
        salted_join(
            entries, prefix_columns(smaller_set_entries, "other_", join_keys), join_keys
        )
        .filter((other_size < size) | ((other_size == size) & has_lower_id))
        .filter(is_in_prefix("", min_overlap) & is_in_prefix("other_", min_overlap))
        .groupBy("userid", "size", "other_userid", "other_size")
        .agg(count_distinct("movieid").alias("count"))
        .filter(col("count") >= min_matches)
        .drop("count")
    )


def _shared_lsh_bands(
    user_movies: DataFrame, min_similarity: float, miss_rate: float
) -> DataFrame:
    """Return each ``userid`` with every LSH ``band`` it shares with another user."""
    num_bands = math.ceil(-math.log(miss_rate) / min_similarity**_HASHES_PER_BAND)
    minhashes = (
        F.min(xxhash64("movieid", "number", lit(row)))
        for row in range(_HASHES_PER_BAND)
    )
    signatures = materialize(
        ensure_parallelism(user_movies)
        .withColumn("number", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("userid", "number")
        .agg(xxhash64(*minhashes).alias("band"))
        .drop("number")
    )
    shared_bands = signatures.groupBy("band").count().filter(col("count") > 1)
    return materialize(lookup_join(signatures, shared_bands, "band", "left_semi"))
