"""Genre models: cluster users by genre preference and predict a movie's genre from its tags."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    map_keys,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from starfold.functions.literals import array_literal
from starfold.functions.ratings import has_ids
from starfold.operators.genres import members
from starfold.operators.splits import FOLDS
from starfold.plans.joins import lookup_join, mark_present
from starfold.plans.parallel import map_concurrently
from starfold.plans.ranking import aggregate_by_key
from starfold.plans.staging import materialize


def user_genre_distributions(
    ratings: DataFrame, links: DataFrame, min_movies: int = 10
) -> DataFrame:
    """Return ``movie_count`` and ``mix`` for users with at least ``min_movies`` movies and a genre.

    ``mix`` maps each genre to its share of the genre links across the user's distinct movies.
    """
    per_movie = links.groupBy("movieid").agg(collect_list("genreid").alias("genres"))
    genres_and_overall = concat(coalesce("genres", array()), array(lit(None)))
    is_genre = col("genreid").isNotNull()
    movie_count = col("count")

    def count_genres(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .select("userid", explode(genres_and_overall).alias("genreid"))
            .groupBy("userid", "genreid")
            .count()
            .groupBy("userid")
            .agg(
                F.max(movie_count).alias("movie_count"),
                F.sum(when(is_genre, movie_count)).alias("link_count"),
                collect_list(when(is_genre, struct("genreid", movie_count))).alias(
                    "per_genre"
                ),
            )
        )

    user_movies = ratings.filter(has_ids()).select("userid", "movieid")
    with_genres = lookup_join(user_movies, per_movie, "movieid")
    per_user = aggregate_by_key(
        with_genres, ["userid"], count_genres, user_movies, fan_out=2
    )
    distribution = transform_values(
        map_from_entries("per_genre"), lambda _, n: n / col("link_count")
    )
    active_users = per_user.filter(
        (col("movie_count") >= min_movies) & (col("link_count") > 0)
    )
    return active_users.select("userid", "movie_count", distribution.alias("mix"))


def segment_users(
    distributions: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` to ``user_genre_distributions`` from the lowest-cost k-means run.

    Centroids have one dimension per genre in use, so those genre ids are collected to the driver.
    """
    distributions = materialize(distributions)
    distinct_genres = distributions.select(
        explode(map_keys("mix")).alias("genreid")
    ).distinct()
    genres = sorted(row.genreid for row in distinct_genres.collect())
    if not genres:
        return distributions.withColumn("segment", lit(0))
    shares = transform(
        array_literal(genres, "bigint"),
        lambda genre: zeroifnull(try_element_at("mix", genre)),
    )
    vectors = distributions.withColumn("features", array_to_vector(shares))

    def fit(seed: int) -> KMeansModel:
        # For wide vectors Spark would pick a solver that fails with fewer points than clusters.
        kmeans = KMeans(
            k=num_segments, seed=seed, tol=2e-3, solver="row", predictionCol="segment"
        )
        return kmeans.fit(vectors)

    models = map_concurrently(distributions.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``size`` and ``centre``, the mean genre distribution of its users."""
    entries = sort_array(collect_list(struct("genreid", "total")))
    centroid = transform_values("totals", lambda _, total: total / col("size"))
    return (
        segmented.select(
            "segment", posexplode("mix").alias("position", "genreid", "share")
        )
        .groupBy("segment", "genreid")
        .agg(
            F.sum("share").alias("total"), count_if(col("position") == 0).alias("users")
        )
        .groupBy("segment")
        .agg(F.sum("users").alias("size"), map_from_entries(entries).alias("totals"))
        .select("segment", "size", centroid.alias("centre"))
    )


def genre_probabilities(
    tags: DataFrame,
    hasagenre: DataFrame,
    genres: DataFrame,
    genre: str,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Predict the ``probability`` that each tagged movie belongs to ``genre`` from its tags alone.

    ``label`` comes from the genre links and is null for a movie without any. Movies are assigned
    to folds by id, and each is scored by a naive Bayes model trained on the labelled movies in the
    other folds, so the probability can be used to detect label errors. The models are count-based,
    so a single aggregation yields all of them by subtracting each fold's counts from the total.
    """
    movie_tags = materialize(tags.select("movieid", "tagid").dropna().distinct())
    movies = materialize(
        _label_movies(
            movie_tags, hasagenre, members(hasagenre, genres, genre), num_folds
        )
    )
    counts = [count_if("label").alias("positive"), count("label").alias("labelled")]
    per_fold = movies.groupBy("fold").agg(*counts).collect()

    def compute_out_of_fold_base_rate(fold: int) -> float:
        other_folds = [total for total in per_fold if total.fold != fold]
        return (sum(row.positive for row in other_folds) + 1) / (
            sum(row.labelled for row in other_folds) + 2
        )

    def sum_other_folds(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("tagid")) - col(column)

    base_rates = array_literal(
        [compute_out_of_fold_base_rate(fold + 1) for fold in range(num_folds)], "double"
    )
    base_rate = base_rates[col("fold") - 1]
    # Smooth towards the base rate with a pseudocount of 2 so rare tags don't get extreme weights.
    tag_rate = (sum_other_folds("positive") + 2 * base_rate) / (
        sum_other_folds("labelled") + 2
    )
    labelled_tags = lookup_join(movie_tags, movies, "movieid")
    evidence = (_log_odds(tag_rate) - _log_odds(base_rate)).alias("evidence")
    weights = (
        labelled_tags.groupBy("tagid", "fold")
        .agg(*counts)
        .select("tagid", "fold", evidence)
    )
    # A movie's tags are highly correlated, so divide their evidence by the square root of the count.
    log_odds = _log_odds(base_rate) + F.sum("evidence") / sqrt(count("*"))
    return (
        lookup_join(labelled_tags, weights, ["tagid", "fold"])
        .groupBy("movieid", "fold", "label")
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
    )


def _label_movies(
    movie_tags: DataFrame, hasagenre: DataFrame, genre_movies: DataFrame, num_folds: int
) -> DataFrame:
    movies = mark_present(
        movie_tags.select("movieid").distinct(), hasagenre, "movieid", "linked"
    )
    return mark_present(movies, genre_movies, "movieid", "in_genre").select(
        "movieid",
        (pmod("movieid", num_folds) + 1).cast("int").alias("fold"),
        when(col("linked"), col("in_genre")).alias("label"),
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
