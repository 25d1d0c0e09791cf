from starfold.operators.tastes import user_genre_distributions
from tests.costs import max_rows_per_task


def test_user_genre_distributions_limit_rows_per_task(spark):
    ratings = spark.range(8000).selectExpr("id div 10 AS userid", "id % 40 AS movieid")
    movie_genres = spark.range(80).selectExpr(
        "id div 2 AS movieid", "id % 9 AS genreid"
    )
    assert (
        max_rows_per_task(lambda: user_genre_distributions(ratings, movie_genres), 500)
        <= 500
    )
