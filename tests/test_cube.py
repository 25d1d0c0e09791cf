from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest

from starfold.operators.cube import build_ratings_cube
from starfold.queries.common import NOW
from starfold.schema import RATINGS
from tests.costs import collect_shuffle_stats
from tests.support import assert_same_rows


@pytest.mark.parametrize("hot_users", [[], [7, None]])
def test_subtotals_per_user_are_exact_and_not_shuffled(spark, hot_users):
    users = [*range(1000), *hot_users * 1500]
    rows = [(user, n % 2, n % 5 + 0.5, n % 3 - 1) for n, user in enumerate(users)]
    cells = defaultdict(list)
    for user, movie, rating, ts in rows:
        genres, decade = (["4", "5"], "1990") if movie else (["unknown"], "unknown")
        year = "1970" if ts >= 0 else "unknown"
        for cell in product([*genres, "all"], [decade, "all"], [year, "all"]):
            cells[cell].append((user, rating))
    expected = []
    for cell, cell_rows in cells.items():
        user_ids, ratings = zip(*cell_rows)
        expected.append(
            (*cell, len(ratings), len(set(user_ids) - {None}), fmean(ratings))
        )

    movies = spark.createDataFrame(
        [(1, "Made Up (1995)")], "movieid long, title string"
    )
    movie_genres = spark.createDataFrame([(1, 4), (1, 5)], "movieid long, genreid long")
    cube = build_ratings_cube(
        spark.createDataFrame(rows, RATINGS.schema), movies, movie_genres, NOW
    )
    assert_same_rows(cube, expected)
    assert max(shuffle.rows for shuffle in collect_shuffle_stats(lambda: cube)) <= len(
        rows
    )
