"""Tests for the ML models: output structure on arbitrary data and quality on holdout data."""

import numpy as np
import pytest

from starfold.operators import tastes
from starfold.queries.common import USABLE_RATINGS
from starfold.queries.reports import GENRE_MEMBERS_SQL
from starfold.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, connect_duckdb

HOLDOUT_SQL = f"""
SELECT userid, movieid, avg(rating) AS score,
       row_number() OVER (PARTITION BY userid ORDER BY movieid) BETWEEN 11 AND 20 AS is_test
FROM {USABLE_RATINGS} GROUP BY userid, movieid
"""


def query_to_pandas(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).df()


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_out_of_fold_predictions_have_no_label_leakage(spark, odd_dir):
    tags, hasagenre, genres = read_tables(spark, odd_dir, "tags", "hasagenre", "genres")
    predictions = (
        tastes.genre_probabilities(tags, movie_genres, genres, "Comedy")
        .where("fold = 2")
        .drop("label")
        for movie_genres in (hasagenre, hasagenre.where("pmod(movieid, 5) <> 1"))
    )
    assert_same_rows(*predictions)


@pytest.mark.parametrize("genres", [4, 2048])
def test_identical_distributions_share_segment_regardless_of_genre_count(spark, genres):
    distributions = [{-1: 1.0}, dict.fromkeys(range(genres), 1 / genres)]
    df = spark.createDataFrame(
        [(distributions[n % 2],) for n in range(9)], "mix map<long, double>"
    )
    segments = tastes.describe_segments(tastes.segment_users(df)).collect()
    assert {row.size: row.centre for row in segments} == {
        5: distributions[0],
        4: distributions[1],
    }
