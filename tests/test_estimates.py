"""Check that each approximate query is within its stated error bound of the exact result."""

import random
from collections import Counter

import pytest

from starfold.operators import twins
from starfold.queries import estimates
from starfold.queries.common import LINKS, IS_VALID_TIMESTAMP, USER_MOVIE_PAIRS
from starfold.sources.tables import read_table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb

pytestmark = pytest.mark.usefixtures("many_tasks")

EXACT_SIMILAR_USERS_SQL = f"""
WITH seen AS (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM {USER_MOVIE_PAIRS} QUALIFY n >= 20)
SELECT a.userid, b.userid, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
FROM seen a JOIN seen b ON a.movieid = b.movieid AND a.userid < b.userid
GROUP BY a.userid, b.userid, a.n, b.n HAVING similarity >= 0.5
"""


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_last_column_is_close(estimated, expected):
    actual = {tuple(row[:-1]): row[-1] for row in estimated.collect()}
    assert actual == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=0.05, abs=2
    )


def test_genre_audiences(spark, data_dir):
    sql = f"""
        WITH fans AS (
            SELECT DISTINCT genreid, userid FROM {USER_MOVIE_PAIRS} JOIN {LINKS} USING (movieid)),
        ids AS (SELECT DISTINCT genreid AS id FROM fans)
        SELECT a.id, b.id, count(DISTINCT userid)
        FROM ids a JOIN ids b ON a.id <= b.id JOIN fans ON genreid IN (a.id, b.id) GROUP BY ALL"""
    estimated = estimates.approx_genre_audiences(spark, data_dir)
    assert_last_column_is_close(estimated, run_exact_query(data_dir, sql))


def test_rolling_active_users(spark, data_dir):
    sql = f"""
        SELECT DATE '1970-01-01' + (ts // 86400 + age)::INT, count(*) FILTER (age = 0) AS own_rows,
               count(DISTINCT userid)
        FROM (SELECT userid, ts FROM ratings UNION ALL SELECT userid, ts FROM tags),
             range(30) ages(age)
        WHERE userid IS NOT NULL AND {IS_VALID_TIMESTAMP} GROUP BY 1 HAVING own_rows > 0"""
    estimated = estimates.approx_rolling_active_users(spark, data_dir)
    assert_last_column_is_close(estimated, run_exact_query(data_dir, sql))


def assert_heavy_hitters_found(spark, data_dir):
    sql = "SELECT movieid, count(*) FROM ratings WHERE movieid IS NOT NULL GROUP BY 1"
    counts = dict(run_exact_query(data_dir, sql))
    total = sum(counts.values())
    actual = dict(estimates.approx_heavy_movies(spark, data_dir).collect())
    assert {
        movie for movie, count in counts.items() if count >= 0.002 * total
    } <= actual.keys()
    for movie, estimate in actual.items():
        assert abs(estimate - counts[movie]) <= 0.001 * total <= counts[movie]


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    movies = [
        *range(100, 90_100),
        *(movie for movie in range(50) for _ in range(8 * movie)),
    ]
    random.Random(2).shuffle(movies)
    ratings = [(1, movie, None, None) for movie in movies]
    assert_heavy_hitters_found(spark, write_tables(tmp_path, {"ratings": ratings}))


def test_balanced_bounds(spark, data_dir):
    timestamps = [
        ts
        for (ts,) in run_exact_query(
            data_dir, f"SELECT ts FROM ratings WHERE {IS_VALID_TIMESTAMP}"
        )
    ]
    partitions = sorted(estimates.approx_balanced_bounds(spark, data_dir).collect())
    assert [p.part_id for p in partitions] == list(range(5)) and partitions[
        4
    ].upper_ts == max(timestamps)
    cumulative = 0
    for part_id, upper_ts, size in partitions:
        cumulative += size
        assert upper_ts in timestamps and cumulative == sum(
            ts <= upper_ts for ts in timestamps
        )
        num_below = cumulative - timestamps.count(upper_ts)
        assert (
            num_below / len(timestamps) - 0.002
            <= (part_id + 1) / 5
            <= cumulative / len(timestamps) + 0.002
        )


def assert_most_similar_users_found(spark, data_dir):
    expected = set(run_exact_query(data_dir, EXACT_SIMILAR_USERS_SQL))
    actual = [
        tuple(row) for row in estimates.approx_similar_users(spark, data_dir).collect()
    ]
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 100
    assert set(actual) <= expected


def test_similar_users_has_full_recall_at_low_miss_rate(spark, data_dir):
    expected = run_exact_query(data_dir, EXACT_SIMILAR_USERS_SQL)
    ratings = read_table(spark, data_dir, "ratings")
    assert expected
    assert_same_rows(twins.find_similar_users(ratings, miss_rate=1e-6), expected)


def test_similar_users_when_every_movie_has_over_1000_raters(spark, tmp_path):
    rng, ratings = random.Random(7), []
    for pair_id in range(2600):
        movies = rng.sample(range(90), 40)
        offset = 6 if pair_id < 150 else 20
        ratings += [(pair_id, movie, None, None) for movie in movies[:20]]
        ratings += [
            (-1 - pair_id, movie, None, None) for movie in movies[offset : offset + 20]
        ]
    assert min(Counter(row[1] for row in ratings).values()) > 1000
    assert_most_similar_users_found(spark, write_tables(tmp_path, {"ratings": ratings}))


def test_similar_users_near_threshold(spark, tmp_path):
    rng, ratings = random.Random(6), []
    for pair_id in range(200):
        movies = rng.sample(range(400), 40)
        offset = rng.randrange(21)
        ratings += [
            (pair_id, movie, None, None)
            for movie in movies[: offset + rng.randint(19, 22)]
        ]
        ratings += [(-1 - pair_id, movie, None, None) for movie in movies[offset:] * 2]
    assert_most_similar_users_found(spark, write_tables(tmp_path, {"ratings": ratings}))
