"""Movie and user affinity queries derived from the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import affinity
from starfold.operators.recommendations import recommend_from_likes
from starfold.queries.common import HAS_IDS, USABLE_RATINGS, USER_MOVIE_PAIRS
from starfold.sources.tables import read_table

_LIKES = f"""(
    SELECT *, count(*) OVER (PARTITION BY movieid) AS likers
    FROM (SELECT DISTINCT userid, movieid FROM ratings
          WHERE {HAS_IDS} AND rating BETWEEN 4 AND 5))"""


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies by cosine similarity of user ratings."""
    return affinity.similar_movies(read_table(spark, data_dir, "ratings"))


MOVIE_SIMILARITY_SQL = f"""
WITH scores AS (
    SELECT *, sqrt(sum(score * score) OVER (PARTITION BY movieid)) AS norm
    FROM (SELECT userid, movieid, avg(rating) AS score FROM {USABLE_RATINGS} GROUP BY ALL)),
pairs AS (
    SELECT a.movieid, b.movieid AS other_movieid, count(*) AS common_users,
           sum(a.score * b.score) / nullif(max(a.norm * b.norm), 0) AS similarity
    FROM scores a JOIN scores b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL HAVING common_users >= 5 AND similarity > 0)
SELECT movieid,
       row_number() OVER (
           PARTITION BY movieid ORDER BY round(similarity, 9) DESC, other_movieid)::INT AS place,
       other_movieid, common_users, similarity
FROM pairs QUALIFY place <= 10
"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user from the nearest neighbours of their liked movies."""
    return recommend_from_likes(read_table(spark, data_dir, "ratings"))


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH likes AS {_LIKES},
neighbours AS (
    SELECT a.movieid, b.movieid AS other, count(*) / (a.likers + b.likers - count(*)) AS closeness
    FROM likes a JOIN likes b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY a.movieid, b.movieid, a.likers, b.likers HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY a.movieid ORDER BY closeness DESC, other) <= 10),
scores AS (
    SELECT userid, other AS movieid, sum(closeness) AS score
    FROM likes JOIN neighbours USING (movieid) GROUP BY 1, 2)
SELECT userid,
       row_number() OVER (PARTITION BY userid ORDER BY round(score, 9) DESC, movieid)::INT AS place,
       movieid, score
FROM scores ANTI JOIN ratings USING (userid, movieid) QUALIFY place <= 10
"""


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with one or two movies as the antecedent."""
    return affinity.liking_rules(read_table(spark, data_dir, "ratings"))


LIKED_MOVIE_RULES_SQL = f"""
WITH likes AS {_LIKES},
given AS (
    SELECT *, count(*) OVER (PARTITION BY ids) AS given_users FROM (
        SELECT userid, [movieid] AS ids FROM likes
        UNION ALL
        SELECT a.userid, [a.movieid, b.movieid]
        FROM likes a JOIN likes b ON a.userid = b.userid AND a.movieid < b.movieid)
    QUALIFY given_users >= 10)
SELECT array_to_string(ids, ',') AS if_movieids, movieid AS then_movieid, count(*) AS support,
       count(*) / given_users AS confidence,
       count(*) / given_users * (SELECT count(DISTINCT userid) FROM likes) / likers AS lift
FROM given JOIN likes USING (userid) WHERE NOT list_contains(ids, movieid)
GROUP BY ids, movieid, given_users, likers HAVING support >= 10 AND confidence >= 0.5
"""


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by audience overlap, such as a film series."""
    return affinity.cluster_movies(read_table(spark, data_dir, "ratings"))


MOVIE_CLUSTERS_SQL = f"""
WITH RECURSIVE seen AS (SELECT *, count(*) OVER (PARTITION BY movieid) AS n FROM {USER_MOVIE_PAIRS}),
links AS (
    SELECT a.movieid, b.movieid AS other FROM seen a JOIN seen b USING (userid)
    GROUP BY a.movieid, b.movieid, a.n, b.n HAVING count(*) >= 3 AND 11 * count(*) >= a.n + b.n),
reached(movieid, origin) AS (
    SELECT movieid, movieid FROM seen
    UNION SELECT other, origin FROM reached JOIN links USING (movieid))
SELECT movieid, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by a damped random walk (PageRank) over the user-movie graph of likes."""
    return affinity.walk_rank(read_table(spark, data_dir, "ratings"))


def _random_walk_step_sql(step: int) -> str:
    return f"""
    scores{step + 1} AS (
        SELECT movieid, likers, start, 0.15 * start + 0.85 * sum(returned) AS score
        FROM (SELECT movieid, likers, start,
                     avg(score / likers) OVER (PARTITION BY userid) AS returned
              FROM likes JOIN scores{step} USING (movieid, likers))
        GROUP BY movieid, likers, start)"""


MOVIE_WALK_RANK_SQL = f"""
WITH likes AS {_LIKES},
scores0 AS (
    SELECT *, 1 / count(*) OVER () AS start, start AS score
    FROM (SELECT DISTINCT movieid, likers FROM likes)),
{",".join(map(_random_walk_step_sql, range(10)))}
SELECT movieid, likers, score FROM scores10
"""
