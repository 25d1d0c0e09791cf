"""Datasets derived from the movie database: a public release, a k-core, a deduplicated catalogue."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfold.jobs import datasets
from starfold.plans.joins import union_labelled
from starfold.plans.staging import scratch_folder
from starfold.queries.common import (
    HAS_IDS,
    NOW,
    IS_VALID_TIMESTAMP,
    IS_VALID_RATING,
    output_database,
)
from starfold.queries.loading import PLAIN_RATING
from starfold.sources.tables import read_table

logger = logging.getLogger(__name__)


def publish_rating_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = "release:",
) -> DataFrame:
    """Publish the database as three sorted text files with consistently pseudonymized user ids."""
    read = partial(read_table, spark, data_dir)
    output_dir = output or scratch_folder(spark, "release")
    release = datasets.publish_release(read, output_dir, secret, NOW)
    logger.info("released in %s: %s", output_dir, release.counts)
    return union_labelled(release.files, "file_name")


def _one_line_sql(text: str) -> str:
    return f"rtrim(translate({text}, chr(10) || chr(13), '  '), ' ')"


PUBLISH_RATING_DATASET_SQL = f"""
WITH latest AS (
    SELECT * FROM ratings SEMI JOIN movies USING (movieid) WHERE {HAS_IDS} AND {IS_VALID_RATING} AND {IS_VALID_TIMESTAMP}
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, rating DESC) = 1),
facts AS (
    SELECT 'ratings' AS file_name, userid, movieid, ltrim({PLAIN_RATING}, '-') AS text, ts
    FROM latest QUALIFY count(*) OVER (PARTITION BY userid) >= 20
    UNION
    SELECT 'tags', userid, movieid, {_one_line_sql("content")}, ts
    FROM tags JOIN taginfo USING (tagid) SEMI JOIN movies USING (movieid)
    WHERE {HAS_IDS} AND {IS_VALID_TIMESTAMP} AND content IS NOT NULL),
names AS (
    SELECT movieid, string_agg(DISTINCT label, '|' ORDER BY label) AS names
    FROM hasagenre JOIN (SELECT *, {_one_line_sql("name")} AS label FROM genres) USING (genreid)
    GROUP BY 1),
lines AS (
    SELECT file_name, dense_rank() OVER (ORDER BY sha256('release:' || userid)) AS number, movieid,
           concat_ws('::', number, movieid, text, ts) AS line
    FROM facts
    UNION ALL
    SELECT 'movies', 0, movieid, concat(movieid, '::', {_one_line_sql("title")}, '::', names)
    FROM movies LEFT JOIN names USING (movieid))
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY number, movieid, line) AS line_no, line
FROM lines
"""


def dense_rating_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings k-core with at least twenty movies per user and ten raters per movie."""
    ratings = read_table(spark, data_dir, "ratings")
    return datasets.write_k_core(ratings, output_database(spark, output))


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge movies with near-duplicate titles and remap their fact rows to the canonical movie."""
    read = partial(read_table, spark, data_dir)
    return datasets.merge_movies(read, output_database(spark, output))
