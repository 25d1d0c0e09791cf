"""Train/test splits of the ratings table and the ratings file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starfold.functions.ratings import RATING_ORDER
from starfold.jobs.exports import split_ratings_file
from starfold.operators.splits import HOLDOUTS, assign_folds, hold_out_per_user
from starfold.plans.staging import scratch_folder
from starfold.queries.common import NUMBERED_RATINGS
from starfold.schema import RATINGS
from starfold.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

FOLD_OF_ORDINAL = "least(ordinal // nullif(count(*) OVER () // 5, 0) + 1, 5)::INT"


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every ratings row to one of five contiguous cross-validation folds."""
    folds = assign_folds(read_table(spark, data_dir, "ratings"), RATING_ORDER)
    return folds.select("ordinal", *RATINGS.columns, "fold")


KFOLD_SPLIT_SQL = f"""
SELECT ordinal, userid, movieid, rating, ts, {FOLD_OF_ORDINAL} AS fold FROM {NUMBERED_RATINGS}
"""


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's first ten ratings, capping the test set at 20% of all rows."""
    ratings = read_table(spark, data_dir, "ratings")
    split = hold_out_per_user(
        ratings, RATING_ORDER, *HOLDOUTS["ra"], max_test=ratings.count() // 5
    )
    return split.select("userid", "user_row", "movieid", "rating", "ts", "is_test")


PER_USER_HOLDOUT_SQL = f"""
SELECT userid, user_row, movieid, rating, ts,
       user_row <= 10 AND (
           max_test = 0 OR count(*) FILTER (user_row <= 10) OVER (ORDER BY ordinal) <= max_test
       ) AS is_test
FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ordinal) AS user_row,
             count(*) OVER () // 5 AS max_test
      FROM {NUMBERED_RATINGS})
"""


def split_ratings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings file into 14 train/test outputs and return each line's assignments."""
    path = table_path(data_dir, "rating_lines")
    output_dir = scratch_folder(spark, "splits")
    lines, line_counts = split_ratings_file(spark, path, output_dir)
    logger.info("lines per output in %s: %s", output_dir, line_counts)
    return lines.select("line_no", "fold", "ra_test", "rb_test")


SPLIT_RATINGS_FILES_SQL = f"""
SELECT line_no, {FOLD_OF_ORDINAL} AS fold, own <= 10 AS ra_test, own BETWEEN 11 AND 20 AS rb_test
FROM (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS ordinal,
             row_number() OVER (PARTITION BY split_part(line, '::', 1) ORDER BY line_no) AS own
      FROM rating_lines)
"""
