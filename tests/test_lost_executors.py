"""Jobs that depend on partition IDs must return the same result when stages are recomputed."""

import pytest

from starfold.queries.catalogue import all_queries
from tests.support import assert_same_rows, connect_duckdb, losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["insert_admission", "round_robin_partition", "movie_clusters"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, many_tasks, name
):
    query = all_queries()[name]
    expected = connect_duckdb(sample_dir).execute(query.sql).fetchall()
    with losing_shuffle_output(spark):
        assert_same_rows(query.run(spark, sample_dir), expected)
