import pytest

from starfold.operators.reports import running_averages
from starfold.plans import ordering
from starfold.queries.common import NOW
from tests.costs import max_rows_per_task


@pytest.mark.parametrize("hot_from", [10**6, 1000])
def test_running_averages_limit_rows_per_task(spark, monkeypatch, hot_from):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", hot_from)
    columns = "least(id div 50, 60) AS movieid", "id AS ts", "3D AS rating"
    ratings = spark.range(8000).selectExpr(*columns)
    assert max_rows_per_task(lambda: running_averages(ratings, NOW), 500) <= 500
