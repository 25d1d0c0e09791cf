from starfold.operators.partitioning import LeastLoaded
from tests.costs import max_rows_per_task


def test_least_loaded_assignment_limits_rows_per_task(spark):
    scheme = LeastLoaded([9, 0, 4])
    requests = spark.range(8000)
    assert max_rows_per_task(lambda: scheme.place(requests, ["id"]).rows, 500) <= 500
