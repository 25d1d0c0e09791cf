from starfold.operators.partitioning import RoundRobin, find_key_violations
from tests.costs import max_rows_per_task


def test_round_robin_key_check_limits_rows_per_task(spark):
    key_columns = ["userid", "movieid"]
    df = spark.range(8000).selectExpr(
        "id div 9 AS userid", "id AS movieid", "id AS insert_id"
    )

    def check_keys():
        return find_key_violations(
            RoundRobin(5).place(df, key_columns).rows, key_columns
        )

    assert max_rows_per_task(check_keys, 500) <= 500
