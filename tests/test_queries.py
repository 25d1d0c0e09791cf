"""Check each built-in query for unscalable plans and against its reference SQL, if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from starfold.plans.staging import scratch_scope
from starfold.queries.catalogue import all_queries
from tests.support import assert_same_rows, connect_duckdb

QUERIES = all_queries()

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)
# The only intentional cross join: all pairs of genres.
GENRE_CROSS_JOIN = re.compile(
    r"(CartesianProduct|BroadcastNestedLoopJoin).*a_genreid.*b_genreid.*"
)

write_parquet = DataFrameWriter.parquet


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not UNSCALABLE_OPERATORS.search(GENRE_CROSS_JOIN.sub("", plan)), plan


def write_if_scalable(writer, *args, **kwargs):
    assert_scalable(writer._df)
    write_parquet(writer, *args, **kwargs)


def check_query(spark, query, data_dir, has_rows):
    with scratch_scope():
        result = query.run(spark, data_dir)
        assert_scalable(result)
        if query.sql is None:
            assert bool(result.collect()) == has_rows
            return
        expected = connect_duckdb(data_dir).execute(query.sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run all selected cases in a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures = {}
    with mock.patch.object(DataFrameWriter, "parquet", write_if_scalable):
        pool = ThreadPoolExecutor(6)
        for case in cases:
            name, data_fixture = case["name"], case["tables"]
            args = (
                QUERIES[name],
                request.getfixturevalue(data_fixture),
                data_fixture != "empty_dir",
            )
            futures[name, data_fixture] = pool.submit(check_query, spark, *args)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()
