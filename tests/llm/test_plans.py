"""Tests for the corpus queries' physical plans and recovery from executor loss."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from starfold.llm import queries
from starfold.plans.staging import materialize
from tests.llm.corpus import edge_case_rows, random_text, write_corpus
from tests.support import assert_same_rows, losing_shuffle_output, collect_rows

PASSAGE = random_text(5, 12)


@pytest.mark.parametrize(
    "run", [queries.secret_spans, queries.benchmark_overlap, queries.exact_copy_groups]
)
def test_native_operator_plans_contain_no_python_execution(spark, tmp_path, run):
    corpus_dir = write_corpus(
        tmp_path, documents=edge_case_rows(PASSAGE), benchmark=[(1, PASSAGE)]
    )
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        assert materialize(run(spark, corpus_dir)).count() == len(
            edge_case_rows(PASSAGE)
        )
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )


@pytest.mark.parametrize("run", [queries.near_copy_components, queries.ring_shards])
def test_row_numbering_queries_recover_from_lost_shuffle_output(
    spark, sample_dir, many_tasks, run
):
    expected = collect_rows(run(spark, sample_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(run(spark, sample_dir), expected)
