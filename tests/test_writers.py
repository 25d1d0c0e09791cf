import pytest
from pyspark.sql import DataFrameWriter

from starfold.jobs.layouts import append_to_layout, store_layout
from starfold.operators.partitioning import EqualRanges

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record each write's writer limit: how many partitions a task can write without sorting."""
    writer_limits = []
    real_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        real_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writer_limits


@pytest.fixture
def ratings(spark):
    return spark.range(11).selectExpr("id / 2 AS rating")


def test_append_to_layout_avoids_sort(database, ratings, open_files):
    with database.change() as change:
        store_layout(change, "layout", EqualRanges(5).place(ratings))
        append_to_layout(change, "layout", ratings, [])
    assert open_files[1] > 5 and database.read("layout").count() == 22


def test_store_layout_avoids_sort(spark, database, ratings, open_files):
    original_conf = spark.conf.getAll
    with database.change() as change:
        store_layout(change, "layout", EqualRanges(5).place(ratings))
    assert open_files[0] > 5 and spark.conf.getAll == original_conf
    assert [database.read("layout", [part]).count() for part in range(5)] == [
        3,
        2,
        2,
        2,
        2,
    ]


def test_store_layout_respects_session_writer_limit(
    configure, database, ratings, open_files
):
    configure({MAX_CONCURRENT_WRITERS_KEY: "2"})
    with database.change() as change:
        store_layout(change, "layout", EqualRanges(5).place(ratings))
    assert (
        open_files == [2] and database.spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "2"
    )
