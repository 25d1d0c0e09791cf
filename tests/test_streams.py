"""Streams must produce the same tables regardless of micro-batch boundaries or interruptions."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from starfold.jobs import ratings
from starfold.operators.partitioning import (
    EqualRanges,
    RoundRobin,
    count_partition_rows,
)
from starfold.queries import streams
from starfold.queries.catalogue import all_queries
from starfold.queries.common import (
    NOW,
    USABLE_REQUESTS,
    create_partitioned_database,
    store_partitioned,
)
from starfold.schema import RATING_REQUESTS, RATINGS
from starfold.sources.database import Change
from starfold.streaming import ingest, runner, views
from tests.odd_tables import generate_edge_case_tables, write_table
from tests.support import assert_same_rows, connect_duckdb, collect_rows, inject_failure

SOURCE_TABLES = ("rating_inserts", "business_docs")
STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


@pytest.fixture
def rough_run(odd_dir, tmp_path, monkeypatch):
    """Stream randomly ordered edge-case data in three batches, with restarts and two failures.

    The stream restarts between batches. The second batch fails once just before its commit and
    once just after. Returns the data directory and a list that captures the stream's database.
    """
    data_dir = tmp_path / "tables"
    tables = generate_edge_case_tables()
    databases = []
    shutil.copytree(
        odd_dir,
        data_dir,
        ignore=lambda *_: [f"{source}.parquet" for source in SOURCE_TABLES],
    )
    for source in SOURCE_TABLES:
        (data_dir / f"{source}.parquet").mkdir()
        random.Random(8).shuffle(tables[source])

    def write_batch(batch_id):
        for source in SOURCE_TABLES:
            path = data_dir / f"{source}.parquet" / f"{batch_id}.parquet"
            write_table(path, source, tables[source][batch_id::3])

    def start_with_failures(stream, database, *args, **kwargs):
        def start():
            return runner.start_stream(stream, database, *args, **kwargs)

        databases.append(database)
        write_batch(0)
        start().awaitTermination()
        write_batch(1)
        for after_commit in (False, True):
            with inject_failure(Change, "publish", after_commit), pytest.raises(
                StreamingQueryException
            ):
                start().awaitTermination()
        write_batch(2)
        return start()

    for module in (ingest, views):
        monkeypatch.setattr(module, "start_stream", start_with_failures)
    return str(data_dir), databases


@pytest.mark.parametrize(
    "name", [name for name, query in STREAMING_QUERIES.items() if query.sql]
)
def test_results_are_unchanged_by_batching_restarts_and_failures(
    spark, odd_dir, rough_run, name
):
    expected = connect_duckdb(odd_dir).execute(STREAMING_QUERIES[name].sql).fetchall()
    assert expected
    assert_same_rows(STREAMING_QUERIES[name].run(spark, rough_run[0]), expected)


def test_round_robin_sequence_has_no_gaps_or_duplicates(spark, odd_dir, rough_run):
    data_dir, databases = rough_run
    inserted = streams.stream_round_robin_insert(spark, data_dir).collect()
    expected_sql = f"SELECT insert_id, userid, movieid, rating FROM {USABLE_REQUESTS}"
    assert_same_rows(
        [row[:4] for row in inserted],
        connect_duckdb(odd_dir).execute(expected_sql).fetchall(),
    )

    initial_count = len(generate_edge_case_tables()["ratings"])
    total = initial_count + len(inserted)
    database = databases[0]
    assert sorted(row[4:] for row in inserted) == [
        (n, n % 5) for n in range(initial_count, total)
    ]
    sizes = count_partition_rows(database.read("ratings_round_robin"), 5)
    assert (
        max(sizes) - min(sizes) <= 1
        and sum(sizes) == database.read(ratings.BASE_TABLE).count()
    )
    assert database.properties("ratings_round_robin")["next_insert"] == total % 5


def test_requests_are_deduplicated_across_batch_and_streaming_inserts(spark, odd_dir):
    database = create_partitioned_database(spark, odd_dir, RoundRobin(5))
    path = f"{odd_dir}/rating_inserts.parquet"
    requests = spark.read.schema(RATING_REQUESTS).parquet(path)
    with database.change() as txn:
        ratings.insert_requests(txn, requests.filter("insert_id < 400"))
    stream_df = runner.read_feed(spark, path, RATING_REQUESTS)
    ingest.insert_into_layouts(stream_df, database).awaitTermination()
    with database.change() as txn:
        ratings.insert_requests(txn, requests)
    expected = (
        connect_duckdb(odd_dir)
        .execute(f"SELECT insert_id FROM {USABLE_REQUESTS}")
        .fetchall()
    )
    assert_same_rows(
        database.read("ratings_round_robin").select("insert_id").dropna(), expected
    )


@pytest.mark.parametrize(
    "job", [streams.stream_range_insert, streams.stream_round_robin_insert]
)
def test_streaming_insert_job_is_idempotent(spark, odd_dir, database, job):
    first_run = collect_rows(job(spark, odd_dir, database.root))
    assert first_run
    assert_same_rows(job(spark, odd_dir, database.root), first_run)


def test_stream_reprocesses_source_after_base_table_reload(spark, odd_dir, database):
    stream_df = runner.read_feed(
        spark, f"{odd_dir}/rating_inserts.parquet", RATING_REQUESTS
    )
    expected = (
        connect_duckdb(odd_dir)
        .execute(f"SELECT insert_id FROM {USABLE_REQUESTS}")
        .fetchall()
    )
    for _ in range(2):
        with database.change() as txn:
            base_df = spark.createDataFrame([(1, 1, 1.0, 1)], RATINGS.schema)
            store_partitioned(txn, base_df, [EqualRanges(5)])
        ingest.insert_into_layouts(stream_df, database).awaitTermination()
        assert_same_rows(
            database.read("ratings_range").select("insert_id"), [(None,), *expected]
        )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, database, odd_dir):
    with database.change() as txn:
        txn.replace("latest_ratings", spark.range(1))
        txn.set_properties("latest_ratings", stream={"checkpoint": "lost", "batch": 0})
    stream_df = runner.read_feed(
        spark, f"{odd_dir}/rating_inserts.parquet", RATING_REQUESTS
    )
    with pytest.raises(LookupError, match="checkpoint"):
        ingest.upsert_latest_ratings(stream_df, database, NOW)


def test_late_rating_merges_sessions_in_running_stream(spark, database, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    arrival_time = generate_edge_case_tables()["rating_inserts"][0][-1]

    def process_batch(*timestamps):
        staged_file = tmp_path / f"{timestamps[0]}.parquet"
        write_table(
            staged_file,
            "rating_inserts",
            [(ts, 1, 1, 2.0, ts, True, arrival_time) for ts in timestamps],
        )
        staged_file.rename(source_dir / staged_file.name)
        query.processAllAvailable()
        return database.read("rating_sessions")["first_ts", "last_ts", "rating_count"]

    requests = runner.read_feed(spark, str(source_dir), RATING_REQUESTS)
    query = views.track_sessions(requests, database, NOW, every="100 milliseconds")
    try:
        assert_same_rows(
            process_batch(0, 3600, 5401), [(0, 0, 1), (3600, 3600, 1), (5401, 5401, 1)]
        )
        assert_same_rows(process_batch(1800), [(0, 3600, 3), (5401, 5401, 1)])
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
