"""Tests for the movie database jobs. All dump files, including invalid records, are synthetic."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from starfold.cli import main
from starfold.errors import IntegrityError
from starfold.jobs import movie_db
from starfold.jobs.ratings import insert_requests, partition_base_table
from starfold.jobs.reports import STANDARD_TABLES, run_standard_reports
from starfold.operators import quality
from starfold.operators.genres import members
from starfold.operators.partitioning import RoundRobin
from starfold.queries.common import NOW, create_input_database
from starfold.schema import (
    DIMENSION_TABLES,
    FACT_TABLES,
    RATING_REQUESTS,
    RATINGS,
    TAGS,
)
from starfold.sources.database import Change
from starfold.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, collect_rows, inject_failure

VALID_LINES = {
    "users": ["1%Ann   ", "2%Bo"],
    "movies": ["1%100\\% Fun ", "2%Tears", "3%Unrated"],
    "taginfo": ["1%witty"],
    "genres": ["1%Comedy  ", "2%Romance"],
    "ratings": ["1%1%4%10", "2%1%3.0%\\N", "1%2%5%10", "2%2%\\N%10"],
    "tags": [],
    "hasagenre": ["1%1", "1%2", "2%2", "3%1"],
}


def write_dump(dump_dir, **extra_lines):
    dump_dir.mkdir(exist_ok=True)
    for name, lines in VALID_LINES.items():
        (dump_dir / f"{name}.dat").write_text(
            "\n".join(lines + extra_lines.get(name, []))
        )
    return str(dump_dir)


def test_load_and_report_succeeds_after_interrupted_run(spark, database, tmp_path):
    dump = write_dump(tmp_path / "in")
    run = partial(movie_db.load_and_report, spark, dump, database.root, 2, NOW)
    with inject_failure(Change, "publish"), pytest.raises(InterruptedError):
        run()
    assert database.table_names() == []
    run()
    expected = {
        "users": [(1, "Ann"), (2, "Bo")],
        "query1": [("Comedy", 2), ("Romance", 2)],
        "query2": [("Comedy", 3.5), ("Romance", 4.0)],
        "query3": [],
        "query4": [(1, "100% Fun "), (3, "Unrated")],
        "query5": [("100% Fun ", 3.5), ("Tears", 5.0)],
        "query6": [(3.5,)],
        "query7": [(3.5,)],
        "query8": [(5.0,)],
        "query9": [(1, 3.0), (2, None)],
        "comedyonly": [(1, 1), (3, 1)],
        "romanceonly": [(1, 2), (2, 2)],
        "romcom": [(1,)],
        "romancebutnotcomedy": [(2,)],
    }
    for name, rows in expected.items():
        assert_same_rows(database.read(name), rows)
    for name, columns in {**STANDARD_TABLES, "ratings": RATINGS.columns}.items():
        assert pq.read_table(tmp_path / "database" / name).column_names == list(columns)
    assert_same_rows(spark.table("query2"), expected["query2"])


def test_rejected_lines_do_not_count_as_duplicate_or_parent_keys(
    spark, database, tmp_path
):
    verdicts_by_line = {
        "3%1%4%10": "orphan",
        "1%3%6%10": "out_of_range",
        "01%1%2%10": "duplicate_key",
        "\\N%1%9%10": "null_key",
        "1%1": "malformed",
    }
    dump = write_dump(
        tmp_path / "in",
        users=["3%" + "x" * 21],
        ratings=[*verdicts_by_line, "1%3%1%10"],
    )
    loaded_db = movie_db.load(spark, dump, database.root, NOW)
    quarantined = dict(loaded_db.read("quarantine")["line", "verdict"].collect())
    assert quarantined == {**verdicts_by_line, "3%" + "x" * 21: "too_long"}
    assert_same_rows(loaded_db.read("ratings").filter("movieid = 3"), [(1, 3, 1.0, 10)])


def test_strict_load_fails_invalid_files_and_blocks_dependent_tables(
    spark, database, tmp_path
):
    dump = write_dump(tmp_path / "in", genres=["1%Again", "x"], ratings=["9%1%1%1"])
    expected = [
        ("users", "loaded", 2, 2, None),
        ("movies", "loaded", 3, 3, None),
        ("taginfo", "loaded", 1, 1, None),
        ("genres", "failed", 4, 0, 3),
        ("ratings", "failed", 5, 0, 5),
        ("tags", "loaded", 0, 0, None),
        ("hasagenre", "blocked", 4, 0, None),
    ]
    assert_same_rows(movie_db.load_strict(spark, dump, database.root, NOW), expected)
    table_names = database.table_names()
    assert table_names == ["load_status", "movies", "taginfo", "tags", "users"]


def test_failed_strict_reload_preserves_existing_tables(
    spark, database, tmp_path, capsys
):
    movie_db.load_and_report(
        spark, write_dump(tmp_path / "good"), database.root, 2, NOW
    )
    before = {
        name: collect_rows(database.read(name)) for name in database.table_names()
    }
    invalid_dump = write_dump(tmp_path / "bad", users=["oops"], movies=["4%New"])
    assert main(["load-movie-db", invalid_dump, database.root, "--strict"]) == 1
    assert "'users': 3" in capsys.readouterr().err
    assert {
        name: collect_rows(database.read(name)) for name in database.table_names()
    } == before


def test_request_is_stored_once_per_load_across_insert_paths(spark, database, tmp_path):
    dump = write_dump(tmp_path / "in")
    row = (7, 1, 3, 2.0, 5, True, datetime(2024, 1, 1))
    request = spark.createDataFrame([row], RATING_REQUESTS)

    def validate_and_append():
        assert_same_rows(
            movie_db.validate_and_append_requests(database, request), [(7, "inserted")]
        )

    def insert():
        with database.change() as txn:
            insert_requests(txn, request)

    for insert_fns in (
        (validate_and_append, insert),
        (validate_and_append,),
        (insert, validate_and_append),
    ):
        movie_db.load(spark, dump, database.root, NOW)
        for insert_fn in insert_fns:
            insert_fn()
            assert_same_rows(
                database.read("ratings").filter("movieid = 3"), [(1, 3, 2.0, 5)]
            )


def test_single_and_batch_inserts_enforce_same_constraints(spark, database, tmp_path):
    movie_db.load(spark, write_dump(tmp_path / "in"), database.root, NOW)
    exit_codes = [
        main(["rate", database.root, *pair, "4"]) for pair in ("11", "91", "13", "13")
    ]
    assert exit_codes == [1, 1, 0, 1] and database.read("ratings").count() == 5

    tags = spark.createDataFrame(
        [(1, 1, 1), (1, 1, 1), (1, 1, 2)], ["userid", "movieid", "tagid"]
    )
    for first_verdict in ("inserted", "duplicate_key"):
        verdicts = movie_db.insert_rows(database, "tags", tags, now=77).select(
            "verdict"
        )
        assert_same_rows(verdicts, zip([first_verdict, "duplicate_key", "unknown_tag"]))
    null_ts_tags = spark.createDataFrame([(2, 1, 1, None)], TAGS.schema)
    movie_db.insert_rows(database, "tags", null_ts_tags, now=77)
    assert_same_rows(database.read("tags"), [(1, 1, 1, 77), (2, 1, 1, None)])
    assert database.read("tags_quarantine").count() == 5


def test_input_database_copies_source_ratings(spark, odd_dir):
    input_db = create_input_database(spark, odd_dir, "ratings")
    assert not any(odd_dir in file for file in input_db.read("ratings").inputFiles())


def test_enforce_constraints_quarantines_all_violations_without_data_loss(
    spark, database, odd_dir
):
    read = partial(read_table, spark, odd_dir)
    with pytest.raises(IntegrityError):
        movie_db.enforce_constraints(database, read, NOW, strict=True)
    assert database.table_names() == database.unused_folders() == []

    movie_db.enforce_constraints(database, read, NOW)
    parents = {spec.name: read(spec.name) for spec in DIMENSION_TABLES}
    for spec in FACT_TABLES:
        valid_df = database.read(spec.name)
        rejected_df = database.read(f"{spec.name}_quarantine")
        assert_same_rows(valid_df.union(rejected_df.drop("verdict")), read(spec.name))
        assert quality.column_violations(valid_df, spec).isEmpty()
        assert quality.find_duplicate_keys(valid_df, spec).isEmpty()
        assert quality.foreign_key_violations(valid_df, spec, parents).isEmpty()
        assert quality.range_violations(valid_df, spec, NOW).isEmpty()


def test_request_validation_across_batches_and_reruns(spark, database):
    with database.change() as txn:
        txn.replace("users", spark.range(3).toDF("userid"))
        txn.replace("movies", spark.range(3).toDF("movieid"))
        txn.replace("ratings", spark.createDataFrame([(0, 0, 1.0, 5)], RATINGS.schema))
        partition_base_table(txn, [RoundRobin(2)], ["userid"])
    arrival_time = datetime(1970, 1, 1, 0, 1, 39, 500_000)
    first_batch = [
        (1, 0, 0, 2.0, 7, True),
        (2, 1, 1, 9.0, 7, True),
        (3, 1, 1, 2.0, 7, False),
    ]
    second_batch = [
        first_batch[2],
        (4, 1, 1, 3.0, 7, True),
        (5, 2, 2, None, None, True),
    ]
    for batch in (first_batch, first_batch, second_batch):
        requests = spark.createDataFrame(
            [(*row, arrival_time) for row in batch], RATING_REQUESTS
        )
        verdicts = movie_db.validate_and_append_requests(database, requests)
    expected_verdicts = [
        "duplicate_key",
        "bad_rating",
        "inserted",
        "duplicate_key",
        "inserted",
    ]
    assert_same_rows(verdicts, enumerate(expected_verdicts, start=1))
    expected_rows = [(0, 0, 1.0, 5), (1, 1, 2.0, 100), (2, 2, None, None)]
    assert_same_rows(database.read("ratings"), expected_rows)
    assert_same_rows(
        database.read("ratings_round_robin").select(RATINGS.columns), expected_rows
    )
    assert database.read("ratings_request_quarantine").count() == 3

    movie_db.upsert_ratings(database, requests)
    assert "ratings_round_robin" not in database


def test_upsert_is_idempotent(spark, database, odd_dir):
    with database.change() as txn:
        txn.replace("ratings", read_table(spark, odd_dir, "ratings"))
    requests = read_table(spark, odd_dir, "rating_inserts")
    movie_db.upsert_ratings(database, requests)
    first_run = {
        name: collect_rows(database.read(name))
        for name in ("ratings", "upsert_quarantine")
    }
    movie_db.upsert_ratings(database, requests)
    for name, rows in first_run.items():
        assert rows
        assert_same_rows(database.read(name), rows)


def test_ambiguous_genre_raises_only_in_strict_mode(spark, database, odd_dir):
    tables = read_tables(spark, odd_dir, "hasagenre", "genres")
    assert members(*tables, "Comedy").select("genreid").distinct().count() == 2
    assert members(*tables, "No such genre", strict=True).isEmpty()
    with pytest.raises(IntegrityError, match="Comedy"):
        run_standard_reports(
            database, 10, partial(read_table, spark, odd_dir), strict=True
        )


def test_default_timestamp_applies_only_when_column_is_missing(spark):
    df = spark.createDataFrame([(1, 1, 1.0, None)], RATINGS.schema)
    assert quality.with_default_timestamp(df, 99).first().ts is None
    assert quality.with_default_timestamp(df.drop("ts"), 99).first().ts == 99
