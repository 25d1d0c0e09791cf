from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starfold.jobs.buckets import BUCKET_COLUMN, upsert
from starfold.jobs.reports import create_table_as
from starfold.sources.database import Database
from starfold.sources.files import Location
from tests.support import assert_same_rows


def test_multi_table_transaction_is_atomic(spark, database):
    with database.change() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), database.change() as txn:
        txn.append("a", spark.range(5))
        txn.replace("b", spark.range(5))
        assert (txn.read("a").count(), database.read("a").count()) == (7, 2)
        raise InterruptedError
    assert database.table_names() == ["a"]
    assert database.read("a").count() == 2


@pytest.mark.parametrize("renames_done", [0, 1, 2, 4, 7, 9])
def test_interrupted_commit_is_recovered_on_open(spark, database, renames_done):
    def make_df(*ids):
        return spark.createDataFrame(
            [(n, n % 2) for n in ids], "id long, part int"
        ).coalesce(1)

    with database.change() as txn:
        txn.replace_all({"a": spark.range(4), "gone": spark.range(1)})
        txn.replace("b", make_df(0), partition_by="part")
    original_move = Location.move_unless_taken
    remaining_moves = [None] * renames_done

    def move_or_fail(source, target):
        remaining_moves.pop()
        original_move(source, target)

    with mock.patch.object(Location, "move_unless_taken", move_or_fail):
        with pytest.raises(IndexError), database.change() as txn:
            txn.replace("a", txn.read("a").filter("id > 2"))
            txn.append("b", make_df(1, 2))
            txn.drop("gone")
    reopened = Database(spark, database.root)
    assert reopened.table_names() == ["a", "b"]
    assert_same_rows(reopened.read("a"), [(3,)])
    assert_same_rows(reopened.read("b"), make_df(0, 1, 2))


def test_tables_are_relocatable_parquet_directories(spark, tmp_path):
    database = Database(spark, str(tmp_path / "here"))
    for step in range(3):
        with database.change() as txn:
            txn.append("t", spark.range(step, step + 1))
    (tmp_path / "here").rename(tmp_path / "there")
    assert sorted(pq.read_table(tmp_path / "there" / "t").to_pydict()["id"]) == [
        0,
        1,
        2,
    ]
    assert Database(spark, str(tmp_path / "there")).read("t").count() == 3


def test_replace_invalidates_cached_table(spark, database):
    for size in (2, 5):
        with database.change() as txn:
            txn.replace("t", spark.range(size))
        assert database.read("t").cache().count() == size
    database.read("t").unpersist()


def test_non_table_directory_is_not_modified(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").touch()
    with Database(spark, str(tmp_path)).change() as txn:
        txn.drop("notes")
    with pytest.raises(FileExistsError), Database(spark, str(tmp_path)).change() as txn:
        txn.replace("notes", spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").exists()


def test_conflicting_concurrent_commit_is_rejected(spark, database):
    with pytest.raises(FileExistsError), database.change() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with database.change() as fast_txn:
            fast_txn.replace("a", spark.range(2))
    assert database.read("a").count() == 2


def test_append_allows_missing_columns_but_rejects_schema_changes(spark, tmp_path):
    database = Database(spark, str(tmp_path / "odd name=1"))
    with database.change() as txn:
        txn.replace("t", spark.sql("SELECT 1L AS id, 0 AS part, 'x' AS note"), "part")
        txn.append("t", spark.sql("SELECT 1 AS part, 2L AS id"))
        for columns in ("'three' AS id", "3L AS other"):
            with pytest.raises(TypeError):
                txn.append("t", spark.sql(f"SELECT {columns}, 1 AS part"))
    assert_same_rows(database.read("t"), [(1, 0, "x"), (2, 1, None)])


def test_path_traversal_in_table_name_is_rejected(spark, database):
    with pytest.raises(ValueError), database.change() as txn:
        txn.replace("/../../elsewhere", spark.range(1))


def test_upsert_keeps_latest_row_per_key(spark, database):
    expected = {}
    for step in range(7):
        changes = [
            (key, step, (key + step) % 3 == 0) for key in range(step % 4, step % 4 + 3)
        ]
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        expected_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        with database.change() as txn:
            changes_df = spark.createDataFrame(
                changes, "key long, value long, gone boolean"
            )
            upsert(txn, "t", changes_df, ["key"], withdrawn="gone", buckets=4 + step)
            assert_same_rows(txn.read("t").drop(BUCKET_COLUMN), expected_rows)
        assert_same_rows(database.read("t").drop(BUCKET_COLUMN), expected_rows)


def test_upsert_rewrites_only_affected_buckets(spark, database):
    def upsert_and_list_files(num_keys):
        with database.change() as txn:
            upsert(txn, "t", spark.range(num_keys), ["id"], buckets=8)
        return set(map(Path, database.read("t").inputFiles()))

    before = upsert_and_list_files(500)
    after = upsert_and_list_files(1)
    assert len({file.parent for file in before}) == 8
    assert len({file.parent for file in before ^ after}) == 1
    assert upsert_and_list_files(0) == after and database.read("t").count() == 500


def test_stored_tables_can_be_queried_by_name(spark, database):
    create_table_as(database, "numbers", "SELECT * FROM range(10)")
    create_table_as(
        database, "large", "SELECT id FROM numbers WHERE id >= :least", least=8
    )
    assert_same_rows(spark.sql("SELECT * FROM large"), [(8,), (9,)])
    with pytest.raises(LookupError):
        database.read("small")
