import gzip

import pytest

from starfold.jobs.exports import split_ratings_file
from starfold.sources.lines import read_lines, write_lines
from tests.support import assert_same_rows


def test_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"línea {number}" if number % 7 else "" for number in range(1, 901)]
    (tmp_path / "a b.dat").write_text("\n".join(lines[:100]) + "\n", encoding="utf-8")
    (tmp_path / "b.dat.gz").write_bytes(
        gzip.compress("\r\n".join(lines[100:200]).encode())
    )
    (tmp_path / "c.dat").write_text("\n".join(lines[200:]), encoding="utf-8")
    assert_same_rows(read_lines(spark, str(tmp_path)), enumerate(lines, start=1))


def test_split_preserves_raw_line_bytes(spark, tmp_path):
    # Synthetic data: CRLF line endings, a bare carriage return and an invalid UTF-8 byte.
    lines = [b"1::1::5::0\r\n", b"1::2\r::4::0\n", b"2::\xff\r\n"]
    (tmp_path / "ratings.dat").write_bytes(b"".join(lines))
    split_ratings_file(spark, str(tmp_path / "ratings.dat"), str(tmp_path), folds=3)
    for fold, line in enumerate(lines, start=1):
        part_files = sorted((tmp_path / f"r{fold}.test").glob("part-*"))
        assert b"".join(part.read_bytes() for part in part_files) == line


def test_empty_file_has_no_lines(spark, tmp_path):
    (tmp_path / "empty.dat").touch()
    assert read_lines(spark, str(tmp_path / "empty.dat")).isEmpty()


def test_export_overwrites_previous_export(spark, tmp_path):
    for size in (20, 3):
        write_lines(spark.range(size).selectExpr("string(id) AS line"), str(tmp_path))
    assert_same_rows(spark.read.text(str(tmp_path)), [("0",), ("1",), ("2",)])


def test_previous_export_is_preserved_on_failure_and_backed_up_on_success(
    spark, tmp_path
):
    output = str(tmp_path / "report")
    write_lines(spark.sql("SELECT 'first' AS line"), output)
    with pytest.raises(Exception, match="stopped halfway"):
        write_lines(
            spark.sql("SELECT string(raise_error('stopped halfway')) AS line"), output
        )
    write_lines(spark.read.text(output).selectExpr("upper(value) AS line"), output)
    assert_same_rows(spark.read.text(output), [("FIRST",)])
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_replaced", "report"]
    assert [part.read_text() for part in tmp_path.glob("_replaced/*/part-*")] == [
        "first\n"
    ]


@pytest.mark.parametrize(
    "name", ["notes.txt", "part-00000.snappy.parquet", "part-time.csv"]
)
def test_export_never_overwrites_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_lines(spark.sql("SELECT 'x' AS line"), str(target))
    assert (tmp_path / name).read_text() == "keep me"
