import pytest

from starfold.cli import main
from starfold.queries.common import NOW
from tests.support import assert_same_rows


def test_ratings_commands_end_to_end(spark, database, odd_dir, tmp_path, capsys):
    (tmp_path / "ratings.dat").write_text("1::1::0.25::0\n1::2::3::0\noops\n")
    input_path = str(tmp_path / "ratings.dat")
    output_dir = str(tmp_path / "out")
    assert main(["load-ratings", input_path, database.root, "--strict"]) == 1
    assert "line 3" in capsys.readouterr().err
    assert main(["load-ratings", input_path, database.root]) == 0
    assert main(["partition", database.root, "range", "0"]) == 1
    assert main(["partition", database.root, "range", "2"]) == 0
    assert main(["insert", database.root, f"{odd_dir}/rating_inserts.parquet"]) == 0
    assert main(["partition", database.root, "round-robin", "3"]) == 0
    assert main(["rate", database.root, "1", "3", "5.5"]) == 1
    assert main(["compact", database.root, "ratings_range"]) == 0
    assert main(["find-ratings", database.root, output_dir, "0.25"]) == 0
    expected = ["RangeRatingsPart0,1,1,0.25", "RoundRobinRatingsPart0,1,1,0.25"]
    assert_same_rows(spark.read.text(output_dir), zip(expected))
    options = ["--folds", "2", "--holdout", "second", "2", "2"]
    assert main(["split", input_path, str(tmp_path / "splits"), *options]) == 0
    assert {"r2.test\t2", "second.test\t1"} <= set(capsys.readouterr().out.splitlines())


def test_load_dump_and_export_report(spark, database, odd_dir, tmp_path):
    dump_path = f"{odd_dir}/dump_lines.parquet"
    assert main(["load-movie-db", dump_path, database.root, f"--now={NOW}"]) == 0
    assert main(["report", database.root, "--user", "3"]) == 0
    assert main(["export", database.root, "query1", str(tmp_path / "out")]) == 0
    assert (
        spark.read.text(str(tmp_path / "out")).count()
        == database.read("query1").count()
        > 0
    )


def test_search_and_query_commands(spark, database, odd_dir, tmp_path):
    collection = f"{odd_dir}/business_docs.parquet"
    output_dir = str(tmp_path / "out")
    nearby_options = [
        "--point",
        "33.35",
        "-111.91",
        "--miles",
        "5",
        "--category",
        "Food",
    ]
    for command, options in (("find-city", ["Pole"]), ("find-nearby", nearby_options)):
        assert main([command, collection, output_dir, *options]) == 0
        assert not spark.read.text(output_dir).isEmpty()
    assert main(["query", "check_ranges", odd_dir, "--database", database.root]) == 0
    assert not database.read("check_ranges").isEmpty()


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("business_hubs", "hubs", {"state", "hub", "latitude", "longitude"}),
        ("approx_balanced_bounds", "ratings_by_time", {"userid", "ts", "part_id"}),
    ],
)
def test_query_writes_side_outputs(spark, odd_dir, tmp_path, name, table, columns):
    assert main(["query", name, odd_dir, "--database", str(tmp_path)]) == 0
    result_df, side_df = (
        spark.read.parquet(str(tmp_path / output)) for output in (name, table)
    )
    assert columns <= set(side_df.columns)
    join_keys = sorted(columns & set(result_df.columns) - {"userid"})
    assert (
        result_df.first() and result_df.join(side_df, join_keys, "left_anti").isEmpty()
    )
