from starfold.jobs import movie_db
from starfold.operators.quality import validate_rows
from starfold.queries.common import NOW
from starfold.schema import RATINGS
from starfold.sources.tables import table_path
from tests.costs import collect_shuffle_stats
from tests.odd_tables import write_tables
from tests.support import assert_same_rows


def test_rows_are_shuffled_once_regardless_of_parent_table_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    ids = spark.range(1, 10_000)
    parents = {"users": ids.toDF("userid"), "movies": ids.toDF("movieid")}
    columns = "id div 100 AS userid", "id % 100 AS movieid", "1D AS rating", "0L AS ts"
    ratings = spark.range(30_000).selectExpr(*columns)

    def count_by_verdict():
        return validate_rows(ratings, RATINGS, parents, NOW).groupBy("verdict").count()

    assert_same_rows(count_by_verdict(), [("kept", 299 * 99), ("orphan", 399)])
    assert [stats.rows for stats in collect_shuffle_stats(count_by_verdict)].count(
        30_000
    ) == 1


def test_quarantine_preserves_raw_line_text(spark, tmp_path):
    # Synthetic data: duplicate and invalid lines.
    rejected = [
        "1%1%4%5",
        "1%1%4.0%5",
        "01%1%4.50%5",
        r"1%\1%-0%5",
        r"2%1%\N%5",
        "1%1",
        "",
    ]
    lines = [("users", "1%Ann"), ("movies", "1%Up"), ("ratings", "1%1%3%5")]
    lines += [("ratings", line) for line in rejected]
    data_dir = write_tables(
        tmp_path, {"dump_lines": [(n, *line) for n, line in enumerate(lines)]}
    )
    loaded_db = movie_db.load(
        spark, table_path(data_dir, "dump_lines"), str(tmp_path / "out"), NOW
    )
    assert_same_rows(
        loaded_db.read("quarantine")["line_no", "line"], enumerate(rejected, start=3)
    )
