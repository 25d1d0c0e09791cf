from starfold.operators.releases import parse_release_tables
from starfold.queries.common import NOW
from starfold.schema import LINES
from tests.costs import collect_shuffle_stats
from tests.support import assert_same_rows


def test_imported_ratings_are_shuffled_once_without_raw_text(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    # Synthetic data: valid lines followed by duplicate, orphaned and malformed ones.
    valid = [f"{n // 50}::{n % 50}::4.5::1500000000" for n in range(20_000)]
    rejected = [
        valid[0],
        "00::0::4.50 ::1",
        "1::-1::4.0::1",
        "1::-1::4::1",
        "1::::4.0::1",
        "",
    ]
    movies = [f"{n}::Title::Drama" for n in range(10_000)]
    lines = {"ratings": valid + rejected, "tags": [], "movies": movies}
    raw_dfs = {
        name: spark.createDataFrame(list(enumerate(lines[name])), LINES)
        for name in lines
    }
    tables = {}
    shuffles = collect_shuffle_stats(
        lambda: tables.update(parse_release_tables(raw_dfs, NOW))
    )
    assert_same_rows(
        tables["quarantine"]["line_no", "line"], enumerate(rejected, len(valid))
    )
    bytes_per_row = [
        stats.raw_bytes / stats.rows for stats in shuffles if stats.rows >= len(valid)
    ]
    assert len(bytes_per_row) == 1 and bytes_per_row[0] < 88
