import random
import re
import unicodedata
from collections import Counter
from functools import partial

import duckdb
import pyarrow as pa

from starfold.jobs import datasets
from starfold.operators.duplicates import group_duplicate_movies
from starfold.queries.common import NOW, USABLE_RATINGS
from starfold.schema import MOVIES, RATINGS
from starfold.sources.tables import read_table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb, collect_rows

# Synthetic movie database for the tests.
MOVIE_TABLES = {
    "users": [(50, "Ann"), (60, "Bo")],
    "movies": [(1, "Amélie:: Again:\n (2001)"), (2, "AMELIA again (2001)"), (3, None)],
    "genres": [(7, "Drama "), (8, "Comedy")],
    "hasagenre": [(1, 7), (1, 8), (2, 7), (9, 7), (None, 7), (None, 7)],
    "taginfo": [(4, "so::so ")],
    "tags": [(60, 2, 4, 5)],
    "ratings": [(50, 1, 2.0, 1), (50, 1, 3.0, 2), (50, 2, 4.5, 3), (60, 1, 1.0, 4)],
}


def test_release_is_sorted_and_can_be_imported(spark, database, tmp_path):
    read = partial(read_table, spark, write_tables(tmp_path, MOVIE_TABLES))
    output = tmp_path / "release"
    for min_movies in (1, 2):
        release = datasets.publish_release(read, str(output), "salt", NOW, min_movies)
    assert release.counts == {"ratings": 2, "tags": 1, "movies": 3, "users": 2}
    movies_text = "".join(
        part.read_text() for part in sorted(output.glob("movies.dat/part-*"))
    )
    assert movies_text == (
        "1::Amélie:: Again:  (2001)::Comedy|Drama\n2::AMELIA again (2001)::Drama\n3::::\n"
    )

    (output / "ratings.dat" / "part-more.txt").write_text(
        "7::9::1::1\n7::1::6::1\n7::1::::1\n"
    )
    datasets.import_release(str(output), database, NOW)
    assert_same_rows(database.read("users"), [(1, None), (2, None)])
    assert_same_rows(
        database.read("ratings").drop("userid"), [(1, 3.0, 2), (2, 4.5, 3)]
    )
    assert_same_rows(database.read("taginfo"), [(1, "so::so")])
    assert_same_rows(database.read("hasagenre"), [(1, 1), (1, 2), (2, 2)])
    rejections = zip(["orphan", "out_of_range", "malformed"])
    assert_same_rows(database.read("quarantine").select("verdict"), rejections)


def test_merge_remaps_foreign_keys_and_quarantines_duplicates(
    spark, database, tmp_path
):
    read = partial(read_table, spark, write_tables(tmp_path, MOVIE_TABLES))
    merged = datasets.merge_movies(read, database)
    assert_same_rows(
        merged, [(1, 1, 2, 2, 1, 2), (2, 1, 2, 2, 1, 2), (3, 3, 1, 0, 0, 0)]
    )
    assert_same_rows(database.read("movies"), MOVIE_TABLES["movies"][::2])
    assert_same_rows(database.read("ratings"), [(50, 1, 4.5, 3), (60, 1, 1.0, 4)])
    assert_same_rows(database.read("ratings_set_aside"), MOVIE_TABLES["ratings"][:2])
    assert_same_rows(
        database.read("hasagenre"), [(1, 7), (1, 8), (9, 7), (None, 7), (None, 7)]
    )


def parse_year_and_stem(title):
    parts = re.fullmatch(r"(.*)\(([0-9]{4})\)(.*)", title, re.DOTALL)
    year, rest = (parts[2], parts[1] + parts[3]) if parts else ("", title)
    normalized = unicodedata.normalize("NFD", rest.lower())
    return year, "".join(
        char for char in normalized if char.isalpha() or char.isdecimal()
    )


def test_duplicate_groups_match_brute_force(spark, sample_dir):
    rng = random.Random(9)
    movies = collect_rows(read_table(spark, sample_dir, "movies"))
    for i in range(1, 900):
        stem = "".join(rng.choices("aÉж😀", k=rng.randrange(7, 17)))
        movies.append(
            (-i, stem + rng.choice(["", " (1999)", "(2000) (1999)", "(2000)"]))
        )
    parsed_titles = [
        (key, *parse_year_and_stem(title)) for key, title in movies if title
    ]
    stems = duckdb.from_arrow(
        pa.table(list(map(list, zip(*parsed_titles))), ["id", "year", "stem"])
    )
    matches_sql = """
        SELECT a.id, b.id FROM stems a JOIN stems b ON a.year = b.year AND a.id < b.id
        WHERE (a.stem = b.stem AND a.stem != '') OR CASE
            WHEN least(length(a.stem), length(b.stem)) >= 8
             AND abs(length(a.stem) - length(b.stem)) < 3
            THEN levenshtein(replace(a.stem, 'ж', 'Z'), replace(b.stem, 'ж', 'Z')) <= 2 END"""
    groups = {key: {key} for key, _ in movies}
    for left_id, right_id in stems.query("stems", matches_sql).fetchall():
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    actual = group_duplicate_movies(spark.createDataFrame(movies, MOVIES.schema))
    assert_same_rows(
        actual, [(key, min(members), len(members)) for key, members in groups.items()]
    )


def test_k_core_matches_reference_implementation(spark, database, data_dir):
    rows = (
        connect_duckdb(data_dir).execute(f"SELECT * FROM {USABLE_RATINGS}").fetchall()
    )
    edges, prev_edges = {row[:2] for row in rows}, None
    initial_degrees = Counter(
        node for edge in edges for node in zip(("user", "movie"), edge)
    )
    while edges != prev_edges:
        prev_edges, degrees = edges, Counter(
            n for edge in edges for n in zip(("user", "movie"), edge)
        )
        edges = {
            (u, m)
            for u, m in edges
            if degrees["user", u] >= 12 and degrees["movie", m] >= 10
        }
    actual = datasets.write_k_core(
        read_table(spark, data_dir, "ratings"), database, 12, 10
    )
    assert_same_rows(
        actual,
        [(*node, degree, degrees[node]) for node, degree in initial_degrees.items()],
    )
    assert_same_rows(
        database.read("ratings"), [row for row in rows if row[:2] in edges]
    )


def test_k_core_prunes_chain_and_keeps_cycle(spark, database):
    edges = [
        (0, 0),
        (0, -1),
        (-1, 0),
        (-1, -1),
        *((n, m) for n in range(1, 6) for m in (n - 1, n)),
    ]
    ratings = spark.createDataFrame([(*edge, 3.0, 0) for edge in edges], RATINGS.schema)
    datasets.write_k_core(ratings, database, 2, 2)
    assert_same_rows(database.read("ratings")["userid", "movieid"], edges[:4])
