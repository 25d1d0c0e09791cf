import math
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starfold.functions.text import format_plain_decimal
from starfold.jobs.exports import export_table
from starfold.schema import MOVIES, RATINGS, USERS
from starfold.sources.delimited import format_line, parse_dump, parse_ratings
from starfold.sources.lines import read_lines
from starfold.sources.tables import read_table
from tests.support import assert_same_rows

TITLES = st.none() | st.text(alphabet='\\%,^]|\n\r\tNnrt" é \x85🎬', max_size=8)
NUMBERS = st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False)


def create_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


@given(
    titles=st.lists(TITLES, min_size=50, max_size=80),
    delimiter=st.sampled_from("%,|^]\t"),
)
@example(titles=["\\N", None, "", "\\", "\\\\n", "a\\%" * 50_000], delimiter="%")
def test_text_round_trip(spark, titles, delimiter):
    movies = spark.createDataFrame(list(enumerate(titles)), MOVIES.schema)
    parsed = parse_dump(
        movies.select(format_line(movies.schema, delimiter)), MOVIES, delimiter
    )
    assert_same_rows(
        parsed.filter("well_formed").select(MOVIES.columns), enumerate(titles)
    )


def test_table_export_round_trip(spark, odd_dir, tmp_path):
    movies = read_table(spark, odd_dir, "movies")
    export_table(movies, str(tmp_path / "out"))
    parsed = parse_dump(read_lines(spark, str(tmp_path / "out")), MOVIES, ",")
    assert_same_rows(parsed.select(MOVIES.columns), movies)


@given(st.lists(NUMBERS, min_size=60))
@example([0.0, -0.0, 3.0, 2.5, 100.0, 1e7, 1e-3, 9.99e-4])
@example([2e23, 1e23, 5e-324, 1.7976931348623157e308])
def test_plain_decimal_is_lossless_and_as_short_as_python(spark, numbers):
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    for number, text in df.select(
        "number", format_plain_decimal(col("number"))
    ).collect():
        shortest = Decimal(repr(number)).normalize()
        assert float(text) == number
        assert text == format(Decimal(text).normalize(), "f")
        assert len(text) <= len(format(shortest, "f"))


def test_formats_non_finite_numbers_and_nulls(spark):
    rows = [
        (1, None, math.nan, -5),
        (2, 3, math.inf, None),
        (2, 3, -math.inf, 0),
        (2, 3, None, 0),
    ]
    lines = spark.createDataFrame(rows, RATINGS.schema).select(
        format_line(RATINGS.schema)
    )
    expected = [r"1,\N,NaN,-5", r"2,3,Infinity,\N", "2,3,-Infinity,0", r"2,3,\N,0"]
    assert_same_rows(lines, [(line,) for line in expected])


def test_parse_dump_decodes_fields_and_flags_malformed_lines(spark):
    valid = {
        '1%"Ann"  ': (1, '"Ann"'),
        "007%": (7, ""),
        r"\N%\N": (None, None),
        r"-2%\\N": (-2, r"\N"),
        r"3%a\Nb\q": (3, "aNbq"),
        "4%ends\\\\": (4, "ends\\"),
    }
    invalid = [
        "",
        "1",
        "1%a%b",
        "1%a\\",
        "1%a%b\\",
        "%a",
        " 1%a",
        "+1%a",
        "1.0%a",
        f"{10**18}%a",
    ]
    parsed = parse_dump(create_lines_df(spark, [*valid, *invalid]), USERS).collect()
    assert {
        row.line: (row.userid, row.name) for row in parsed if row.well_formed
    } == valid
    assert [row.line for row in parsed if row.well_formed is False] == invalid


def test_parse_ratings_requires_exact_format(spark):
    valid = {
        "1::2::3::4": (1, 2, 3.0, 4),
        "-1::02::7.50::-9999999999": (-1, 2, 7.5, -9999999999),
    }
    invalid = ["", "1::2::3", "1::2::3::", "1::2::3::4::5"]
    invalid += ["1::2::.5::4", "1::2::3::x", "1::2::3::4\x85"]
    parsed = parse_ratings(create_lines_df(spark, [*valid, *invalid])).collect()
    assert {row.line: tuple(row[2:]) for row in parsed if row.well_formed} == valid


@pytest.mark.parametrize("delimiter", ["", "::", "\\", "n", "1", ".", "-", "\n"])
def test_ambiguous_delimiters_are_rejected(spark, delimiter):
    with pytest.raises(ValueError):
        format_line(MOVIES.schema, delimiter)
