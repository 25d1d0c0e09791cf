"""Export and import the movie database as three flat ``::``-delimited files.

The files are ``movies`` (``movieid::title::genre|genre``), ``tags`` (``user::movieid::text::ts``)
and ``ratings`` (``user::movieid::rating::ts``). Delimiters are not escaped, so a title or tag text
is parsed as everything between the surrounding fields.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from starfold.functions.ratings import is_valid_rating, is_valid_timestamp
from starfold.functions.text import format_plain_decimal
from starfold.operators.quality import any_of, first_violated_rule
from starfold.plans.joins import lookup_join, mark_missing, union_labelled
from starfold.plans.ordering import with_ordinal
from starfold.plans.parallel import map_concurrently
from starfold.plans.ranking import mark_first
from starfold.plans.staging import materialize, materialize_compactly
from starfold.schema import GENRES, RATINGS, TAGINFO, TAGS
from starfold.sources.delimited import RATINGS_DELIMITER

RELEASE_FILES = ("ratings", "tags", "movies")
GENRE_SEPARATOR = "|"


class Release(NamedTuple):
    """A ``line_no``/``line`` DataFrame per file, plus line counts and the ``users`` count."""

    files: dict[str, DataFrame]
    counts: dict[str, int]


def build_release(
    read_table: Callable[[str], DataFrame], secret: str, min_movies: int, now: int
) -> Release:
    """Build a release of complete, valid facts about known movies, with pseudonymized user ids.

    Users are renumbered in order of the SHA-256 of ``secret`` and their id. A user's latest rating
    of each movie is included if they rated at least ``min_movies`` movies; tags have no such
    threshold. Lines are deduplicated and sorted by user, movie and text.
    """
    movies = read_table("movies")

    def read_valid_facts(name: str) -> DataFrame:
        return lookup_join(
            read_table(name).dropna().filter(is_valid_timestamp(now)),
            movies,
            "movieid",
            "semi",
        )

    by_user_movie = (
        read_valid_facts("ratings")
        .filter(is_valid_rating())
        .groupBy("userid", "movieid")
    )
    latest = F.max(struct("ts", "rating"))
    # abs() is only needed to normalize negative zero.
    rating_text = format_plain_decimal(F.abs(latest["rating"]))
    ratings = by_user_movie.agg(rating_text.alias("text"), latest["ts"].alias("ts"))
    tags = lookup_join(
        read_valid_facts("tags"), read_table("taginfo").dropna(), "tagid", "inner"
    )
    tags = (
        tags.withColumn("text", _replace_line_breaks("content"))
        .select(ratings.columns)
        .distinct()
    )
    ratings, tags = map_concurrently(movies.sparkSession, materialize, [ratings, tags])
    active_users = materialize(
        ratings.groupBy("userid").count().filter(col("count") >= min_movies)
    )

    users = active_users.select("userid").union(tags.select("userid")).distinct()
    user_hash = sha2(concat(lit(secret), col("userid").cast("string")), 256)
    ranked, user_count = with_ordinal(
        users.withColumn("scrambled", user_hash), ["scrambled"]
    )
    pseudonyms = ranked.select("userid", (col("ordinal") + 1).alias("number"))

    def format_lines(facts: DataFrame) -> DataFrame:
        line = concat_ws(RATINGS_DELIMITER, "number", "movieid", "text", "ts")
        return lookup_join(facts, pseudonyms, "userid").select(
            "number", "movieid", line.alias("line")
        )

    files = (
        format_lines(lookup_join(ratings, active_users, "userid", "semi")),
        format_lines(tags),
        _format_movie_lines(read_table),
    )
    numbered = map_concurrently(
        movies.sparkSession, lambda df: with_ordinal(df, df.columns), files
    )
    line_no = (col("ordinal") + 1).alias("line_no")
    return Release(
        {
            name: file.rows.select(line_no, "line")
            for name, file in zip(RELEASE_FILES, numbered)
        },
        {name: file.total for name, file in zip(RELEASE_FILES, numbered)}
        | {"users": user_count},
    )


def parse_release_tables(
    files: Mapping[str, DataFrame], now: int
) -> dict[str, DataFrame]:
    """Parse a release's numbered lines into the seven tables and a ``quarantine`` table.

    Genres and tags get surrogate ids from 1 in text order, and users get null names. Empty or
    overlong genre names are ignored. A line is quarantined if a field is empty or unparseable, its
    movie is unknown, a value is out of range, or it duplicates the key of an earlier line.
    """
    movie_fields = {"movieid": "bigint", "title": "string", "names": "string"}
    movie_rows = materialize(
        _parse(files["movies"], r"([^:]*)::(.*)::([^:]*)", movie_fields)
    )
    movie_rows = _assign_verdicts(
        movie_rows, {"malformed": col("movieid").isNull()}, ["movieid"], materialize
    )
    is_loaded = col("verdict") == "loaded"
    movies = movie_rows.filter(is_loaded)

    def parse_and_validate_facts(name: str) -> DataFrame:
        value_col, value_type = (
            ("rating", "double") if name == "ratings" else ("content", "string")
        )
        fields = {
            "userid": "bigint",
            "movieid": "bigint",
            value_col: value_type,
            "ts": "bigint",
        }
        rows = _parse(files[name], r"([^:]*)::([^:]*)::(.*[^ ]) *::([^:]*)", fields)
        in_range = (
            length(value_col) <= TAGINFO.max_lengths[value_col]
            if name == "tags"
            else is_valid_rating()
        )
        rules = {
            "malformed": any_of(col(field).isNull() for field in fields),
            "out_of_range": ~(in_range & is_valid_timestamp(now)),
            "orphan": col("unknown_movieid"),
        }
        key = ["userid", "movieid", *([value_col] if name == "tags" else [])]
        # Avoid storing and shuffling raw lines that can be rebuilt from the parsed values.
        field_strings = (col(field).cast("string") for field in fields)
        rebuilt_line = when(
            ~rules["malformed"], concat_ws(RATINGS_DELIMITER, *field_strings)
        )
        rows = materialize_compactly(
            rows.withColumn("line", nullif("line", rebuilt_line))
        )
        rows = mark_missing(rows, {"movieid": movies}, "unknown_")
        validated = _assign_verdicts(rows, rules, key, materialize_compactly)
        return validated.withColumn("line", coalesce("line", rebuilt_line))

    rating_rows, tag_rows = map_concurrently(
        movie_rows.sparkSession, parse_and_validate_facts, ["ratings", "tags"]
    )
    ratings = rating_rows.filter(is_loaded)
    tags = tag_rows.filter(is_loaded)
    movie_genres = movies.select(
        "movieid", explode(split("names", r"\|")).alias("name")
    )
    movie_genres = movie_genres.withColumn("name", rtrim("name"))
    movie_genres = movie_genres.filter(
        length("name").between(1, GENRES.max_lengths["name"])
    ).distinct()
    genres = _assign_surrogate_ids(movie_genres, "name", "genreid")
    taginfo = _assign_surrogate_ids(tags, "content", "tagid")
    users = ratings.select("userid").union(tags.select("userid")).distinct()
    verdicts = union_labelled(
        dict(zip(RELEASE_FILES, (rating_rows, tag_rows, movie_rows))), "file_name"
    )
    return {
        "users": users.withColumn("name", lit(None).cast("string")),
        "movies": movies.select("movieid", "title"),
        "taginfo": taginfo,
        "genres": genres,
        "ratings": ratings.select(RATINGS.columns),
        "tags": lookup_join(tags, taginfo, "content").select(TAGS.columns),
        "hasagenre": lookup_join(movie_genres, genres, "name").select(
            "movieid", "genreid"
        ),
        "quarantine": verdicts.filter(~is_loaded).select(
            "file_name", "line_no", "line", "verdict"
        ),
    }


def _replace_line_breaks(column: str) -> Column:
    return rtrim(translate(column, "\n\r", "  "))


def _format_movie_lines(read_table: Callable[[str], DataFrame]) -> DataFrame:
    names = array_join(
        sort_array(collect_set(_replace_line_breaks("name"))), GENRE_SEPARATOR
    )
    links = lookup_join(
        read_table("hasagenre"), read_table("genres"), "genreid", "inner"
    )
    genres_per_movie = links.groupBy("movieid").agg(names.alias("names"))
    text_fields = (
        coalesce(text, lit("")) for text in (_replace_line_breaks("title"), "names")
    )
    line = concat_ws(RATINGS_DELIMITER, "movieid", *text_fields)
    return (
        read_table("movies")
        .join(genres_per_movie, "movieid", "left")
        .select("movieid", line.alias("line"))
    )


def _parse(lines: DataFrame, pattern: str, fields: Mapping[str, str]) -> DataFrame:
    values = {
        name: regexp_extract("line", rf"(?s)\A{pattern}\z", group).try_cast(data_type)
        for group, (name, data_type) in enumerate(fields.items(), start=1)
    }
    return lines.withColumns(values)


def _assign_verdicts(
    rows: DataFrame,
    rules: Mapping[str, Column],
    key: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    validated = rows.withColumn("verdict", first_violated_rule(rules))
    flagged = mark_first(validated, key, ["line_no"], "first", col("verdict").isNull())
    dedup_verdict = when(col("first"), "loaded").otherwise("duplicate_key")
    return materialize_fn(
        flagged.withColumn("verdict", coalesce("verdict", dedup_verdict))
    )


def _assign_surrogate_ids(rows: DataFrame, text_col: str, id_col: str) -> DataFrame:
    ranked = with_ordinal(rows.select(text_col).distinct(), [text_col]).rows
    return ranked.select((col("ordinal") + 1).alias(id_col), text_col)
