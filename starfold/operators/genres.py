"""Movie-genre links and set operations on movies selected by genre name.

Name matching is case-sensitive, ignores trailing spaces and includes every genre with that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from starfold.errors import IntegrityError
from starfold.plans.joins import prefix_columns


def genre_names(genres: DataFrame) -> DataFrame:
    """Return ``genreid`` and ``name``, with trailing spaces trimmed from the name."""
    return genres.select("genreid", rtrim("name").alias("name"))


def require_unique_name(genres: DataFrame, name: str) -> None:
    """Raise ``IntegrityError`` if several genres are called ``name``."""
    match_count = genre_names(genres).filter(col("name") == name).count()
    if match_count > 1:
        raise IntegrityError(f"{match_count} genres are named {name!r}")


def genre_links(hasagenre: DataFrame, genres: DataFrame) -> DataFrame:
    """Return distinct ``(movieid, genreid)`` pairs with a non-null movie id and a known genre."""
    valid_links = hasagenre.filter(col("movieid").isNotNull()).join(
        genres, "genreid", "left_semi"
    )
    return valid_links.select("movieid", "genreid").distinct()


def members(
    hasagenre: DataFrame, genres: DataFrame, name: str, strict: bool = False
) -> DataFrame:
    """Return links to genres called ``name``. With ``strict``, raise if the name is ambiguous."""
    if strict:
        require_unique_name(genres, name)
    return genre_links(hasagenre, genre_names(genres).filter(col("name") == name))


def intersect_movies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct movie ids present in both ``left`` and ``right``."""
    return left.join(right, "movieid", "left_semi").select("movieid").distinct()


def subtract_movies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct movie ids present in ``left`` but not in ``right``."""
    return left.join(right, "movieid", "left_anti").select("movieid").distinct()


def cross_join_genres(per_genre: DataFrame) -> DataFrame:
    """Cross join a table of one row per genre with itself, giving columns ``a_*`` and ``b_*``.

    This is the library's only cross join, and every pair is part of the output. Genres are a fixed
    vocabulary, so the result does not grow with the number of movies, users or ratings.
    """
    return prefix_columns(per_genre, "a_").crossJoin(prefix_columns(per_genre, "b_"))
