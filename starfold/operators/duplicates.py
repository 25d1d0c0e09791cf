"""Duplicate movie detection by fuzzy title matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from starfold.functions.literals import array_literal
from starfold.functions.titles import normalize_title, extract_title_year
from starfold.plans.components import connected_components
from starfold.plans.joins import lookup_join, prefix_columns, salted_join
from starfold.plans.staging import materialize


def group_duplicate_movies(
    movies: DataFrame, max_edits: int = 2, min_length: int = 8
) -> DataFrame:
    """Map each ``movieid`` to its group's lowest id (``kept_movieid``) and ``group_size``.

    Two movies with the same year, or both without one, match if their normalized titles are equal
    and non-empty, or are both at least ``min_length`` characters long and within edit distance
    ``max_edits``. Matches are grouped transitively.
    """
    title = col("title")
    normalized = movies.select(
        "movieid", extract_title_year(title), normalize_title(title)
    )
    non_empty = materialize(normalized.toDF("movieid", "year", "stem")).filter(
        col("stem") != ""
    )
    distinct_titles = materialize(
        non_empty.groupBy("year", "stem").agg(F.min("movieid").alias("first"))
    )
    exact_matches = lookup_join(
        non_empty, distinct_titles, ["year", "stem"], null_safe=True
    ).select("movieid", "first")
    fuzzy_matches = _find_similar_titles(
        distinct_titles.filter(F.length("stem") >= min_length), max_edits
    )
    groups = connected_components(exact_matches.union(fuzzy_matches)).withColumnRenamed(
        "node", "movieid"
    )
    return movies.join(groups, "movieid", "left").select(
        "movieid",
        coalesce("component", "movieid").alias("kept_movieid"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _find_similar_titles(titles: DataFrame, max_edits: int) -> DataFrame:
    """Find title pairs within ``max_edits``, following Li et al., "Pass-Join" (VLDB 2011).

    The shorter title is split into ``max_edits + 1`` segments, so at least one appears unchanged
    in the longer title. Its shift is bounded by the number of edits before and after it.
    """
    segments = range(max_edits + 1)
    index_specs = [(0, segment, 0) for segment in segments]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    segment_index = prefix_columns(
        _with_segment_keys(titles, index_specs, len(segments)), "other_", ["key"]
    )
    candidates = salted_join(
        _with_segment_keys(titles, probe_specs, len(segments)), segment_index, ["key"]
    )
    is_ordered_pair = (F.length("stem") > F.length("other_stem")) | (
        col("first") > col("other_first")
    )
    is_similar = levenshtein("stem", "other_stem", max_edits) >= 0
    same_year = col("year").eqNullSafe(col("other_year"))
    return candidates.filter(is_ordered_pair & same_year & is_similar).select(
        "first", "other_first"
    )


def _with_segment_keys(
    titles: DataFrame, segment_specs: Sequence[tuple], num_segments: int
) -> DataFrame:
    """Explode titles into one join ``key`` per ``(length_diff, segment, shift)`` spec.

    Segment boundaries are computed for a title ``length_diff`` characters shorter, then shifted.
    """
    length_diff, segment, shift = (col("cut")[field] for field in range(3))
    length = F.length("stem") - length_diff
    start, end = (
        floor(length * n / num_segments).cast("int") for n in (segment, segment + 1)
    )
    join_key = xxhash64(
        "year", length, segment, substring("stem", start + shift + 1, end - start)
    )
    exploded = titles.withColumn(
        "cut", explode(array_literal(segment_specs, "array<int>"))
    )
    return exploded.withColumn("key", join_key).drop("cut")
