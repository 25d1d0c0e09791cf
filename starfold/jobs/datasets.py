"""Jobs that build movie datasets: release export and import, deduplication and k-core filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, nvl

from starfold.jobs.movie_db import drop_reports
from starfold.jobs.ratings import drop_base_table, replace_base_table
from starfold.operators.cores import compute_k_core
from starfold.operators.duplicates import group_duplicate_movies
from starfold.operators.quality import any_of
from starfold.operators.releases import (
    RELEASE_FILES,
    Release,
    build_release,
    parse_release_tables,
)
from starfold.plans.joins import lookup_join
from starfold.plans.parallel import map_concurrently
from starfold.plans.ranking import mark_first
from starfold.plans.staging import checkpoint_sorted, materialize
from starfold.schema import FACT_TABLES, MOVIES, TableSpec
from starfold.sources.database import Database
from starfold.sources.lines import read_lines, write_lines

# Distinct counts reported by merge_movies: fact table -> (column to count, output alias).
_MERGE_COUNTS = {
    "ratings": ("userid", "raters"),
    "tags": ("tagid", "tag_count"),
    "hasagenre": ("genreid", "genre_count"),
}


def publish_release(
    read_table: Callable[[str], DataFrame],
    output_dir: str,
    secret: str,
    now: int,
    min_movies: int = 20,
) -> Release:
    """Write the ``build_release`` lines in order, as text under ``<output_dir>/<name>.dat/``."""
    release = build_release(read_table, secret, min_movies, now)

    def write_file(name: str) -> None:
        write_lines(
            checkpoint_sorted(release.files[name], "line_no"),
            f"{output_dir}/{name}.dat",
        )

    map_concurrently(release.files["movies"].sparkSession, write_file, RELEASE_FILES)
    return release


def import_release(release_dir: str, output_db: Database, now: int) -> None:
    """Overwrite the seven tables and ``quarantine`` from the release in ``release_dir``."""
    paths = [f"{release_dir}/{name}.dat" for name in RELEASE_FILES]
    line_dfs = map_concurrently(
        output_db.spark, lambda path: read_lines(output_db.spark, path), paths
    )
    with output_db.change() as txn:
        drop_reports(txn)
        drop_base_table(txn)
        txn.replace_all(parse_release_tables(dict(zip(RELEASE_FILES, line_dfs)), now))


def write_k_core(
    ratings: DataFrame, output_db: Database, min_movies: int = 20, min_raters: int = 10
) -> DataFrame:
    """Overwrite the ``ratings`` table in ``output_db`` with the k-core and return its members."""
    k_core = compute_k_core(ratings, min_movies, min_raters)
    with output_db.change() as txn:
        replace_base_table(txn, k_core.ratings)
    return k_core.members


def merge_movies(
    read_table: Callable[[str], DataFrame], output_db: Database
) -> DataFrame:
    """Deduplicate movies in the tables from ``read_table`` and publish them to ``output_db``.

    ``merged_movies`` maps original IDs to canonical IDs; unknown and null IDs are left unchanged.
    When remapped fact rows share a fully non-null key, the latest is kept and the rest are written
    to ``<table>_set_aside``. Returns the ID mapping with each group's distinct rater, tag and genre
    counts.
    """
    groups = materialize(group_duplicate_movies(read_table("movies")))
    id_mapping = materialize(
        groups.filter("movieid != kept_movieid").drop("group_size")
    )
    with output_db.change() as txn:

        def remap_fact_table(spec: TableSpec) -> DataFrame:
            df = lookup_join(read_table(spec.name), id_mapping, "movieid")
            df = df.withColumn("movieid", nvl("kept_movieid", "movieid")).select(
                spec.columns
            )
            has_key = ~any_of(col(name).isNull() for name in spec.key)
            latest_first = [desc(name) for name in reversed(spec.columns)]
            flagged_df = materialize(
                mark_first(df, spec.key, latest_first, "first", has_key)
            )
            should_keep = col("first") | ~has_key
            replace_base_table(
                txn, flagged_df.filter(should_keep).drop("first"), spec.name
            )
            txn.replace(
                f"{spec.name}_set_aside", flagged_df.filter(~should_keep).drop("first")
            )
            count_column, count_alias = _MERGE_COUNTS[spec.name]
            by_movie = flagged_df.groupBy(col("movieid").alias("kept_movieid"))
            return by_movie.agg(count_distinct(count_column).alias(count_alias))

        deduped_movies = (
            read_table("movies")
            .join(id_mapping, "movieid", "left_anti")
            .select(MOVIES.columns)
        )
        count_dfs = map_concurrently(output_db.spark, remap_fact_table, FACT_TABLES)
        drop_reports(txn)
        txn.replace_all({"movies": deduped_movies, "merged_movies": groups})
    for count_df in count_dfs:
        groups = lookup_join(groups, count_df, "kept_movieid")
    return groups.fillna(0)
