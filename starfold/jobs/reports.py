"""Write query results to named tables, including the thirteen standard reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starfold.operators import reports
from starfold.operators.genres import (
    genre_links,
    intersect_movies,
    subtract_movies,
    members,
)
from starfold.plans.parallel import map_concurrently
from starfold.plans.staging import materialize
from starfold.sources.database import Change, Database

COMEDY = "Comedy"
ROMANCE = "Romance"

# Standard report tables and the columns that downstream jobs expect.
STANDARD_TABLES = {
    "query1": ("name", "moviecount"),
    "query2": ("name", "rating"),
    "query3": ("title", "countofratings"),
    "query4": ("movieid", "title"),
    "query5": ("title", "average"),
    "query6": ("average",),
    "query7": ("average",),
    "query8": ("average",),
    "query9": ("movieid", "rating"),
    "comedyonly": ("movieid", "genreid"),
    "romanceonly": ("movieid", "genreid"),
    "romcom": ("movieid",),
    "romancebutnotcomedy": ("movieid",),
}


def publish_report(database: Database, name: str, df: DataFrame) -> DataFrame:
    """Replace a table with ``df``, register it as a view, and return the rows with all columns.

    For a standard table, only its standard columns are written.
    """
    columns = list(STANDARD_TABLES.get(name, df.columns))
    columns_match = columns == df.columns
    df = df if columns_match else materialize(df)
    with database.change() as txn:
        txn.replace(name, df.select(columns))
    database.register_views(name)
    return database.read(name) if columns_match else df


def create_table_as(
    database: Database, name: str, query: str, **parameters: object
) -> DataFrame:
    """Save the result of ``Database.sql`` as a table that later queries can reference."""
    return publish_report(database, name, database.sql(query, **parameters))


def write_standard_reports(
    txn: Change,
    read_table: Callable[[str], DataFrame],
    userid: int,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write all standard reports from the movie tables returned by ``read_table``.

    Ratings are aggregated once and reused across reports. With ``strict``, fail if multiple genres
    are named Comedy or Romance. Returns each report, including ID columns omitted from its table.
    """
    movies, genres, hasagenre, ratings = map(
        read_table, ("movies", "genres", "hasagenre", "ratings")
    )
    shared_dfs = [reports.movie_totals(ratings), genre_links(hasagenre, genres)]
    totals, links = map_concurrently(txn.spark, materialize, shared_dfs)
    comedy, romance = (
        members(links, genres, name, strict) for name in (COMEDY, ROMANCE)
    )
    romcom = intersect_movies(romance, comedy)
    romance_not_comedy = subtract_movies(romance, comedy)
    results = {
        "query1": reports.movies_per_genre(links, genres),
        "query2": reports.average_per_genre(totals, links, genres),
        "query3": reports.frequently_rated(totals, movies),
        "query4": reports.lookup_titles(comedy, movies),
        "query5": reports.average_per_movie(totals, movies),
        "query6": reports.average_for_movies(totals, comedy),
        "query7": reports.average_for_movies(totals, romcom),
        "query8": reports.average_for_movies(totals, romance_not_comedy),
        "query9": reports.get_user_ratings(ratings, userid),
        "comedyonly": comedy,
        "romanceonly": romance,
        "romcom": romcom,
        "romancebutnotcomedy": romance_not_comedy,
    }

    def write_report(name: str) -> DataFrame:
        report_df = materialize(results[name])
        txn.replace(name, report_df.select(*STANDARD_TABLES[name]))
        return report_df

    return dict(zip(results, map_concurrently(txn.spark, write_report, results)))


def run_standard_reports(
    database: Database,
    userid: int,
    read_table: Callable[[str], DataFrame] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Publish and register all standard tables, by default from the database's movie tables."""
    with database.change() as txn:
        results = write_standard_reports(txn, read_table or txn.read, userid, strict)
    database.register_views(*STANDARD_TABLES)
    return results
