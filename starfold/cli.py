"""The command line: ``python -m starfold <command>``."""

from __future__ import annotations

import logging
import sys
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from inspect import signature
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starfold.errors import IntegrityError
from starfold.functions.ratings import RATING_ORDER
from starfold.jobs import (
    datasets,
    directory,
    exports,
    layouts,
    movie_db,
    ratings,
    reports,
)
from starfold.operators.directory import NearbySearch
from starfold.operators.partitioning import EqualRanges, LeastLoaded, RoundRobin
from starfold.operators.splits import FOLDS, HOLDOUTS
from starfold.plans.staging import scratch_scope
from starfold.queries.catalogue import all_queries
from starfold.schema import RATING_REQUESTS
from starfold.session import build_session
from starfold.sources.database import Database
from starfold.streaming.ingest import insert_into_layouts
from starfold.streaming.runner import read_feed

_PARTITION_SCHEMES = {
    "range": EqualRanges,
    "round-robin": RoundRobin,
    "least-loaded": lambda partitions: LeastLoaded([0] * partitions),
}
_CHECK_KEYS_HELP = "refuse a null or repeated pair of user and movie within a partition"


def load_movie_db(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of seven <table>.dat files under the integrity rules."""
    now = int(time.time()) if args.now is None else args.now
    if args.strict:
        outcomes = movie_db.load_strict(spark, args.folder, args.database, now)
        outcomes.show()
        if not outcomes.filter("status != 'loaded'").isEmpty():
            raise IntegrityError("some files were not loaded")
    else:
        log = movie_db.load(spark, args.folder, args.database, now).read("load_log")
        log.groupBy("file_name", "verdict").count().sort("file_name", "verdict").show(
            100
        )


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the standard reports of a loaded movie database in it."""
    database = Database(spark, args.database)
    print(
        *reports.run_standard_reports(database, args.user, strict=args.strict), sep="\n"
    )


def insert_rows(spark: SparkSession, args: Namespace) -> None:
    """Insert Parquet rows into ratings, tags or hasagenre under the integrity rules."""
    database = Database(spark, args.database)
    rows = spark.read.parquet(args.rows)
    decided = movie_db.insert_rows(database, args.table, rows, int(time.time()))
    decided.groupBy("verdict").count().show()


def release(spark: SparkSession, args: Namespace) -> None:
    """Release a movie database as three '::'-separated files, with user ids replaced."""
    read = Database(spark, args.database).read
    secret = Path(args.secret_file).read_text().strip()
    now = int(time.time())
    print(
        datasets.publish_release(read, args.output, secret, now, args.min_movies).counts
    )


def import_release(spark: SparkSession, args: Namespace) -> None:
    """Build a movie database from a folder with movies.dat, ratings.dat and tags.dat."""
    database = Database(spark, args.database)
    datasets.import_release(args.folder, database, int(time.time()))
    print(f"{database.read('quarantine').count()} lines rejected")


def load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load a '::'-separated ratings file as a base table."""
    loaded = ratings.load_ratings(
        spark, args.file, args.database, args.table, args.strict
    )
    print(f"{loaded.count()} rows loaded")


def partition(spark: SparkSession, args: Namespace) -> None:
    """Build and verify a layout of a base table."""
    scheme = _PARTITION_SCHEMES[args.scheme](args.partitions)
    with Database(spark, args.database).change() as change:
        columns = change.read(args.table).columns
        order = [name for name in ("line_no", *RATING_ORDER) if name in columns]
        ratings.partition_base_table(
            change, [scheme], order, args.table, args.check_keys, verify=True
        )
    layouts.summarize_partitions(change, ratings.layout_name(scheme, args.table)).show(
        args.partitions
    )


def insert(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet rating requests to a base table and all its layouts."""
    database = Database(spark, args.database)
    if args.every and args.check_keys:
        raise ValueError("--check-keys is for a single batch, not for --every")
    if args.least_loaded:
        with database.change() as change:
            layouts.switch_to_least_loaded(
                change, ratings.layout_name(RoundRobin(1), args.table)
            )
    if args.every:
        feed = read_feed(spark, args.requests, RATING_REQUESTS)
        insert_into_layouts(feed, database, args.table, args.every).awaitTermination()
        return
    with database.change() as change:
        requests = spark.read.schema(RATING_REQUESTS).parquet(args.requests)
        ratings.insert_requests(change, requests, args.table, args.check_keys)


def rate(spark: SparkSession, args: Namespace) -> None:
    """Append a single rating to a base table and all its layouts."""
    now = int(time.time())
    with Database(spark, args.database).change() as change:
        ratings.insert_rating(
            change, args.userid, args.movieid, args.rating, now, args.table
        )


def find_ratings(spark: SparkSession, args: Namespace) -> None:
    """Export the ratings in a range, or equal to one value, from all layouts."""
    high = args.low if args.high is None else args.high
    found = ratings.query_range(
        Database(spark, args.database), args.low, high, args.table
    )
    exports.export_table(found, args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table as delimited text."""
    rows = Database(spark, args.database).read(args.table)
    exports.export_table(rows, args.output, args.delimiter)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that has many small files, and list the folders that are no longer needed."""
    database = Database(spark, args.database)
    with database.change() as change:
        change.rewrite(args.table, change.read(args.table))
    print(*database.unused_folders(), sep="\n")


def split(spark: SparkSession, args: Namespace) -> None:
    """Split a ratings file into train and test sets."""
    holdouts = {name: (int(start), int(stop)) for name, start, stop in args.holdout}
    result = exports.split_ratings_file(
        spark, args.file, args.output, args.folds, holdouts or HOLDOUTS, args.max_test
    )
    for name, lines in result.line_counts.items():
        print(f"{name}\t{lines}")


def find_city(spark: SparkSession, args: Namespace) -> None:
    """Export the business documents of one city."""
    print(
        f"{directory.export_city(spark, args.city, args.collection, args.output).count()} found"
    )


def find_nearby(spark: SparkSession, args: Namespace) -> None:
    """Export the names of businesses near a point that have any wanted category."""
    search = NearbySearch(args.category, *args.point, args.miles)
    print(
        f"{directory.export_nearby(spark, search, args.collection, args.output).count()} found"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables, and show or store its result."""
    run = all_queries()[args.name].run
    kept_outputs = (
        {"output": args.database} if "output" in signature(run).parameters else {}
    )
    result = run(spark, args.data_dir, **kept_outputs)
    if args.database:
        reports.publish_report(Database(spark, args.database), args.name, result)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """A parser with one subcommand per function above, described by its docstring."""
    parser = ArgumentParser(
        "starfold", description="Jobs for movie ratings and business listings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *positional: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    _add_database_commands(command)
    _add_ratings_commands(command)
    _add_file_commands(command)
    return parser


def _add_database_commands(command: Callable[..., ArgumentParser]) -> None:
    options = command(load_movie_db, "folder", "database")
    options.add_argument(
        "--now", type=int, help="latest valid epoch second (default: the clock)"
    )
    options.add_argument(
        "--strict", action="store_true", help="load each file whole or not at all"
    )

    options = command(report, "database")
    options.add_argument(
        "--user", type=int, required=True, help="whose ratings to list"
    )
    options.add_argument(
        "--strict", action="store_true", help="refuse ambiguous genre names"
    )

    command(export, "database", "table", "output").add_argument(
        "--delimiter", default=","
    )
    command(compact, "database", "table")
    command(insert_rows, "database", "table", "rows")
    command(import_release, "folder", "database")

    options = command(release, "database", "output", "secret_file")
    options.add_argument(
        "--min-movies", type=int, default=20, help="least ratings of a user"
    )

    options, queries = command(query), all_queries()
    options.add_argument("name", choices=queries, metavar="name")
    options.add_argument("data_dir")
    options.add_argument(
        "--database", help="store the result and any further outputs here"
    )
    options.epilog = "\n".join(
        f"{name}: {found.run.__doc__}" for name, found in queries.items()
    )


def _add_ratings_commands(command: Callable[..., ArgumentParser]) -> None:
    def on_base_table(*arguments: object) -> ArgumentParser:
        added = command(*arguments)
        added.add_argument(
            "--table", default=ratings.BASE_TABLE, help="name of the base table"
        )
        return added

    options = on_base_table(load_ratings, "file", "database")
    options.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )

    options = on_base_table(partition, "database")
    options.add_argument("scheme", choices=_PARTITION_SCHEMES)
    options.add_argument("partitions", type=int)
    options.add_argument("--check-keys", action="store_true", help=_CHECK_KEYS_HELP)

    options = on_base_table(insert, "database", "requests")
    options.add_argument(
        "--every", help="keep polling the folder this often, e.g. '1 minute'"
    )
    options.add_argument("--check-keys", action="store_true", help=_CHECK_KEYS_HELP)
    options.add_argument(
        "--least-loaded",
        action="store_true",
        help="from now on, even out the round-robin layout",
    )

    options = on_base_table(rate, "database")
    for name, kind in (("userid", int), ("movieid", int), ("rating", float)):
        options.add_argument(name, type=kind)

    options = on_base_table(find_ratings, "database", "output")
    options.add_argument("low", type=float)
    options.add_argument("high", type=float, nargs="?")


def _add_file_commands(command: Callable[..., ArgumentParser]) -> None:
    options = command(split, "file", "output")
    options.add_argument("--folds", type=int, default=FOLDS)
    options.add_argument(
        "--holdout",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "START", "STOP"),
    )
    options.add_argument(
        "--max-test", type=int, default=0, help="most lines per holdout test set"
    )

    command(find_city, "collection", "output", "city")

    options = command(find_nearby, "collection", "output")
    options.add_argument(
        "--point", type=float, nargs=2, required=True, metavar=("LAT", "LON")
    )
    options.add_argument("--miles", type=float, required=True)
    options.add_argument("--category", action="append", default=[])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Refused arguments and refused data give status 1 and a message."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope():
            args.run(spark, args)
    except (ValueError, LookupError, FileExistsError, AnalysisException) as refusal:
        print(f"starfold: {refusal}", file=sys.stderr)
        return 1
    return 0
