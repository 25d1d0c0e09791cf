"""Load, partition, insert into and query a ratings base table and its layouts.

Functions that take a ``Transaction`` are steps that can be committed together. The entry points at
the end compose them. A base table ``t`` has the related tables ``t_range``, ``t_round_robin`` and
``t_least_loaded`` (layouts), ``t_quarantine`` (malformed lines), ``t_requests`` (the verdict for
every processed request, from any source) and ``t_request_quarantine`` (rejected requests).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from starfold.errors import IntegrityError
from starfold.functions.literals import create_literal_df
from starfold.jobs import layouts
from starfold.jobs.exports import export_tables
from starfold.operators.partitioning import (
    PART_ID,
    EqualRanges,
    LeastLoaded,
    ExplicitRanges,
    RoundRobin,
    PartitionScheme,
    find_key_violations,
)
from starfold.operators.quality import with_default_timestamp
from starfold.operators.requests import (
    assign_insert_verdicts,
    fill_missing_timestamps,
    filter_usable_requests,
)
from starfold.plans.joins import semi_join, union_all, union_labelled
from starfold.plans.parallel import map_concurrently, run_concurrently
from starfold.plans.staging import materialize
from starfold.schema import MAX_RATING, MIN_RATING, RATINGS
from starfold.sources.database import Change, Database
from starfold.sources.delimited import parse_ratings
from starfold.sources.lines import read_lines

BASE_TABLE = "ratings"
VALUES = ("userid", "movieid", "rating")

_KINDS = {
    EqualRanges: "range",
    ExplicitRanges: "range",
    RoundRobin: "round_robin",
    LeastLoaded: "least_loaded",
}

# Partition name prefix in query results, by layout kind. The partition ID is appended to it.
PARTITION_LABELS = {
    "range": "RangeRatingsPart",
    "round_robin": "RoundRobinRatingsPart",
    "least_loaded": "LeastLoadedRatingsPart",
}


def layout_name(scheme: PartitionScheme, table: str = BASE_TABLE) -> str:
    """Return the name of the layout table for a partitioning scheme."""
    return f"{table}_{_KINDS[type(scheme)]}"


def request_log_name(table: str = BASE_TABLE) -> str:
    """Return the name of the log table of each ``insert_id``, its ``verdict`` and ``source``."""
    return f"{table}_requests"


def get_layouts(database: Database, table: str = BASE_TABLE) -> dict[str, str]:
    """Return the names of the table's existing layouts, keyed by kind."""
    names = {kind: f"{table}_{kind}" for kind in PARTITION_LABELS}
    return {kind: name for kind, name in names.items() if name in database}


def drop_base_table(txn: Change, table: str = BASE_TABLE) -> None:
    """Drop a base table along with its layouts, request log and request quarantine."""
    drop_layouts(txn, table)
    for name in (table, request_log_name(table), f"{table}_request_quarantine"):
        txn.drop(name)


def drop_layouts(txn: Change, table: str = BASE_TABLE) -> None:
    """Drop the layouts of a base table."""
    for name in get_layouts(txn, table).values():
        txn.drop(name)


def replace_base_table(txn: Change, df: DataFrame, table: str = BASE_TABLE) -> None:
    """Replace a base table, discarding its previous layouts, request history and stream state."""
    drop_base_table(txn, table)
    txn.replace(table, df)


def load_base_table(
    txn: Change, path: str, table: str = BASE_TABLE, strict: bool = False
) -> None:
    """Load a ratings file and quarantine malformed lines or, with ``strict``, fail on the first."""
    parsed_df = parse_ratings(read_lines(txn.spark, path))
    is_malformed = ~col("well_formed")
    if strict:
        first_bad_line = parsed_df.filter(is_malformed).agg(F.min("line_no")).first()[0]
        if first_bad_line is not None:
            raise IntegrityError(f"line {first_bad_line} of {path} is malformed")
    drop_base_table(txn, table)
    valid_df = parsed_df.filter(~is_malformed).select("line_no", *VALUES)
    rejected_df = parsed_df.filter(is_malformed).select("line_no", "line")
    txn.replace_all({table: valid_df, f"{table}_quarantine": rejected_df})


def partition_base_table(
    txn: Change,
    schemes: Sequence[PartitionScheme],
    order_by: Sequence[str],
    table: str = BASE_TABLE,
    check_keys: bool = False,
    verify: bool = False,
) -> None:
    """Build one layout of the base table per scheme, replacing any existing layout of that kind.

    With ``check_keys``, fail on a null or duplicate (user, movie) key within a partition. With
    ``verify``, read the layout back and fail on missing, duplicate or misplaced rows.
    """

    def build_layout(scheme: PartitionScheme) -> None:
        name = layout_name(scheme, table)
        placement = scheme.place(_with_null_insert_id(txn.read(table)), order_by)
        layouts.store_layout(txn, name, placement)
        if check_keys:
            _require_valid_keys(txn.read(name))
        if verify:
            layouts.verify_layout(txn, name, placement, VALUES).require_sound()

    map_concurrently(txn.spark, build_layout, schemes)


def import_skewed_layout(
    txn: Change, partitioned_df: DataFrame, partitions: int, table: str = BASE_TABLE
) -> str:
    """Write rows with a preassigned ``part_id`` as a least-loaded layout and return its name."""
    name = f"{table}_{_KINDS[LeastLoaded]}"
    layouts.write_prepartitioned_layout(
        txn, name, _with_null_insert_id(partitioned_df), partitions
    )
    return name


def verify_base_layout(
    database: Database,
    scheme: PartitionScheme,
    order_by: Sequence[str],
    table: str = BASE_TABLE,
) -> layouts.Verification:
    """Verify that a stored layout matches the base table partitioned by ``scheme``."""
    expected = scheme.place(database.read(table), order_by)
    return layouts.verify_layout(database, layout_name(scheme, table), expected, VALUES)


def insert_requests(
    txn: Change, requests: DataFrame, table: str = BASE_TABLE, check_keys: bool = False
) -> None:
    """Append usable requests to the base table and its layouts in ``insert_id`` order.

    Requests already processed from any source are skipped. With ``check_keys``, fail if an
    inserted (user, movie) key is duplicated within its partition.
    """
    new_requests = filter_new_requests(txn, filter_usable_requests(requests), table)
    inserted_df = _insert_new_requests(txn, new_requests, table, "batch")
    for name in get_layouts(txn, table).values() if check_keys else ():
        same_key_df = semi_join(txn.read(name), inserted_df, list(RATINGS.key))
        new_rows_df = semi_join(same_key_df, inserted_df, "insert_id")
        _require_valid_keys(
            semi_join(same_key_df, new_rows_df, [PART_ID, *RATINGS.key])
        )


def insert_stream_batch(
    txn: Change, requests: DataFrame, table: str = BASE_TABLE
) -> None:
    """Like ``insert_requests``, for a micro-batch already filtered and deduplicated upstream."""
    _insert_new_requests(
        txn, filter_new_requests(txn, requests, table, ["batch"]), table, "stream"
    )


def filter_new_requests(
    database: Database,
    requests: DataFrame,
    table: str,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return requests missing from the request log, checking only ``sources`` if given."""
    if request_log_name(table) not in database:
        return requests
    return requests.join(
        database.read(request_log_name(table), sources), "insert_id", "left_anti"
    )


def log_requests(
    txn: Change, verdicts_df: DataFrame, table: str, source: str = "batch"
) -> None:
    """Append each ``insert_id`` and its ``verdict`` to the table's request log."""
    log_df = verdicts_df.select("insert_id", "verdict", lit(source).alias("source"))
    txn.append(request_log_name(table), log_df, partition_by="source")


def insert_rating(
    txn: Change,
    userid: int,
    movieid: int,
    rating: float,
    now: int,
    table: str = BASE_TABLE,
) -> None:
    """Append one rating with timestamp ``now`` to the base table and its layouts.

    If the database has users and movies, a row inserted into ``ratings`` must meet its constraints.
    """
    if not MIN_RATING <= rating <= MAX_RATING:
        raise ValueError(f"{rating} is not a rating from {MIN_RATING} to {MAX_RATING}")
    schema = {
        "insert_id": "bigint",
        "userid": "bigint",
        "movieid": "bigint",
        "rating": "double",
    }
    rating_df = create_literal_df(txn.spark, [(None, userid, movieid, rating)], schema)
    rating_df = with_default_timestamp(rating_df, now)
    if table == RATINGS.name and all(
        parent in txn for parent in RATINGS.parents.values()
    ):
        verdict = (
            assign_insert_verdicts(rating_df, RATINGS, txn.read, now).first().verdict
        )
        if verdict != "inserted":
            raise IntegrityError(f"the rating is refused: {verdict}")
    append_to_base_and_layouts(txn, rating_df, table)


def append_to_base_and_layouts(
    txn: Change, df: DataFrame, table: str = BASE_TABLE
) -> None:
    """Append rows to the base table and, in ``insert_id`` order, to each of its layouts."""
    projected_df = df.select(
        "insert_id", *(set(txn.schema(table).names) & set(df.columns))
    )
    order_by = [
        "insert_id",
        *(name for name in ("ts", *VALUES) if name in projected_df.columns),
    ]

    def append_to_table(name: str) -> None:
        if name == table:
            txn.append(table, projected_df.drop("insert_id"))
        else:
            layouts.append_to_layout(txn, name, projected_df, order_by)

    map_concurrently(
        txn.spark, append_to_table, [table, *get_layouts(txn, table).values()]
    )


def _insert_new_requests(
    txn: Change, requests: DataFrame, table: str, source: str
) -> DataFrame:
    staged_df = materialize(fill_missing_timestamps(requests)).withColumn(
        "verdict", lit("inserted")
    )
    run_concurrently(
        txn.spark,
        lambda: append_to_base_and_layouts(txn, staged_df, table),
        lambda: log_requests(txn, staged_df, table, source),
    )
    return staged_df


def _require_valid_keys(layout_df: DataFrame) -> None:
    if violation := find_key_violations(layout_df, RATINGS.key).first():
        raise IntegrityError(f"a partition's key would be broken: {violation.asDict()}")


def _with_null_insert_id(df: DataFrame) -> DataFrame:
    """Add a null ``insert_id``, since a layout's initial rows have no originating request."""
    return df.withColumn("insert_id", lit(None).cast("bigint"))


def query_range(
    database: Database, low: float, high: float, table: str = BASE_TABLE
) -> DataFrame:
    """Return ratings from ``low`` to ``high``, with their partition name as ``tablename``.

    Each layout holds all ratings, so a match appears once per layout. The base table is not read.
    """
    return union_all(
        layouts.read_range(database, name, "rating", low, high).select(
            concat(lit(PARTITION_LABELS[kind]), PART_ID).alias("tablename"), *VALUES
        )
        for kind, name in _require_layouts(database, table).items()
    )


def query_point(database: Database, value: float, table: str = BASE_TABLE) -> DataFrame:
    """Return the ratings equal to ``value`` from every layout."""
    return query_range(database, value, value, table)


def check_layout_keys(database: Database, table: str = BASE_TABLE) -> DataFrame:
    """Return (user, movie) keys that are null or duplicated within a partition, by ``layout``."""
    layout_tables = _require_layouts(database, table).items()
    violations = {
        kind: find_key_violations(database.read(name), RATINGS.key)
        for kind, name in layout_tables
    }
    return union_labelled(violations, "layout")


def summarize_layouts(database: Database, table: str = BASE_TABLE) -> DataFrame:
    """Profile every partition of every layout and write the result to ``<table>_partitions``."""
    layout_tables = _require_layouts(database, table).items()
    summaries = {
        kind: layouts.summarize_partitions(database, name)
        for kind, name in layout_tables
    }
    summary_df = union_labelled(summaries, "layout")
    column_mapping = {"lower_bound": "min_rating", "upper_bound": "max_rating"}
    with database.change() as txn:
        txn.replace(
            f"{table}_partitions", summary_df.withColumnsRenamed(column_mapping)
        )
    return database.read(f"{table}_partitions")


def _require_layouts(database: Database, table: str) -> dict[str, str]:
    layout_tables = get_layouts(database, table)
    if not layout_tables:
        raise LookupError(f"the table {table!r} has no layouts")
    return layout_tables


def audit_layouts(
    database: Database,
    schemes: Sequence[PartitionScheme],
    order_by: Sequence[str],
    table: str = BASE_TABLE,
) -> DataFrame:
    """Verify the layout for each scheme and return the mismatched rows.

    The ``passed`` status for each layout and check is written to ``<table>_checks``.
    """
    with database.change() as txn:
        verifications = map_concurrently(
            database.spark,
            lambda scheme: verify_base_layout(txn, scheme, order_by, table),
            schemes,
        )
        results = {
            _KINDS[type(scheme)]: result
            for scheme, result in zip(schemes, verifications)
        }
        checks = [
            (kind, check, passed)
            for kind, result in results.items()
            for check, passed in result.checks.items()
        ]
        schema = {"layout": "string", "check": "string", "passed": "boolean"}
        txn.replace(
            f"{table}_checks", create_literal_df(database.spark, checks, schema)
        )
    return union_labelled(
        {kind: result.differences for kind, result in results.items()}, "layout"
    )


def archive_and_insert(
    database: Database,
    cutoff_ts: int,
    archive_table: str,
    requests: DataFrame,
    table: str = BASE_TABLE,
) -> None:
    """Move ratings before ``cutoff_ts`` out of a base table and its layouts, then insert requests.

    The round-robin layout's expired rows are appended to ``archive_table`` with all their columns.
    This skews the layout, so these and all later requests go to its least-loaded partitions.
    """
    round_robin_table = f"{table}_{_KINDS[RoundRobin]}"
    is_expired = col("ts").between(0, cutoff_ts - 1).eqNullSafe(True)
    with database.change() as txn:

        def archive_or_purge(name: str) -> None:
            if name == archive_table:
                txn.append(
                    archive_table, database.read(round_robin_table).filter(is_expired)
                )
            else:
                txn.rewrite(name, database.read(name).filter(~is_expired))

        source_tables = [table, *get_layouts(txn, table).values()]
        if archive_table in source_tables:
            raise ValueError(f"{archive_table!r} cannot be its own archive")
        map_concurrently(txn.spark, archive_or_purge, [archive_table, *source_tables])
        layouts.switch_to_least_loaded(txn, round_robin_table)
        insert_requests(txn, requests, table)


def load_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    table: str = BASE_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Load a ratings file into the database at ``output``, and return the new table."""
    with Database(spark, output).change() as txn:
        load_base_table(txn, path, table, strict)
    return txn.read(table)


def load_into_ranges(
    spark: SparkSession,
    path: str,
    output: str,
    partitions: int,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Load ratings into a verified range layout, insert requests, and return the layout."""
    return _load_and_insert(spark, path, output, EqualRanges(partitions), requests)


def load_round_robin(
    spark: SparkSession,
    path: str,
    output: str,
    partitions: int,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Load ratings into a verified round-robin layout, insert requests, and return the layout."""
    return _load_and_insert(spark, path, output, RoundRobin(partitions), requests)


def _load_and_insert(
    spark: SparkSession,
    path: str,
    output: str,
    scheme: PartitionScheme,
    requests: DataFrame | None,
) -> DataFrame:
    with Database(spark, output).change() as txn:
        load_base_table(txn, path)
        partition_base_table(txn, [scheme], ["line_no"], verify=True)
        if requests is not None:
            insert_requests(txn, requests)
    return txn.read(layout_name(scheme))


def load_query_and_export(
    spark: SparkSession,
    path: str,
    output: str,
    partitions: int,
    low: float,
    high: float,
    value: float,
) -> dict[str, DataFrame]:
    """Load ratings into range and round-robin layouts, and export a range and a point query.

    Results are written as text to the ``RangeQueryOut`` and ``PointQueryOut`` directories under
    ``output``. Returns the lines of each export.
    """
    schemes = [EqualRanges(partitions), RoundRobin(partitions)]
    with Database(spark, output).change() as txn:
        load_base_table(txn, path)
        partition_base_table(txn, schemes, ["line_no"])
        txn.drop(BASE_TABLE)
    query_results = {
        "RangeQueryOut": query_range(txn, low, high),
        "PointQueryOut": query_point(txn, value),
    }
    return export_tables(spark, query_results, output)
