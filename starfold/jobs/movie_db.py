"""Build and maintain the seven tables of the movie database, enforcing integrity constraints.

Appends propagate to all ratings layouts. Jobs that replace the table drop its stale layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from starfold.errors import IntegrityError
from starfold.functions.literals import create_literal_df
from starfold.functions.ratings import is_usable_rating
from starfold.jobs import ratings
from starfold.jobs.exports import export_tables
from starfold.jobs.reports import STANDARD_TABLES, write_standard_reports
from starfold.operators.quality import validate_rows, with_default_timestamp
from starfold.operators.requests import (
    assign_request_verdicts,
    assign_insert_verdicts,
    upsert_requests,
    fill_missing_timestamps,
    filter_usable_requests,
)
from starfold.plans.joins import union_all, union_labelled
from starfold.plans.parallel import map_concurrently, run_concurrently
from starfold.plans.staging import materialize
from starfold.schema import (
    DIMENSION_TABLES,
    FACT_TABLES,
    MOVIE_TABLES,
    RATINGS,
    TableSpec,
)
from starfold.sources.database import Change, Database
from starfold.sources.delimited import DUMP_DELIMITER, format_line, parse_dump
from starfold.sources.lines import read_dump

Result = TypeVar("Result")


class FileLoadResult(NamedTuple):
    """Result of loading one file in strict mode."""

    file_name: str
    status: str
    line_count: int
    loaded_rows: int = 0
    first_bad_line: int | None = None


_LOAD_RESULT_COLUMNS = dict(
    zip(FileLoadResult._fields, ["string"] * 2 + ["bigint"] * 3)
)


def parse_files(
    spark: SparkSession, path: str, output: str, delimiter: str = DUMP_DELIMITER
) -> Database:
    """Parse the seven files into typed tables with ``line_no``, without checking constraints.

    Malformed lines are written to the ``quarantine`` table.
    """
    files = read_dump(spark, path)
    verdict = when(col("well_formed"), "loaded").otherwise("malformed")
    with Database(spark, output).change() as txn:

        def parse_file(spec: TableSpec) -> DataFrame:
            parsed_df = parse_dump(files[spec.name], spec, delimiter).withColumn(
                "verdict", verdict
            )
            return _write_valid_rows(txn, parsed_df, spec, ["line_no", *spec.columns])

        verdicts_df = union_all(map_concurrently(spark, parse_file, MOVIE_TABLES))
        txn.replace("quarantine", verdicts_df.filter(col("verdict") != "loaded"))
    return txn


def load_tables(txn: Change, path: str, now: int) -> None:
    """Load all lines that satisfy the constraints, keeping the first line for each key.

    Rejected lines are written to ``quarantine``, and every line's verdict to ``load_log``.
    Standard reports from a previous load are dropped.
    """
    files = read_dump(txn.spark, path)

    def load_file(spec: TableSpec) -> DataFrame:
        validated_df = _parse_and_validate_lines(txn, files[spec.name], spec, now)
        return _write_valid_rows(txn, validated_df, spec, spec.columns)

    drop_reports(txn)
    verdicts_df = union_all(_run_in_dependency_order(txn.spark, load_file))
    log_df = verdicts_df["line_no", "file_name", "verdict"]
    is_rejected = col("verdict") != "loaded"
    txn.replace_all({"load_log": log_df, "quarantine": verdicts_df.filter(is_rejected)})


def drop_reports(txn: Change) -> None:
    """Drop the standard reports and load logs, which go stale when the tables are replaced."""
    for name in (*STANDARD_TABLES, "load_log", "load_status", "quarantine"):
        txn.drop(name)


def load(spark: SparkSession, path: str, output: str, now: int) -> Database:
    """Load the seven files in the ``path`` directory into the database at ``output``."""
    with Database(spark, output).change() as txn:
        load_tables(txn, path, now)
    return txn


def load_and_report(
    spark: SparkSession, path: str, output: str, userid: int, now: int
) -> Database:
    """Load the seven files and commit the validated tables together with the standard reports."""
    with Database(spark, output).change() as txn:
        load_tables(txn, path, now)
        write_standard_reports(txn, txn.read, userid)
    txn.register_views(*STANDARD_TABLES)
    return txn


def load_strict(spark: SparkSession, path: str, output: str, now: int) -> DataFrame:
    """Load each file atomically and return the ``load_status`` table of per-file results.

    A file is marked ``failed`` if any line is invalid, or ``blocked`` if a file it references was
    not loaded. Only ``loaded`` files produce a table. If an existing table would be lost as a
    result, the load is rolled back and ``IntegrityError`` lists each file's first invalid line.
    """
    files = read_dump(spark, path)
    with Database(spark, output).change() as txn:

        def load_file_atomically(spec: TableSpec) -> FileLoadResult:
            ratings.drop_base_table(txn, spec.name)
            if not all(parent in txn for parent in spec.parents.values()):
                return FileLoadResult(spec.name, "blocked", files[spec.name].count())
            validated_df = materialize(
                _parse_and_validate_lines(txn, files[spec.name], spec, now).drop("line")
            )
            bad_line_no = when(col("verdict") != "loaded", col("line_no"))
            line_count, first_bad_line = validated_df.agg(
                count("*"), F.min(bad_line_no)
            ).first()
            if first_bad_line is not None:
                return FileLoadResult(
                    spec.name, "failed", line_count, first_bad_line=first_bad_line
                )
            txn.replace(spec.name, validated_df.select(spec.columns))
            return FileLoadResult(
                spec.name, "loaded", line_count, loaded_rows=line_count
            )

        existing_tables = txn.table_names()
        results = _run_in_dependency_order(spark, load_file_atomically)
        if any(
            result.status != "loaded" and result.file_name in existing_tables
            for result in results
        ):
            failures = {
                name: line_no for name, *_, line_no in results if line_no is not None
            }
            raise IntegrityError(
                f"the earlier tables are kept; first bad line by file: {failures}"
            )
        drop_reports(txn)
        txn.replace(
            "load_status", create_literal_df(spark, results, _LOAD_RESULT_COLUMNS)
        )
    return txn.read("load_status")


def dump(
    spark: SparkSession, read_table: Callable[[str], DataFrame], path: str
) -> None:
    """Export the seven tables from ``read_table`` to a directory that ``load`` can read."""
    tables = {
        f"{spec.name}.dat": read_table(spec.name).select(spec.columns)
        for spec in MOVIE_TABLES
    }
    export_tables(spark, tables, path, DUMP_DELIMITER)


def enforce_constraints(
    database: Database,
    read_table: Callable[[str], DataFrame],
    now: int,
    strict: bool = False,
) -> DataFrame:
    """Publish the valid ratings, tags and genre links, and return counts by table and verdict.

    ``read_table`` returns each of the seven unvalidated tables by name. Invalid rows are written to
    ``<table>_quarantine`` with their verdict. With ``strict``, any invalid row blocks the write.
    """
    parents = {spec.name: read_table(spec.name) for spec in DIMENSION_TABLES}
    validated_dfs = {
        spec.name: validate_rows(read_table(spec.name), spec, parents, now)
        for spec in FACT_TABLES
    }
    is_valid = col("verdict") == "kept"
    if strict:
        violation = _count_verdicts(validated_dfs).filter(~is_valid).first()
        if violation:
            raise IntegrityError(
                f"{violation.table_name} has {violation.row_count} {violation.verdict} rows"
            )
    with database.change() as txn:

        def write_table(spec: TableSpec) -> DataFrame:
            staged_df = materialize(validated_dfs[spec.name])
            ratings.drop_base_table(txn, spec.name)
            valid_df = staged_df.filter(is_valid).select(spec.columns)
            rejected_df = staged_df.filter(~is_valid)
            txn.replace_all(
                {spec.name: valid_df, f"{spec.name}_quarantine": rejected_df}
            )
            return staged_df

        staged_dfs = map_concurrently(database.spark, write_table, FACT_TABLES)
    return _count_verdicts(dict(zip(validated_dfs, staged_dfs)))


def validate_and_append_requests(database: Database, requests: DataFrame) -> DataFrame:
    """Append valid requests to ``ratings`` and return all verdicts in the request log.

    Rejected requests are written to ``ratings_request_quarantine``. Requests already processed by
    a previous run, an unvalidated batch or a stream are skipped.
    """
    table = RATINGS.name
    is_inserted = col("verdict") == "inserted"
    with database.change() as txn:
        new_requests = ratings.filter_new_requests(txn, requests, table)
        validated_df = assign_request_verdicts(
            new_requests, *map(txn.read, (table, "users", "movies"))
        )
        staged_df = materialize(fill_missing_timestamps(validated_df))
        run_concurrently(
            txn.spark,
            lambda: ratings.append_to_base_and_layouts(
                txn, staged_df.filter(is_inserted), table
            ),
            lambda: txn.append(
                f"{table}_request_quarantine", staged_df.filter(~is_inserted)
            ),
            lambda: ratings.log_requests(txn, staged_df, table),
        )
    return database.read(ratings.request_log_name(table)).select("insert_id", "verdict")


def insert_rows(database: Database, table: str, df: DataFrame, now: int) -> DataFrame:
    """Validate and insert rows into a fact table, and return every input row with its verdict.

    A missing ``ts`` column defaults to ``now``. Rejected rows are added to ``<table>_quarantine``.
    """
    specs = {spec.name: spec for spec in FACT_TABLES}
    if table not in specs:
        raise ValueError(f"rows can be inserted into {list(specs)}, not into {table!r}")
    spec = specs[table]
    is_inserted = col("verdict") == "inserted"
    typed_df = with_default_timestamp(df, now).select(spec.columns).to(spec.schema)
    with database.change() as txn:
        validated_df = materialize(
            assign_insert_verdicts(typed_df, spec, txn.read, now)
        )
        inserted_df = validated_df.filter(is_inserted).withColumn(
            "insert_id", lit(None).cast("bigint")
        )
        run_concurrently(
            txn.spark,
            lambda: ratings.append_to_base_and_layouts(txn, inserted_df, table),
            lambda: txn.append(
                f"{table}_quarantine", validated_df.filter(~is_inserted)
            ),
        )
    return validated_df


def upsert_ratings(database: Database, requests: DataFrame) -> DataFrame:
    """Upsert requests into ``ratings`` and return the resulting rows with their ``outcome``.

    Invalid requests and invalid existing rows are appended to ``upsert_quarantine``, where the
    existing rows have a null ``insert_id``.
    """
    with database.change() as txn:
        existing_df = txn.read("ratings")
        is_invalid = ~coalesce(is_usable_rating(), lit(False))
        rejected_df = existing_df.filter(is_invalid).unionByName(
            requests.filter(is_invalid).distinct(), allowMissingColumns=True
        )
        if "upsert_quarantine" in txn:
            rejected_df = rejected_df.join(
                txn.read("upsert_quarantine"), "insert_id", "left_anti"
            )
        merged_df = materialize(upsert_requests(existing_df, requests))
        ratings.drop_layouts(txn)
        applied_df = ratings.filter_new_requests(
            txn, filter_usable_requests(requests), "ratings"
        )
        applied_df = applied_df.withColumn("verdict", lit("merged"))
        run_concurrently(
            txn.spark,
            lambda: txn.rewrite("ratings", merged_df.select(RATINGS.columns)),
            lambda: txn.append("upsert_quarantine", rejected_df),
            lambda: ratings.log_requests(txn, applied_df, "ratings"),
        )
    return merged_df


def _run_in_dependency_order(
    spark: SparkSession, action: Callable[[TableSpec], Result]
) -> list[Result]:
    table_groups = (DIMENSION_TABLES, FACT_TABLES)
    return [
        result
        for specs in table_groups
        for result in map_concurrently(spark, action, specs)
    ]


def _parse_and_validate_lines(
    database: Database, lines_df: DataFrame, spec: TableSpec, now: int
) -> DataFrame:
    """Parse and validate lines, without shuffling raw text that the parsed values can rebuild."""
    parents = {parent: database.read(parent) for parent in spec.parents.values()}
    formatted_line = when(col("well_formed"), format_line(spec.schema, DUMP_DELIMITER))
    parsed_df = parse_dump(lines_df, spec).withColumn(
        "line", nullif("line", formatted_line)
    )
    validated_df = validate_rows(
        parsed_df, spec, parents, now, ["line_no"], accepted="loaded"
    )
    return validated_df.withColumn("line", coalesce("line", formatted_line))


def _write_valid_rows(
    txn: Change, validated_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Replace the table with the valid rows. Return all verdicts, with raw text for rejects."""
    is_loaded = col("verdict") == "loaded"
    staged_df = materialize(
        validated_df.withColumn("line", when(~is_loaded, col("line")))
    )
    ratings.replace_base_table(
        txn, staged_df.filter(is_loaded).select(*columns), spec.name
    )
    return staged_df.select(
        lit(spec.name).alias("file_name"), "line_no", "line", "verdict"
    )


def _count_verdicts(validated_dfs: Mapping[str, DataFrame]) -> DataFrame:
    verdicts_df = union_labelled(validated_dfs, "table_name")
    return verdicts_df.groupBy("table_name", "verdict").agg(
        count("*").alias("row_count")
    )
