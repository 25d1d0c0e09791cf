"""Read text files as numbered lines, and write lines to text files.

Wherever a job takes a text input path, a path ending in ``.parquet`` is read as an archive
of the same lines with precomputed line numbers.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from starfold.plans.joins import lookup_join
from starfold.plans.ordering import with_running_sums
from starfold.plans.staging import materialize, materialize_compactly
from starfold.schema import DUMP_LINES, LINES, MOVIE_TABLES
from starfold.sources.files import ManagedFolder, Location

# Matches the file names in a Spark text output directory, including checksum files.
_EXPORT_FILE_PATTERN = re.compile(
    r"\.?(part-\d+-[-0-9a-f]+\.txt|_SUCCESS|_temporary)(\.crc)?"
)


def is_archive(path: str) -> bool:
    """Return whether the path names a Parquet archive of numbered records rather than raw text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read UTF-8 text as ``line_no`` (1-based) and ``line``, numbered across files in name order.

    Lines end at LF, CR or CRLF, or only at ``line_end`` if it is given.
    Files are read in parallel splits. A line's number is its position within its split plus the
    line count of all preceding splits, taken from a lookup table with one row per split.
    """
    if is_archive(path):
        return spark.read.schema(LINES).parquet(path)
    split_keys = ["file_path", "file_block_start"]
    scanned = materialize_compactly(
        spark.read.text(path, lineSep=line_end).select(
            *(f"_metadata.{name}" for name in split_keys),
            monotonically_increasing_id().alias("scan_id"),
            col("value").alias("line"),
        )
    )
    split_sizes = scanned.groupBy(split_keys).agg(
        F.min("scan_id").alias("first"), count("*").alias("size")
    )
    split_sizes = materialize(split_sizes.withColumn("input", lit(path)))
    running_totals = with_running_sums(
        split_sizes, ["input"], split_keys, {"through": col("size")}
    )
    offset = col("through") - col("size") + 1 - col("first")
    joined = lookup_join(
        scanned,
        materialize(running_totals.select(*split_keys, offset.alias("shift"))),
        split_keys,
    )
    return joined.select((col("scan_id") + col("shift")).alias("line_no"), "line")


def read_dump(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the numbered lines of each movie table from a directory of ``<table>.dat`` files."""
    table_names = [spec.name for spec in MOVIE_TABLES]
    if not is_archive(path):
        return {name: read_lines(spark, f"{path}/{name}.dat") for name in table_names}
    archive = spark.read.schema(DUMP_LINES).parquet(path)
    return {
        name: archive.filter(col("file_name") == name).drop("file_name")
        for name in table_names
    }


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` to a directory of headerless UTF-8 text, replacing any previous export.

    Raise ``FileExistsError`` if the path contains anything other than a previous export. Existing
    data is never deleted: the previous export stays in place until the new one is complete, and
    is then moved to the sibling ``_replaced`` directory.
    """
    spark = lines.sparkSession
    writer = lines.select("line").write
    target = Location(spark, path)
    if target.is_file() or not all(map(_EXPORT_FILE_PATTERN.fullmatch, target.names())):
        raise FileExistsError(f"{path} exists and is not an earlier text export")
    if not target.names():
        writer.mode("append").text(path)
        return
    parent, name = target.absolute_url().rsplit("/", 1)
    staging_dir = ManagedFolder(spark, parent, "_draft")
    try:
        writer.text(staging_dir.url)
        target.move_unless_taken(
            Location(spark, f"{parent}/_replaced/{name}-{uuid4().hex}")
        )
        staging_dir.move_unless_taken(target)
    finally:
        staging_dir.remove()
    spark.catalog.refreshByPath(path)
