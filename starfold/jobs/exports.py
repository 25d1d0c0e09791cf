"""Jobs that export text files for downstream tools."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, substring_index

from starfold.operators.splits import FOLDS, HOLDOUTS, assign_folds, hold_out_lines
from starfold.plans.parallel import map_concurrently
from starfold.plans.staging import checkpoint_sorted
from starfold.sources.delimited import RATINGS_DELIMITER, format_line
from starfold.sources.lines import read_lines, write_lines


def export_table(df: DataFrame, output_dir: str, delimiter: str = ",") -> DataFrame:
    """Write ``df`` to ``output_dir`` in the delimited dump format and return the written lines."""
    write_lines(df.select(format_line(df.schema, delimiter)), output_dir)
    return df.sparkSession.read.text(output_dir).toDF("line")


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    delimiter: str = ",",
) -> dict[str, DataFrame]:
    """Export the tables concurrently, each to ``<output_dir>/<name>``."""

    def export(name: str) -> DataFrame:
        return export_table(tables[name], f"{output_dir}/{name}", delimiter)

    return dict(zip(tables, map_concurrently(spark, export, tables)))


class FileSplit(NamedTuple):
    """Split result: each line with its ``fold`` and holdout flags, plus line counts per output."""

    assignments: DataFrame
    line_counts: dict[str, int]


def split_ratings_file(
    spark: SparkSession,
    path: str,
    output_dir: str,
    folds: int = FOLDS,
    holdouts: Mapping[str, tuple[int, int]] = HOLDOUTS,
    max_test: int = 0,
) -> FileSplit:
    """Write ``.train`` and ``.test`` text for each fold (``r1``, ``r2``, ...) and each holdout.

    Lines are not parsed, modified or reordered, so malformed lines are included. Only LF terminates
    a line; CR is treated as content. The user ID is the text before the first ``::``.
    """
    user_id = substring_index("line", RATINGS_DELIMITER, 1)
    lines = read_lines(spark, path, line_end="\n")
    folds_df = assign_folds(lines, ["line_no"], folds).drop("ordinal")
    assignments = checkpoint_sorted(
        hold_out_lines(folds_df, user_id, holdouts, max_test), "line_no"
    )

    test_filters = {f"r{fold}": col("fold") == fold for fold in range(1, folds + 1)}
    test_filters |= {name: col(f"{name}_test") for name in holdouts}
    split_filters = {}
    for name, is_test in test_filters.items():
        split_filters |= {f"{name}.train": ~is_test, f"{name}.test": is_test}

    def write_split(name: str) -> None:
        write_lines(assignments.filter(split_filters[name]), f"{output_dir}/{name}")

    map_concurrently(spark, write_split, split_filters)
    counts = assignments.agg(*map(count_if, split_filters.values())).first()
    return FileSplit(assignments, dict(zip(split_filters, counts)))
