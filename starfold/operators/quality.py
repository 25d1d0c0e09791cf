"""Table-level data quality checks for the constraints in a ``TableSpec``.

Parquet tables do not enforce constraints, so each constraint type has a job that lists its
violations. ``validate_rows`` applies them all to determine which rows can be published.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    when,
)

from starfold.functions.ratings import is_valid_rating, is_valid_timestamp
from starfold.functions.text import unpadded_length
from starfold.plans.joins import mark_missing, union_all
from starfold.plans.ranking import mark_first
from starfold.schema import TableSpec


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def explode_violations(
    df: DataFrame, rules: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``output_column``."""
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return df.filter(any_of(rules.values())).withColumn(
        output_column, explode(array_compact(violated_rules))
    )


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per null key value (``not_null``) or over-length string (``max_length``)."""
    column = col("column_name")
    lengths = [
        when(column == name, unpadded_length(col(name))) for name in spec.max_lengths
    ]
    return explode_violations(
        df,
        {**_null_key_conditions(spec), **_max_length_conditions(spec)},
        "column_name",
    ).select(
        _table_name(spec),
        column,
        when(column.isin(*spec.key), "not_null")
        .otherwise("max_length")
        .alias("rule_name"),
        _row_key(spec),
        coalesce(*lengths, lit(None).cast("int")).alias("found_length"),
    )


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total (``copies``) and distinct (``versions``) rows per duplicate non-null key."""
    versions = df.dropna(subset=list(spec.key)).groupBy(spec.columns).count()
    return (
        versions.groupBy(*spec.key)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .select(_table_name(spec), _row_key(spec), "copies", "versions")
    )


def foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per non-null foreign key that is missing from its parent table."""
    return union_all(
        df.filter(col(column).isNotNull())
        .join(parents[parent], column, "left_anti")
        .select(
            _table_name(spec),
            lit(column).alias("column_name"),
            _row_key(spec),
            col(column).alias("missing_id"),
        )
        for column, parent in spec.parents.items()
    )


def range_violations(df: DataFrame, spec: TableSpec, now: int) -> DataFrame:
    """Return one row per failed range check (``valid_rating`` or ``valid_time``). Nulls pass."""
    violations = explode_violations(
        df, _out_of_range_conditions(spec, now), "rule_name"
    )
    return violations.select(_table_name(spec), "rule_name", *spec.columns)


def with_default_timestamp(df: DataFrame, now: int) -> DataFrame:
    """Add a ``ts`` column set to ``now`` if the column is missing. Existing nulls are preserved."""
    return df if "ts" in df.columns else df.withColumn("ts", lit(now).cast("bigint"))


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    now: int,
    order_by: Sequence[str] | None = None,
    accepted: str = "kept",
) -> DataFrame:
    """Add a ``verdict`` column such that rows marked ``accepted`` jointly satisfy all constraints.

    The verdict is the first failed check among ``malformed`` (for parsed lines), ``null_key``,
    ``too_long``, ``out_of_range`` and ``orphan``. Of the remaining rows, the first per key by
    ``order_by`` is accepted and the others are marked ``duplicate_key``. Rows that fail an earlier
    check are excluded from deduplication.
    """
    columns = df.columns
    keys = df.select(*spec.key).dropna()
    parents_by_column = {
        column: parents[parent] for column, parent in spec.parents.items()
    }
    df = mark_missing(df, parents_by_column, "_unknown_")
    rules = {
        "malformed": ~col("well_formed") if "well_formed" in columns else lit(False),
        "null_key": any_of(_null_key_conditions(spec).values()),
        "too_long": any_of(_max_length_conditions(spec).values()),
        "out_of_range": any_of(_out_of_range_conditions(spec, now).values()),
        "orphan": any_of(col(f"_unknown_{column}") for column in spec.parents),
    }
    validated = df.select(*columns, first_violated_rule(rules).alias("verdict"))
    is_valid = col("verdict").isNull()
    flagged = mark_first(
        validated, spec.key, order_by or spec.columns, "_first", is_valid, keys
    )
    dedup_verdict = when(col("_first"), accepted).otherwise("duplicate_key")
    return flagged.select(*columns, coalesce("verdict", dedup_verdict).alias("verdict"))


def _null_key_conditions(spec: TableSpec) -> dict[str, Column]:
    return {name: col(name).isNull() for name in spec.key}


def _max_length_conditions(spec: TableSpec) -> dict[str, Column]:
    return {
        name: unpadded_length(col(name)) > max_length
        for name, max_length in spec.max_lengths.items()
    }


def _out_of_range_conditions(spec: TableSpec, now: int) -> dict[str, Column]:
    rules = {}
    if "rating" in spec.columns:
        rules["valid_rating"] = ~is_valid_rating()
    if "ts" in spec.columns:
        rules["valid_time"] = ~is_valid_timestamp(now)
    return rules


def _table_name(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def _row_key(spec: TableSpec) -> Column:
    values = (coalesce(col(name).cast("string"), lit("")) for name in spec.key)
    return concat_ws(",", *values).alias("row_key")
