"""Partition layouts: tables stored with one directory per partition, plus their scheme metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, zeroifnull

from starfold.errors import IntegrityError, require_positive_int
from starfold.functions.literals import array_literal
from starfold.operators.partitioning import (
    PART_ID,
    LeastLoaded,
    Placement,
    Ranges,
    PartitionScheme,
    summarize_partition_moves,
    count_partition_rows,
    reconcile,
)
from starfold.plans.staging import materialize
from starfold.sources.database import Change, Database

_SCHEMES = {scheme.__name__: scheme for scheme in get_args(PartitionScheme)}


def store_layout(change: Change, name: str, placement: Placement) -> None:
    """Overwrite a layout and its saved scheme with the given partition assignment."""
    change.replace(name, placement.rows, partition_by=PART_ID)
    _save_scheme(change, name, placement.scheme)


def write_prepartitioned_layout(
    change: Change, name: str, partitioned_df: DataFrame, partitions: int
) -> None:
    """Write pre-partitioned rows as a least-loaded layout, preserving any existing skew."""
    require_positive_int("partitions", partitions)
    change.replace(name, partitioned_df, partition_by=PART_ID)
    _save_scheme(
        change, name, LeastLoaded(count_partition_rows(change.read(name), partitions))
    )


def append_to_layout(
    change: Change, name: str, rows: DataFrame, order_by: Sequence[str]
) -> None:
    """Append rows using the saved partition scheme. Existing rows are not repartitioned."""
    scheme = load_scheme(change, name)
    if isinstance(scheme, LeastLoaded):
        scheme = LeastLoaded(count_partition_rows(change.read(name), scheme.partitions))
    assignment = scheme.place(rows, order_by)
    change.append(name, assignment.rows)
    _save_scheme(change, name, assignment.scheme)


def switch_to_least_loaded(change: Change, name: str) -> None:
    """Route future inserts to the smallest partitions. Range layouts are not supported."""
    scheme = load_scheme(change, name)
    if isinstance(scheme, Ranges):
        raise ValueError(f"the rows of {name!r} belong where their values put them")
    _save_scheme(
        change,
        name,
        LeastLoaded(count_partition_rows(change.read(name), scheme.partitions)),
    )


def repartition_range_layout(change: Change, name: str, scheme: Ranges) -> DataFrame:
    """Repartition a range layout's rows with new bounds and return a summary of row movement."""
    old_scheme = load_scheme(change, name)
    low, high = scheme.domain()
    same_column = isinstance(old_scheme, Ranges) and old_scheme.column == scheme.column
    if not (
        same_column and low <= old_scheme.domain()[0] and old_scheme.domain()[1] <= high
    ):
        raise ValueError(f"{scheme} may have no place for some rows of {old_scheme}")
    df = change.read(name)
    store_layout(change, name, scheme.place(df))
    return materialize(summarize_partition_moves(df, scheme))


def load_scheme(database: Database, name: str) -> PartitionScheme:
    """Load a layout's partition scheme from its table properties."""
    properties = database.properties(name)
    return _SCHEMES[properties["scheme"]](**properties["parameters"])


def read_partition(database: Database, name: str, part_id: int) -> DataFrame:
    """Read a single partition, pruning the others."""
    return database.read(name).filter(col(PART_ID) == part_id)


def read_range(
    database: Database, name: str, column: str, low: float, high: float
) -> DataFrame:
    """Read rows with ``column`` in ``[low, high]``, pruning range partitions where possible."""
    df = database.read(name).filter(col(column).between(low, high))
    scheme = load_scheme(database, name)
    if isinstance(scheme, Ranges) and scheme.column == column:
        return df.filter(scheme.parts_between(low, high))
    return df


def summarize_partitions(database: Database, name: str) -> DataFrame:
    """Return bounds, row count and next insert target for every partition, including empty ones."""
    scheme = load_scheme(database, name)
    is_range = isinstance(scheme, Ranges)
    bounds = get(
        array_literal(scheme.bounds() if is_range else [], "array<double>"), PART_ID
    )
    partition_ids = database.spark.range(scheme.partitions).select(
        col("id").cast("int").alias(PART_ID)
    )
    return partition_ids.join(
        database.read(name).groupBy(PART_ID).count(), PART_ID, "left"
    ).select(
        PART_ID,
        bounds[0].alias("lower_bound"),
        bounds[1].alias("upper_bound"),
        zeroifnull("count").alias("row_count"),
        lit(None if is_range else scheme.next_insert).cast("int").alias("next_insert"),
    )


@dataclass(frozen=True)
class Verification:
    """Row-level differences and the pass/fail result of each layout integrity check."""

    differences: DataFrame
    checks: dict[str, bool]

    def require_sound(self) -> None:
        failed = [check for check, passed in self.checks.items() if not passed]
        if failed:
            raise IntegrityError(f"the layout fails on {', '.join(failed)}")


def verify_layout(
    database: Database, name: str, expected: Placement, columns: Sequence[str]
) -> Verification:
    """Reconcile a layout row by row against a recomputed partition assignment of its base table."""
    actual_df = database.read(name)
    partitions = expected.scheme.partitions
    differences = materialize(reconcile(expected.rows, actual_df, columns))
    totals = differences.agg(F.sum("lost"), F.sum("extra"), F.sum("misplaced"))
    missing, extra, misplaced = totals.first()
    partition_ids_valid = actual_df.filter(
        ~col(PART_ID).between(0, partitions - 1)
    ).isEmpty()
    checks = {
        "partition_count": partition_ids_valid
        and load_scheme(database, name).partitions == partitions,
        "completeness": not missing,
        "disjointness": not extra,
        "reconstruction": not missing and not extra,
        "placement": not misplaced,
    }
    return Verification(differences, checks)


def _save_scheme(change: Change, name: str, scheme: PartitionScheme) -> None:
    routing_properties = (
        {"bounds": scheme.bounds()}
        if isinstance(scheme, Ranges)
        else {"next_insert": scheme.next_insert}
    )
    change.set_properties(
        name,
        scheme=type(scheme).__name__,
        parameters=asdict(scheme),
        partitions=scheme.partitions,
        **routing_properties,
    )
