"""Partitioning schemes and checks that rows are assigned to the correct partitions.

A *layout* is a table with a ``part_id`` column. These logical partitions are stored in the data
and are independent of Spark's execution partitions: each can be read and written by many tasks.

Every scheme implements ``place(rows, order_by)``, which returns the rows with their ``part_id``
and the updated scheme. Assigning a batch is equivalent to assigning its rows one at a time,
sorted by ``order_by``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from starfold.errors import IntegrityError, require_positive_int
from starfold.functions.literals import array_literal
from starfold.operators.quality import any_of, first_violated_rule
from starfold.plans.ordering import with_ordinal
from starfold.plans.ranking import aggregate_by_key
from starfold.schema import MAX_RATING, MIN_RATING

PART_ID = "part_id"


class Placement(NamedTuple):
    """Rows with their ``part_id``, and the updated scheme to use for the next batch."""

    rows: DataFrame
    scheme: PartitionScheme


class Ranges(ABC):
    """Range partitioning on one column. Boundary values belong to the lower partition."""

    column: str

    @abstractmethod
    def bounds(self) -> list[tuple[float, float]]:
        """Return the lower and upper bound of each partition."""

    @abstractmethod
    def part_of(self, value: Column) -> Column:
        """Return the partition id for a value within the bounds."""

    def domain(self) -> tuple[float, float]:
        """Return the minimum and maximum values covered by the scheme."""
        bounds = self.bounds()
        return bounds[0][0], bounds[-1][1]

    def place(self, rows: DataFrame, order_by: Sequence[str] = ()) -> Placement:
        """Assign partitions without a shuffle, dropping rows with null or out-of-range values."""
        value = col(self.column)
        in_range = rows.filter(value.between(*self.domain()))
        return Placement(in_range.withColumn(PART_ID, self.part_of(value)), self)

    def parts_between(self, low: float, high: float) -> Column:
        """Return a partition pruning predicate on ``part_id`` for the given value range."""
        min_value, max_value = self.domain()
        clamped_bounds = (
            lit(min(max(bound, min_value), max_value)) for bound in (low, high)
        )
        return col(PART_ID).between(*map(self.part_of, clamped_bounds))


@dataclass(frozen=True)
class EqualRanges(Ranges):
    """Range partitioning with ``partitions`` equal-width ranges from ``low`` to ``high``."""

    partitions: int
    column: str = "rating"
    low: float = MIN_RATING
    high: float = MAX_RATING

    def __post_init__(self) -> None:
        require_positive_int("partitions", self.partitions)
        if not self.low < self.high:
            raise ValueError(f"the domain from {self.low} to {self.high} is empty")

    def bounds(self) -> list[tuple[float, float]]:
        span = self.high - self.low
        lower_bounds = [
            self.low + span * partition / self.partitions
            for partition in range(self.partitions)
        ]
        return list(pairwise([*lower_bounds, self.high]))

    def part_of(self, value: Column) -> Column:
        # Multiply first: dividing by a rounded width would misassign boundary values.
        scaled_offset = (value - self.low) * self.partitions / (self.high - self.low)
        return (
            least(greatest(ceil(scaled_offset), lit(1)), lit(self.partitions)).cast(
                "int"
            )
            - 1
        )


@dataclass(frozen=True)
class ExplicitRanges(Ranges):
    """Range partitioning that starts at ``low``, with explicit ascending ``upper_bounds``."""

    column: str
    low: float
    upper_bounds: list[float]

    def __post_init__(self) -> None:
        require_positive_int("partitions", self.partitions)
        if any(lower > upper for lower, upper in self.bounds()):
            raise ValueError(f"bounds must not fall: {[self.low, *self.upper_bounds]}")

    @property
    def partitions(self) -> int:
        return len(self.upper_bounds)

    def bounds(self) -> list[tuple[float, float]]:
        return list(pairwise([self.low, *self.upper_bounds]))

    def part_of(self, value: Column) -> Column:
        def binary_search(first: int, last: int) -> Column:
            if first == last:
                return lit(first)
            middle = (first + last) // 2
            lower_half = when(
                value <= self.upper_bounds[middle], binary_search(first, middle)
            )
            return lower_half.otherwise(binary_search(middle + 1, last))

        return binary_search(0, self.partitions - 1)


@dataclass(frozen=True)
class RoundRobin:
    """Round-robin partitioning. ``dealt`` is the number of rows assigned so far."""

    partitions: int
    dealt: int = 0

    def __post_init__(self) -> None:
        require_positive_int("partitions", self.partitions)

    @property
    def next_insert(self) -> int:
        return self.dealt % self.partitions

    def place(self, rows: DataFrame, order_by: Sequence[str]) -> Placement:
        """Assign partitions from the current offset, adding a sequence number as ``turn``."""
        numbered, row_count = with_ordinal(rows, order_by, "turn", rows.count())
        ordinal = col("turn") + self.dealt
        assigned = numbered.withColumns(
            {"turn": ordinal, PART_ID: (ordinal % self.partitions).cast("int")}
        )
        return Placement(assigned, replace(self, dealt=self.dealt + row_count))


@dataclass(frozen=True)
class LeastLoaded:
    """Assigns each row to the currently smallest partition, breaking ties by lowest id."""

    sizes: list[int]

    def __post_init__(self) -> None:
        require_positive_int("partitions", self.partitions)

    @property
    def partitions(self) -> int:
        return len(self.sizes)

    @property
    def next_insert(self) -> int:
        return self.sizes.index(min(self.sizes))

    def place(self, rows: DataFrame, order_by: Sequence[str]) -> Placement:
        """Assign rows to the smallest partitions in phases.

        Each phase fills the smallest partitions round-robin until they reach the next larger size.
        There are no more phases than partitions, so a row's ordinal alone determines its partition.
        """
        numbered, row_count = with_ordinal(rows, order_by, "_turn", rows.count())
        ordinal, phases, start = col("_turn"), [], 0
        sizes = list(self.sizes)
        while start < row_count:
            min_size = min(sizes)
            smallest = [
                partition for partition, size in enumerate(sizes) if size == min_size
            ]
            next_size = min(
                (size for size in sizes if size > min_size),
                default=min_size + row_count,
            )
            phase_length = min(
                (next_size - min_size) * len(smallest), row_count - start
            )
            target = array_literal(smallest, "int")[
                ((ordinal - start) % len(smallest)).cast("int")
            ]
            phases.append(when(ordinal < start + phase_length, target))
            cycles, remainder = divmod(phase_length, len(smallest))
            for position, partition in enumerate(smallest):
                sizes[partition] += cycles + (position < remainder)
            start += phase_length
        part_id = coalesce(*phases, lit(None).cast("int"))
        return Placement(
            numbered.withColumn(PART_ID, part_id).drop("_turn"), LeastLoaded(sizes)
        )


PartitionScheme = EqualRanges | ExplicitRanges | RoundRobin | LeastLoaded


def compute_quantile_ranges(
    rows: DataFrame, column: str, partitions: int, relative_error: float = 0.0002
) -> ExplicitRanges | None:
    """Return ranges with approximately equal row counts, or ``None`` if there are no values.

    The bounds are actual column values, computed in one pass with a mergeable quantile sketch.
    The rank error of each bound is at most ``relative_error`` times the row count.
    """
    require_positive_int("partitions", partitions)
    probabilities = [(partition + 1) / partitions for partition in range(partitions)]
    quantiles = percentile_approx(column, probabilities, round(1 / relative_error))
    low, split_points, high = rows.agg(F.min(column), quantiles, F.max(column)).first()
    return (
        None if low is None else ExplicitRanges(column, low, [*split_points[:-1], high])
    )


def count_partition_rows(layout: DataFrame, partitions: int) -> list[int]:
    """Return the row count of each partition, including empty partitions."""
    part_id = when(col(PART_ID).between(0, partitions - 1), col(PART_ID))
    counts = dict(layout.groupBy(part_id).count().collect())
    if None in counts:
        raise IntegrityError(
            f"{counts[None]} rows lie outside the {partitions} partitions"
        )
    return [counts.get(partition, 0) for partition in range(partitions)]


def reconcile(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two layouts as multisets, and count ``lost``, ``extra`` and ``misplaced`` rows.

    Returns one row per combination of ``columns`` that differs, so a duplicate cannot mask a
    missing row as it can in a total row count. Matching rows cancel out in the first aggregation.
    """
    signed = expected.select(*columns, PART_ID, lit(1).alias("short")).unionByName(
        actual.select(*columns, PART_ID, lit(-1).alias("short"))
    )
    count_diff, zero = col("short"), lit(0)
    partition_diffs = (
        signed.groupBy(*columns, PART_ID)
        .agg(F.sum(count_diff).alias("short"))
        .filter(count_diff != 0)
    )
    missing = F.sum(greatest(count_diff, zero))
    surplus = F.sum(greatest(-count_diff, zero))
    return partition_diffs.groupBy(*columns).agg(
        greatest(missing - surplus, zero).alias("lost"),
        greatest(surplus - missing, zero).alias("extra"),
        least(missing, surplus).alias("misplaced"),
    )


def find_key_violations(layout: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with a ``null_key`` or ``duplicate_key`` violation within their partition.

    ``new_rows`` counts the key's rows with an ``insert_id``, and ``stored_rows`` those without.
    """
    rules = {
        "null_key": any_of(col(name).isNull() for name in key),
        "duplicate_key": count("*") > 1,
    }

    def aggregate_violations(rows: DataFrame) -> DataFrame:
        key_counts = rows.groupBy(PART_ID, *key).agg(
            first_violated_rule(rules).alias("problem"),
            count_if(col("insert_id").isNull()).alias("stored_rows"),
            count("insert_id").alias("new_rows"),
        )
        return key_counts.dropna(subset="problem")

    return aggregate_by_key(layout, [PART_ID, *key], aggregate_violations)


def summarize_partition_moves(layout: DataFrame, scheme: Ranges) -> DataFrame:
    """Summarize how ``scheme`` would reassign rows, grouped by ``old_part`` and ``new_part``."""
    reassigned = scheme.place(layout.withColumnRenamed(PART_ID, "old_part")).rows
    return reassigned.groupBy("old_part", col(PART_ID).alias("new_part")).agg(
        count("*").alias("row_count"),
        F.min(scheme.column).alias("lowest"),
        F.max(scheme.column).alias("highest"),
    )
