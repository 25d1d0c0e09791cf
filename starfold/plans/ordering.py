"""Row numbers, running sums and medians over sorted data, without unbounded window partitions.

Data too large for one task goes through ``sort_into_slices``, which produces *slices*: sorted range
partitions of roughly equal size regardless of key skew. Each slice is processed independently, and
only a few aggregates per slice are exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starfold.functions.literals import array_literal
from starfold.plans.joins import lookup_join
from starfold.plans.parallel import repartition_by_key, task_count
from starfold.plans.staging import materialize, materialize_if_nonempty

SLICE = "_slice"
INDEX = "_index"

# A group with more rows than this is hot, and is never processed by a single task.
MAX_GROUP_ROWS = 1_000_000

# monotonically_increasing_id stores a row's number within its partition in the low 33 bits.
_ROW_BITS = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Rows with an ordinal column, and the total row count."""

    rows: DataFrame
    total: int


def sort_into_slices(rows: DataFrame, order: Sequence[str], size: int = 0) -> DataFrame:
    """Sort ascending with nulls last, adding each row's ``SLICE`` and its ``INDEX`` within it.

    The source partition id breaks ties, so even identical rows can be split across slices.
    The result is materialized because range boundaries are sampled and would otherwise differ
    between evaluations. Pass an estimated row count as ``size`` to keep the slice size bounded.
    """
    sort_keys = [asc_nulls_last(name) for name in order]
    num_partitions = task_count(rows.sparkSession, size)
    partition_args = [num_partitions, *sort_keys] if num_partitions else sort_keys
    return materialize(
        rows.withColumn(SLICE, spark_partition_id())
        .repartitionByRange(*partition_args, SLICE)
        .sortWithinPartitions(*sort_keys)
        .withColumn(SLICE, spark_partition_id())
        .withColumn(INDEX, monotonically_increasing_id().bitwiseAND(_ROW_BITS))
    )


def with_ordinal(
    rows: DataFrame, order: Sequence[str], name: str = "ordinal", size: int = 0
) -> NumberedRows:
    """Add a zero-based row number without gaps. Tied rows get consecutive numbers."""
    sliced = sort_into_slices(rows, order, size)
    offsets = _collect_slice_offsets(sliced, lit(1))
    ordinal = array_literal(offsets, "bigint")[col(SLICE)] + col(INDEX)
    return NumberedRows(
        sliced.withColumn(name, ordinal).drop(SLICE, INDEX), offsets[-1]
    )


def find_row_at_running_sum(
    rows: DataFrame, order: Sequence[str], amount: Column, target: int
) -> Row | None:
    """Return the row where the running sum of a non-negative amount reaches a positive ``target``.

    Its ``needed`` field is the portion of the row's amount required to reach the target. Returns
    ``None`` if the total is below the target.
    """
    sliced = sort_into_slices(rows, order)
    offsets = _collect_slice_offsets(sliced, amount)
    target_slice = sum(offset < target for offset in offsets) - 1
    preceding_sum = (
        offsets[target_slice]
        + F.sum(amount).over(_cumulative_window([SLICE], [INDEX]))
        - amount
    )
    candidates = sliced.filter(col(SLICE) == target_slice).withColumn(
        "needed", target - preceding_sum
    )
    return candidates.filter(col("needed").between(1, amount)).first()


def find_hot_keys(sizes: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """Return the keys in a ``groupBy(...).count()`` over the row limit, or ``None`` if none is."""
    is_hot = col("count") > (max_rows or MAX_GROUP_ROWS)
    return materialize_if_nonempty(sizes.filter(is_hot).drop("count"))


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    sizes: DataFrame | None = None,
    size: int = 0,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named non-null amount.

    Groups within the row limit use a regular window, and hot groups are summed slice by slice. Pass
    ``sizes``, each group's ``count`` or an upper bound, when that is cheaper than counting rows.
    Pass an estimated total row count as ``size`` to keep the task size bounded.
    """
    rows = rows.withColumns(dict(amounts))
    window_sums = {
        name: F.sum(name).over(_cumulative_window(group, order)) for name in amounts
    }
    hot_keys = find_hot_keys(rows.groupBy(*group).count() if sizes is None else sizes)
    if hot_keys is None:
        return repartition_by_key(rows, group, size).withColumns(window_sums)
    regular_rows, hot_rows = _split_by_hot_keys(rows, hot_keys)
    sliced = sort_into_slices(hot_rows, [*group, *order], size)
    hot_sums = _running_sums_across_slices(sliced, group, list(amounts), size)
    return (
        repartition_by_key(regular_rows, group, size)
        .withColumns(window_sums)
        .unionByName(hot_sums)
    )


def exact_medians(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return one row per group with the median of the non-null ``value`` in the column ``name``.

    Spark's built-in percentile holds all distinct values of a group in one task's memory. Groups
    with too many are sorted across tasks instead, and the middle values found by cumulative count.
    """
    non_null = rows.filter(col(value).isNotNull())
    value_counts = materialize(
        non_null.groupBy(*group, value).agg(count("*").alias("_copies"))
    )
    in_memory_median = percentile(value, 0.5, col("_copies")).alias(name)
    hot_keys = find_hot_keys(value_counts.groupBy(*group).count())
    if hot_keys is None:
        return value_counts.groupBy(*group).agg(in_memory_median)
    regular_rows, hot_rows = _split_by_hot_keys(value_counts, hot_keys)
    sliced = sort_into_slices(
        hot_rows.withColumn("_through", col("_copies")), [*group, value]
    )
    midpoints = sliced.groupBy(*group).agg((F.sum("_copies") / 2).alias("_half"))
    ranked = lookup_join(
        _running_sums_across_slices(sliced, group, ["_through"]),
        midpoints,
        group,
        null_safe=True,
    )
    spans_midpoint = col("_half").between(
        col("_through") - col("_copies"), col("_through")
    )
    hot_medians = (
        ranked.filter(spans_midpoint).groupBy(*group).agg(avg(value).alias(name))
    )
    return regular_rows.groupBy(*group).agg(in_memory_median).unionByName(hot_medians)


def _cumulative_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(*map(asc_nulls_last, order))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _collect_slice_offsets(sliced: DataFrame, amount: Column) -> list[int]:
    """Return the sum of ``amount`` before each slice, then the total. Collects a row per slice."""
    sums = dict(sliced.groupBy(SLICE).agg(F.sum(amount)).collect())
    return [
        0,
        *accumulate(
            sums.get(slice_id, 0) for slice_id in range(max(sums, default=0) + 1)
        ),
    ]


def _split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        lookup_join(rows, hot_keys, hot_keys.columns, "left_anti", null_safe=True),
        lookup_join(rows, hot_keys, hot_keys.columns, "left_semi", null_safe=True),
    )


def _running_sums_across_slices(
    sliced: DataFrame, group: Sequence[str], names: Sequence[str], size: int = 0
) -> DataFrame:
    """Replace columns with their running sums. The slices must be sorted by ``group`` first.

    Only used for hot groups, so there are few totals per slice and group to carry forward.
    """
    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in names)
    ).alias("_carry")
    totals = sliced.groupBy(SLICE, *group).agg(
        *(F.sum(name).alias(name) for name in names)
    )
    joined = lookup_join(
        sliced, totals.select(SLICE, *group, offsets), [SLICE, *group], null_safe=True
    )
    joined = repartition_by_key(joined, [SLICE, *group], size)
    slice_window = _cumulative_window([SLICE, *group], [INDEX])
    sums = {
        name: F.sum(name).over(slice_window) + zeroifnull(f"_carry.{name}")
        for name in names
    }
    return joined.withColumns(sums).drop("_carry", SLICE, INDEX)
