"""Top-N selection and aggregation for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starfold.errors import require_positive_int
from starfold.plans.parallel import repartition_by_key

_HOT_KEY_COLUMN = "_heat"

# A key with fewer rows than this is never treated as hot.
MIN_HOT_ROWS = 1000


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Only each input partition's top rows are sent to the task that ranks a group. Spark does this
    itself for small limits (``WindowGroupLimit``); larger ones get an explicit per-partition pass.
    """
    require_positive_int("limit", limit)
    pushdown_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(pushdown_threshold):
        salted = rows.withColumn(_HOT_KEY_COLUMN, spark_partition_id())
        rows = _rank_and_limit(
            salted, [*group, _HOT_KEY_COLUMN], order, limit, rank_col
        ).drop(_HOT_KEY_COLUMN)
    return _rank_and_limit(rows, group, order, limit, rank_col)


def _rank_and_limit(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate for keys with over twice the mean rows per task, or ``None`` if none has.

    Keys are counted in eight hash buckets per task, so this shuffles little and collects fewer
    counts than there are tasks. Hash collisions cause a few false positives.
    """
    return _profile_key_skew(rows, key)[1]


def _profile_key_skew(rows: DataFrame, key: Sequence[str]) -> tuple[int, Column | None]:
    """Compute the row count and the ``hot_key_predicate`` in a single pass."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*key), 8 * num_partitions)
    bucket_counts = rows.rollup(bucket.alias("slot")).count()
    top_counts = bucket_counts.orderBy(desc("count"), "slot").take(
        num_partitions // 2 + 1
    )
    total = top_counts[0]["count"] if top_counts else 0
    threshold = max(2 * total / num_partitions, MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, count in top_counts[1:] if count > threshold
    ]
    return total, bucket.isin(hot_buckets) if hot_buckets else None


def aggregate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    key_rows: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``aggregate``, whose groups must be small and each belong to one value of ``key``.

    Such groups gain little from map-side aggregation, so the rows are first shuffled once into
    partitions of bounded size, allowing for each row to expand to about ``fan_out`` rows. Hot keys
    do benefit, and are aggregated without repartitioning. Pass ``key_rows`` to detect hot keys from
    a cheaper DataFrame.
    """
    row_count, is_hot = _profile_key_skew(rows if key_rows is None else key_rows, key)
    if is_hot is None:
        return aggregate(repartition_by_key(rows, key, row_count * fan_out))
    regular_rows = repartition_by_key(rows.filter(~is_hot), key, row_count * fan_out)
    return aggregate(regular_rows).unionByName(aggregate(rows.filter(is_hot)))


def mark_first(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    flag_col: str,
    condition: Column | None = None,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Keep every row and add ``flag_col``, which is true only for the first row of each group.

    Only rows matching ``condition`` are eligible. A regular group takes one shuffle. A hot group is
    ranked per input partition first, so its rows never all land in one task. Pass ``key_rows`` to
    detect hot groups from a cheaper DataFrame, which must contain the keys of all eligible rows.
    """
    is_eligible = lit(True) if condition is None else condition
    partition_id = spark_partition_id()
    row_count, is_hot = _profile_key_skew(
        rows.filter(is_eligible) if key_rows is None else key_rows, group
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*group, _HOT_KEY_COLUMN).orderBy(*order))
        == 1
    )

    def mark_global_first(df: DataFrame) -> DataFrame:
        df = repartition_by_key(df, [*group, _HOT_KEY_COLUMN], row_count)
        return df.withColumn(flag_col, is_first & col(_HOT_KEY_COLUMN).isNull()).drop(
            _HOT_KEY_COLUMN
        )

    def mark_single_pass(df: DataFrame) -> DataFrame:
        return mark_global_first(
            df.withColumn(_HOT_KEY_COLUMN, when(~is_eligible, partition_id))
        )

    if is_hot is None:
        return mark_single_pass(rows)
    salted = rows.filter(is_hot & is_eligible).withColumn(_HOT_KEY_COLUMN, partition_id)
    marked_hot_rows = mark_global_first(
        salted.withColumn(_HOT_KEY_COLUMN, when(~is_first, col(_HOT_KEY_COLUMN)))
    )
    return mark_single_pass(rows.filter(~(is_hot & is_eligible))).unionByName(
        marked_hot_rows
    )
