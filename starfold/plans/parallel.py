"""Concurrent job submission and partition sizing to improve cluster utilization."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

# Sorting or grouping this many narrow rows takes a few tens of megabytes.
ROWS_PER_TASK = 500_000


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or ``None`` to leave small inputs to Spark.

    Spark sizes tasks by compressed bytes, and never exceeds the session's shuffle partition count.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, using the estimated ``row_count`` to keep the partition size bounded."""
    num_partitions = task_count(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A scan that already uses half the cores is returned unchanged, so large inputs never shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() < cores else scan
