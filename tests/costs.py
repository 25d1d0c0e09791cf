"""Collect a job's shuffle metrics from its executed plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class ShuffleStats(NamedTuple):
    rows: int
    raw_bytes: int
    tasks: int


def collect_shuffle_stats(job: Callable[[], DataFrame | None]) -> list[ShuffleStats]:
    """Run the job and return shuffle statistics for every table it writes and for its result."""
    stats = []
    original_write = DataFrameWriter.parquet

    def measure(df: DataFrame) -> None:
        df = df.select("*")
        df.collect()
        stats.extend(_iter_shuffles(df._jdf.queryExecution().executedPlan()))

    def measure_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        measure(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        result = job()
    if result is not None:
        measure(result)
    return stats


def max_rows_per_task(job: Callable[[], DataFrame | None], target_rows: int) -> float:
    """Return the highest mean rows per task of any shuffle, targeting ``target_rows`` per task."""
    with mock.patch("starfold.plans.parallel.ROWS_PER_TASK", target_rows, create=True):
        return max(
            shuffle.rows / shuffle.tasks for shuffle in collect_shuffle_stats(job)
        )


def _iter_shuffles(node: object) -> Iterator[ShuffleStats]:
    name = node.nodeName()
    if name == "Exchange":
        metrics = (
            node.metrics().apply(key).value()
            for key in ("shuffleRecordsWritten", "dataSize")
        )
        yield ShuffleStats(*metrics, node.outputPartitioning().numPartitions())
    if name == "AdaptiveSparkPlan":
        subplans = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        subplans = [node.plan()]
    else:
        children = node.children()
        subplans = map(children.apply, range(children.size()))
    for child in subplans:
        yield from _iter_shuffles(child)
