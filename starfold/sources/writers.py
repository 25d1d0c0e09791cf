"""Write partitioned output without first sorting each task's rows by the partition column."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Maximum open files per task. With more partitions, Spark falls back to sorting the remaining rows.
MAX_OPEN_FILES = 16

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# The setting is session-wide, so writes are reference-counted and the last to finish unsets it.
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str | None = None
) -> None:
    """Write rows as Parquet, using concurrent file writers if ``partition_by`` is set."""
    with _concurrent_file_writers(rows.sparkSession) if partition_by else nullcontext():
        rows.write.parquet(path, mode=mode, partitionBy=partition_by)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, unless the session already configures them."""
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes
            or spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_CONCURRENT_WRITERS_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_SETTING)
