"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starfold.sources.files import ManagedFolder

# A local session with no checkpoint directory uses this environment variable, or else its warehouse.
LOCAL_SCRATCH_VARIABLE = "STARFOLD_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    sc.setCheckpointDir(os.environ.get(LOCAL_SCRATCH_VARIABLE, default_dir))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``, grouped by application."""
    parent = f"{_checkpoint_root(spark)}/starfold-{spark.sparkContext.applicationId}"
    folder = ManagedFolder(spark, parent, label)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.url


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames built in the block may read those folders, so publish them before it ends.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    An explicit session setting is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` once to shared storage and return a scan of the result.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet
    copy supports column pruning and has accurate size statistics for planning later joins.
    The scan belongs to the session ``reader``, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = scratch_folder(spark, "stage")
    # Plain encoding is faster to write, and keeps the on-disk size close to the in-memory size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but minimizes storage for large rows such as lines of text.

    The on-disk size understates the in-memory size, so do not use the result as a lookup table.
    """
    path = scratch_folder(rows.sparkSession, "stage")
    rows.write.option("parquet.writer.version", "v2").parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate data.

    Shuffle files are deleted after each step, and intermediate tables at the end.
    """
    path = scratch_folder(spark, "result")
    with scratch_scope(), _eager_shuffle_cleanup(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Materialize ``rows`` and return the result, or ``None`` if it is empty."""
    staged = materialize(rows)
    return None if staged.isEmpty() else staged


def checkpoint_sorted(rows: DataFrame, *order: str) -> DataFrame:
    """Sort once for multiple writes that must each preserve the order across and within files.

    A Parquet scan regroups files by size, so this uses a reliable RDD checkpoint instead.
    """
    sc = rows.sparkSession.sparkContext
    root = _checkpoint_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.sort(*order).checkpoint()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times, materializing the state before each iteration.

    Executor loss then costs at most one iteration, Spark has size statistics for the state, and
    every iteration runs the same compiled plan.
    """
    for _ in range(iterations):
        state = step(materialize(state))
    return state
