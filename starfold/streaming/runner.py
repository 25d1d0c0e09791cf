"""Read feeds as streams and apply each micro-batch to a database exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starfold.plans.staging import materialize, runs_locally, scratch_scope
from starfold.sources.database import Change, Database
from starfold.sources.files import Location

# Duplicates can arrive arbitrarily late, so state is never evicted and is kept on disk in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, or a single file."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap the file name in a glob.
        parent, _, file_name = Location(spark, path).absolute_url().rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_stream(
    stream: DataFrame,
    database: Database,
    table: str,
    process_batch: Callable[[Change, DataFrame], None],
    *,
    prepare: Callable[[Change], None] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start applying the new or updated rows of each micro-batch to ``table`` and related tables.

    The checkpoint name and last batch id are stored as table properties and committed with the
    batch's writes. A batch replayed after a restart therefore either was never committed or is
    skipped, and a table that was replaced or dropped reprocesses the feed from the beginning.

    ``prepare`` creates the table if it does not exist. With a trigger interval in ``every`` (such
    as ``"1 minute"``) the stream keeps running; otherwise it processes available data and stops.
    """
    # Reopening the database completes any transaction that was interrupted mid-commit.
    database = Database(database.spark, database.root)
    if prepare and table not in database:
        with scratch_scope(), database.change() as txn:
            prepare(txn)
    progress = _get_stream_progress(database, table)
    checkpoint_name = progress.get("checkpoint", f"{table}-{uuid4().hex}")
    checkpoint_path = f"{database.root}/_streams/{checkpoint_name}"
    if progress and not Location(database.spark, checkpoint_path).names():
        # Spark would restart batch ids at 0, and new batches would be mistaken for replays.
        raise LookupError(
            f"the stream has run before, but its checkpoint {checkpoint_path} is gone"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Evaluating the batch updates Spark's state store, so replays must be evaluated too.
            # Reading it back in the caller's session restores adaptive execution for the joins.
            materialized = materialize(batch_df, reader=database.spark)
            with database.change() as txn:
                committed = _get_stream_progress(txn, table) or {
                    "checkpoint": checkpoint_name,
                    "batch": -1,
                }
                if (
                    committed["checkpoint"] != checkpoint_name
                    or committed["batch"] < batch_id - 1
                ):
                    raise LookupError(
                        f"{table!r} was replaced under its stream; start it again"
                    )
                if committed["batch"] < batch_id:
                    process_batch(txn, materialized)
                    txn.set_properties(
                        table, stream={"checkpoint": checkpoint_name, "batch": batch_id}
                    )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _apply_state_defaults(stream.sparkSession):
        return writer.start()


def _get_stream_progress(database: Database, table: str) -> dict:
    return database.properties(table).get("stream", {}) if table in database else {}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if runs_locally(spark):
        # State partitions are never coalesced, and each has its own state store and files.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
