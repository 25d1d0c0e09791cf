"""Keyed updates to plain Parquet tables, with one directory per hash bucket of the key.

An update reads and rewrites only the buckets containing its keys. Choose the bucket count so that
each bucket is close to the target file size; the count is fixed when the table is created.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from starfold.errors import require_positive_int
from starfold.sources.database import Change

BUCKET_COLUMN = "bucket"
DEFAULT_NUM_BUCKETS = 16


def rewrite_buckets(
    txn: Change,
    name: str,
    keys_df: DataFrame,
    update_fn: Callable[[DataFrame | None], DataFrame],
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> None:
    """Overwrite the buckets that the keys in ``keys_df`` hash to with the result of ``update_fn``.

    ``update_fn`` receives the existing rows of those buckets, or ``None`` if the table is new.
    """
    require_positive_int("buckets", buckets)
    if name in txn:
        buckets = txn.properties(name)["buckets"]
    bucket_id = (
        pmod(xxhash64(*keys_df.columns), buckets).cast("int").alias(BUCKET_COLUMN)
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.select("*", bucket_id).hint("rebalance", BUCKET_COLUMN)

    if name not in txn:
        txn.replace(name, assign_buckets(update_fn(None)), partition_by=BUCKET_COLUMN)
        txn.set_properties(name, buckets=buckets)
    elif affected_buckets := [
        row[BUCKET_COLUMN] for row in keys_df.select(bucket_id).distinct().collect()
    ]:
        existing_df = txn.read(name, affected_buckets).drop(BUCKET_COLUMN)
        txn.replace_partitions(
            name, assign_buckets(update_fn(existing_df)), affected_buckets
        )


def upsert(
    txn: Change,
    name: str,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    withdrawn: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> None:
    """Upsert rows by key, deleting keys where the flag column named by ``withdrawn`` is true.

    Keys in ``changes_df`` must be unique and non-null.
    """
    upserts_df = (
        changes_df.filter(~col(withdrawn)).drop(withdrawn) if withdrawn else changes_df
    )

    def merge_changes(existing_df: DataFrame | None) -> DataFrame:
        if existing_df is None:
            return upserts_df
        return existing_df.join(changes_df, list(key_columns), "left_anti").unionByName(
            upserts_df
        )

    rewrite_buckets(txn, name, changes_df.select(*key_columns), merge_changes, buckets)
