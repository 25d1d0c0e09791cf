"""Streaming ingestion of rating requests. ``feed`` is a stream of ``RATING_REQUESTS``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from starfold.functions.ratings import is_usable_rating, is_valid_timestamp
from starfold.jobs.buckets import DEFAULT_NUM_BUCKETS, upsert
from starfold.jobs.ratings import BASE_TABLE, insert_stream_batch
from starfold.operators.requests import (
    arrival_time,
    deduplicate_requests,
    fill_missing_timestamps,
    filter_usable_requests,
    validate,
)
from starfold.plans.staging import materialize
from starfold.sources.database import Change, Database
from starfold.streaming.runner import start_stream


def insert_into_layouts(
    feed: DataFrame,
    database: Database,
    table: str = BASE_TABLE,
    every: str | None = None,
    prepare: Callable[[Change], None] | None = None,
) -> StreamingQuery:
    """Append each usable request exactly once to a base table and its layouts.

    Each layout uses its saved partitioning scheme. ``prepare`` creates the tables only if the base
    table does not exist, so the job is safe to rerun.
    """

    def append_batch(txn: Change, requests: DataFrame) -> None:
        insert_stream_batch(txn, requests, table)

    requests = filter_usable_requests(feed)
    return start_stream(
        requests, database, table, append_batch, prepare=prepare, every=every
    )


def validate_requests(
    feed: DataFrame,
    database: Database,
    users: DataFrame,
    movies: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Route requests to ``accepted_requests`` or ``rejected_requests`` (one row per failed rule)."""
    table = "accepted_requests"

    def validate_batch(txn: Change, requests: DataFrame) -> None:
        validated = validate(requests, users, movies)
        is_valid = col("rule_name").isNull()
        timestamped = materialize(fill_missing_timestamps(validated, where=is_valid))
        # The first batch also overwrites any rejections left over from a previous run.
        write = txn.append if table in txn else txn.replace
        write(table, timestamped.filter(is_valid).select(requests.columns))
        write("rejected_requests", timestamped.filter(~is_valid))

    return start_stream(
        deduplicate_requests(feed), database, table, validate_batch, every=every
    )


def upsert_latest_ratings(
    feed: DataFrame,
    database: Database,
    now: int,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Upsert the latest rating per user and movie into ``latest_ratings``.

    Event time is the request's ``ts`` if provided and valid, otherwise its arrival time. Ties go to
    the higher ``insert_id``. The max aggregate is unaffected by ordering and duplicates, so no
    deduplication state is needed.
    """
    keys = ["userid", "movieid"]
    event_time = when(col("ts_sent") & is_valid_timestamp(now), col("ts")).otherwise(
        arrival_time()
    )
    latest = (
        feed.filter(is_usable_rating())
        .groupBy(keys)
        .agg(
            F.max(struct(event_time.alias("ts"), "insert_id", "rating")).alias("latest")
        )
        .select(*keys, "latest.insert_id", "latest.rating", "latest.ts")
    )

    def upsert_batch(txn: Change, updates: DataFrame) -> None:
        upsert(txn, "latest_ratings", updates, keys, buckets=buckets)

    return start_stream(latest, database, "latest_ratings", upsert_batch, every=every)
