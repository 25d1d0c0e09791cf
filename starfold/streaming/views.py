"""Streaming materialized views whose results do not depend on arrival order or batching.

No watermarks are used, because late data must always be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from starfold.functions.ratings import (
    mean_rating,
    merge_rating_totals,
    rating_totals,
    is_valid_timestamp,
)
from starfold.functions.times import utc_date
from starfold.jobs.buckets import DEFAULT_NUM_BUCKETS, rewrite_buckets, upsert
from starfold.jobs.directory import SEARCH_FIELDS
from starfold.operators.directory import NearbySearch
from starfold.operators.reports import FREQUENT_MIN_ROWS, genre_totals, movie_totals
from starfold.operators.requests import filter_usable_requests
from starfold.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    to_single_event_sessions,
)
from starfold.plans.joins import lookup_join, union_all
from starfold.plans.ranking import top_per_group
from starfold.sources.database import Change, Database
from starfold.sources.documents import parse_businesses
from starfold.streaming.runner import start_stream


def track_genre_averages(
    feed: DataFrame,
    database: Database,
    ratings: DataFrame,
    movie_genres: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``genre_averages`` over the initial ``ratings`` and streamed ratings combined."""
    table = "genre_averages"

    def write_averages(txn: Change, partial_totals: list[DataFrame]) -> None:
        new_ratings = F.sum("new_ratings").alias("new_ratings")
        totals = (
            union_all(partial_totals)
            .groupBy("genreid")
            .agg(*merge_rating_totals(), new_ratings)
        )
        rated_genres = totals.filter(col("rating_count") > 0)
        txn.replace(table, rated_genres.withColumn("average", mean_rating()))

    def initialize_averages(txn: Change) -> None:
        initial_totals = genre_totals(movie_totals(ratings), movie_genres)
        write_averages(txn, [initial_totals.withColumn("new_ratings", lit(0))])

    def update_averages(txn: Change, requests: DataFrame) -> None:
        batch_totals = genre_totals(movie_totals(requests), movie_genres)
        write_averages(
            txn,
            [
                txn.read(table),
                batch_totals.withColumn("new_ratings", col("rating_count")),
            ],
        )

    return start_stream(
        filter_usable_requests(feed),
        database,
        table,
        update_averages,
        prepare=initialize_averages,
        every=every,
    )


def announce_frequent_movies(
    feed: DataFrame,
    database: Database,
    ratings: DataFrame,
    movies: DataFrame,
    min_rows: int = FREQUENT_MIN_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Append a movie to ``announcements`` once, when its total rating count reaches ``min_rows``.

    Movies that already meet the threshold in the initial ``ratings`` are never announced.
    """
    table = "announcements"

    def initialize_watchlist(txn: Change) -> None:
        initial_counts = ratings.groupBy("movieid").agg(count("*").alias("stored_rows"))
        movie_counts = movies.join(initial_counts, "movieid", "left").fillna(
            {"stored_rows": 0}
        )
        txn.replace("watchlist", movie_counts.filter(col("stored_rows") < min_rows))

    def append_announcements(txn: Change, streamed_counts: DataFrame) -> None:
        candidates = txn.read("watchlist").join(streamed_counts, "movieid")
        frequent_movies = candidates.filter(
            col("stored_rows") + col("count") >= min_rows
        )
        if table in txn:
            frequent_movies = frequent_movies.join(
                txn.read(table), "movieid", "left_anti"
            )
        txn.append(table, frequent_movies.select("movieid", "title", "stored_rows"))

    counts = filter_usable_requests(feed).groupBy("movieid").count()
    return start_stream(
        counts,
        database,
        table,
        append_announcements,
        prepare=initialize_watchlist,
        every=every,
    )


def track_trending_movies(
    feed: DataFrame,
    database: Database,
    now: int,
    window_days: int = 7,
    limit: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``trending_movies`` with the most frequently rated movies per sliding window.

    Windows start at midnight UTC. Counts only increase, so it is enough to rerank the previous
    top movies together with those updated in the current batch.
    """
    table = "trending_movies"
    keys = ["window_start", "movieid"]
    totals = (
        filter_usable_requests(feed.filter(is_valid_timestamp(now)))
        .groupBy(
            window(timestamp_seconds("ts"), f"{window_days} days", "1 day"), "movieid"
        )
        .agg(*rating_totals())
        .withColumn("window_start", utc_date(unix_seconds("window.start")))
        .select(*keys, "rating_count", mean_rating().alias("average"))
    )

    def update_rankings(txn: Change, candidates: DataFrame) -> None:
        if table in txn:
            unchanged = (
                txn.read(table).drop("place").join(candidates, keys, "left_anti")
            )
            candidates = candidates.unionByName(unchanged)
        top_movies = top_per_group(
            candidates, keys[:1], [desc("rating_count"), "movieid"], limit
        )
        columns = ["window_start", "place", "movieid", "rating_count", "average"]
        txn.replace(table, top_movies.select(columns))

    return start_stream(totals, database, table, update_rankings, every=every)


def track_sessions(
    feed: DataFrame,
    database: Database,
    now: int,
    max_gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain ``rating_sessions``, splitting each user's ratings at gaps over ``max_gap_seconds``.

    A late rating can extend a stored session or merge two. Spark's session windows could only drop
    it or rewrite every session, so each batch is merged with the stored sessions of its users.
    """
    table = "rating_sessions"

    def update_sessions(txn: Change, requests: DataFrame) -> None:
        new_sessions = to_single_event_sessions(requests)
        users = requests.select("userid").distinct()

        def merge_with_existing(existing: DataFrame | None) -> DataFrame:
            if existing is None:
                return merge_sessions(new_sessions, max_gap_seconds)
            affected, unchanged = (
                lookup_join(existing, users, "userid", how) for how in ("semi", "anti")
            )
            return unchanged.unionByName(
                merge_sessions(union_all([new_sessions, affected]), max_gap_seconds)
            )

        rewrite_buckets(txn, table, users, merge_with_existing, buckets)

    requests = filter_usable_requests(feed.filter(is_valid_timestamp(now)))
    return start_stream(requests, database, table, update_sessions, every=every)


def track_nearby_matches(
    documents: DataFrame,
    database: Database,
    search: NearbySearch,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain ``nearby_matches`` with the businesses whose latest document matches ``search``."""
    table = "nearby_matches"
    parsed = parse_businesses(documents, ["business_id", *SEARCH_FIELDS])
    match = when(search.matches(), struct("name", search.miles().alias("miles")))
    latest = (
        parsed.filter(col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max("doc_id").alias("doc_id"), max_by(match, "doc_id").alias("match"))
        .select("business_id", "doc_id", "match.*", col("match").isNull().alias("gone"))
    )

    def upsert_batch(txn: Change, updates: DataFrame) -> None:
        upsert(txn, table, updates, ["business_id"], withdrawn="gone", buckets=buckets)

    return start_stream(latest, database, table, upsert_batch, every=every)
