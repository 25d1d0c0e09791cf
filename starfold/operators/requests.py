"""Single-rating insert requests: defaults, validation, constraint checks and upserts.

Requests are applied in ``insert_id`` order. A request can be delivered more than once, and all
its deliveries are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    struct,
    when,
)

from starfold.functions.ratings import (
    has_ids,
    is_usable_rating,
    is_valid_rating,
    is_valid_timestamp,
)
from starfold.functions.times import epoch_seconds
from starfold.operators.quality import any_of, first_violated_rule
from starfold.plans.joins import semi_join, mark_present
from starfold.plans.ranking import mark_first
from starfold.schema import RATINGS, TableSpec

_RATING_KEY = list(RATINGS.key)


def arrival_time() -> Column:
    """Return the request's arrival time in epoch seconds, which validation uses as "now"."""
    return epoch_seconds(col("received_at"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``insert_id``. On a stream, this also drops arbitrarily late redeliveries."""
    return requests.dropDuplicates(["insert_id"])


def filter_usable_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a missing id or an invalid rating, and deduplicate the rest."""
    return deduplicate_requests(requests.filter(is_usable_rating()))


def fill_missing_timestamps(
    requests: DataFrame, where: Column | bool = True
) -> DataFrame:
    """Default an omitted ``ts`` to the request's arrival time. Explicit nulls are preserved."""
    needs_default = ~col("ts_sent") & where
    return requests.withColumn(
        "ts", when(needs_default, arrival_time()).otherwise(col("ts"))
    )


def validate(requests: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per request and violated ``rule_name``, or one with a null name if valid."""
    violations = array_compact(
        array(*(when(rule, name) for name, rule in _violation_conditions().items()))
    )
    enriched = _flag_known_ids(requests, users, movies)
    return enriched.select(
        *requests.columns, explode_outer(violations).alias("rule_name")
    )


def assign_request_verdicts(
    requests: DataFrame, ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the ``verdict`` that each distinct request would get if inserted sequentially.

    The verdict is the first violated rule, if any. Otherwise it is ``duplicate_key`` if the user
    and movie already exist in ``ratings`` or an earlier inserted request, and ``inserted`` if not.
    """
    # Filter to the requested keys first to avoid shuffling a huge table for a small batch.
    existing = semi_join(ratings, requests, _RATING_KEY)
    enriched = _flag_known_ids(deduplicate_requests(requests), users, movies)
    enriched = mark_present(enriched, existing, _RATING_KEY, "_taken")
    rules = {**_violation_conditions(), "duplicate_key": col("_taken")}
    return _settle(enriched, rules, requests, _RATING_KEY, ["insert_id"])


def assign_insert_verdicts(
    rows: DataFrame, spec: TableSpec, read_table: Callable[[str], DataFrame], now: int
) -> DataFrame:
    """Add the ``verdict`` that each row of a fact table would get if inserted sequentially.

    ``read_table`` loads the target table and its parents. Rows apply in timestamp order, nulls last.
    The verdicts are those of ``assign_request_verdicts``, plus ``unknown_tag`` and ``unknown_genre``.
    """
    key = list(spec.key)
    ts_cols = ["ts"] if "ts" in spec.columns else []
    rules = {"null_key": any_of(col(name).isNull() for name in key)}
    if "rating" in spec.columns:
        rules["bad_rating"] = ~is_valid_rating()
    if ts_cols:
        rules["bad_time"] = ~is_valid_timestamp(now)
    enriched = mark_present(
        rows, semi_join(read_table(spec.name), rows, key), key, "_taken"
    )
    for column, parent in spec.parents.items():
        enriched = mark_present(
            enriched, read_table(parent), column, f"_known_{column}"
        )
        rules[f"unknown_{column.removesuffix('id')}"] = ~col(f"_known_{column}")
    rules["duplicate_key"] = col("_taken")
    insert_order = [asc_nulls_last(name) for name in (*ts_cols, *spec.columns)]
    return _settle(enriched, rules, rows, key, insert_order)


def upsert_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert to one rating per user and movie, with its ``outcome``: kept, updated or inserted.

    The request with the highest id takes precedence. Without a request, the latest stored row is
    kept, with ties broken by highest rating. Unusable rows in either input are dropped.
    """
    existing = ratings.select(
        *RATINGS.columns, lit(None).cast("bigint").alias("insert_id")
    )
    incoming = fill_missing_timestamps(requests).select(*RATINGS.columns, "insert_id")
    latest = F.max(struct("insert_id", "ts", "rating"))
    merged = (
        existing.unionByName(incoming)
        .filter(is_usable_rating())
        .groupBy(_RATING_KEY)
        .agg(
            latest.alias("best"), bool_or(col("insert_id").isNull()).alias("was_stored")
        )
    )
    outcome = (
        when(col("best.insert_id").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(
        *_RATING_KEY, "best.rating", "best.ts", outcome.alias("outcome")
    )


def _settle(
    enriched: DataFrame,
    rules: Mapping[str, Column],
    rows: DataFrame,
    key: list[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Label ``rows`` with their first violated rule, accepting only the first valid row per key."""
    validated = enriched.withColumn("verdict", first_violated_rule(rules))
    is_valid = isnull("verdict")
    flagged = mark_first(
        validated, key, order, "_first", is_valid, rows.select(key).dropna()
    )
    dedup_verdict = when(col("_first"), "inserted").otherwise("duplicate_key")
    return flagged.select(
        *rows.columns, coalesce("verdict", dedup_verdict).alias("verdict")
    )


def _flag_known_ids(
    requests: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    with_users = mark_present(requests, users, "userid", "_known_user")
    return mark_present(with_users, movies, "movieid", "_known_movie")


def _violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition on ``_flag_known_ids`` output, in precedence order."""
    return {
        "null_key": ~has_ids(),
        "bad_rating": ~is_valid_rating(),
        "bad_time": col("ts_sent") & ~is_valid_timestamp(arrival_time()),
        "unknown_user": col("userid").isNotNull() & ~col("_known_user"),
        "unknown_movie": col("movieid").isNotNull() & ~col("_known_movie"),
    }
