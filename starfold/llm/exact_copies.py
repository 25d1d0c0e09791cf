"""Exact deduplication, implemented with DataFrame functions only.

Texts are grouped by a 128-bit hash, which shuffles 16 bytes per row. A text with a unique hash has
no duplicates. The rest are compared byte for byte within their groups, so a hash collision cannot
merge different texts. Every aggregation uses map-side partial aggregation, so a group of any size
reaches its final task as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)

from starfold.llm.columns import hash128, build_struct, sanitize_text
from starfold.llm.keys import KeySet, join_lookup
from starfold.plans.staging import materialize

Transform = Callable[[Column], Column]


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Transform = squeeze_spaces,
    digest: Transform = hash128,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for groups of identical normalized texts.

    ``keep_id`` is the group's smallest id, and is null only if all its ids are null. ``kept`` is
    true for every row with that id, so repeated rows can all be kept, and each counts towards
    ``group_size``. Null and empty texts form one group. Texts are compared without truncation.
    """
    content = normalize(sanitize_text(text_col))
    unique_docs, candidates = _split_by_hash_uniqueness(docs, digest(content))
    groups = candidates.groupBy(content.alias("content")).agg(
        F.min(id_col).alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col(id_col), "group_size": lit(1).cast("long")}
    )
    marked = singletons.unionByName(join_lookup(candidates, content, groups))
    return marked.withColumn("kept", col(id_col).eqNullSafe(col("keep_id")))


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Transform = squeeze_spaces,
    digest: Transform = hash128,
) -> DataFrame:
    """Keep exactly one unchanged row per group found by ``mark_exact_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Repeated rows are reduced to one.
    """
    content = normalize(sanitize_text(text_col))
    unique_docs, candidates = _split_by_hash_uniqueness(docs, digest(content))
    return unique_docs.unionByName(
        select_first_per_group(candidates, content, id_col, docs.columns)
    )


def select_first_per_group(
    docs: DataFrame, group_key: Column, id_col: str, columns: list[str]
) -> DataFrame:
    """Select ``columns`` from each group's first row, ordered by id (nulls last), then row hash."""
    row = build_struct(columns)
    sort_key = struct(col(id_col).isNull(), col(id_col), xxhash64(to_json(row)))
    first_rows = docs.groupBy(group_key.alias("group")).agg(
        min_by(row, sort_key).alias("row")
    )
    return first_rows.select("row.*")


def _split_by_hash_uniqueness(
    docs: DataFrame, content_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique hash and a materialized DataFrame of the remaining rows."""
    hash_counts = docs.groupBy(content_hash.alias("hash")).count()
    duplicate_hashes = KeySet(hash_counts.filter(col("count") > 1).select("hash"))
    return duplicate_hashes.drop(docs, content_hash), materialize(
        duplicate_hashes.keep(docs, content_hash)
    )
