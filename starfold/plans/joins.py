"""Skew-tolerant joins, and unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from starfold.plans.staging import materialize, materialize_if_nonempty

ROWS_PER_LANE = 1000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if its measured size is small, and otherwise splits the hot keys of
    ``rows`` across tasks. That skew join optimization is skipped if the join shares a shuffle with
    an adjacent aggregation on the same key, which is typical for per-key tables. Joining on an
    equivalent expression instead of the key itself gives this join its own shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    if (
        len(keys) == 1
        and not null_safe
        and table.schema[keys[0]].dataType == LongType()
    ):
        # The bitwise complement is still a single long, so Spark can use its fastest hash tables.
        conditions = [
            bitwise_not(key) == bitwise_not(alias) for key, alias in aliases.items()
        ]
    else:
        table = table if null_safe else table.dropna(subset=keys)
        conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of distinct rows, salting keys that are hot on both sides.

    Adaptive query execution detects skew from input bytes, so it misses keys whose output explodes.
    Each side of such a key is hashed into its own salt buckets and replicated across those of the
    other side, so every pair of buckets is joined exactly once, with bounded work per pair.
    """
    is_hot = col("count") > ROWS_PER_LANE
    num_salts = ceil(col("count") / ROWS_PER_LANE)
    right_hot_keys = materialize_if_nonempty(right.groupBy(*on).count().filter(is_hot))
    if right_hot_keys is None:
        return left.join(right, list(on))
    left_hot_keys = (
        lookup_join(left, right_hot_keys, on, "left_semi")
        .groupBy(*on)
        .count()
        .filter(is_hot)
    )
    salt_counts = materialize(
        left_hot_keys.select(*on, num_salts.alias("_left")).join(
            right_hot_keys.select(*on, num_salts.alias("_right")), list(on)
        )
    )
    sides = {"_left": left, "_right": right}
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(sides[side], salt_counts, on, "inner")
            .withColumn(side, pmod(xxhash64(*sides[side].columns), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(num_partitions, *on, *sides)
        )

    salted = add_salt("_left", "_right").join(
        add_salt("_right", "_left"), [*on, *sides]
    )
    unsalted = left.join(lookup_join(right, salt_counts, on, "left_anti"), list(on))
    return unsalted.unionByName(salted.drop(*sides))


def mark_present(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true if the row's key exists in ``table``."""
    existing_keys = table.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, existing_keys, on).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def mark_missing(
    rows: DataFrame, tables: Mapping[str, DataFrame], prefix: str
) -> DataFrame:
    """For each id column in ``tables``, add ``<prefix><column>``, true if its table lacks the id.

    Intended for foreign keys that are mostly valid. Only distinct ids are checked against the
    tables, and the rows are joined to the missing ids, which needs no shuffle unless there are
    many. Null ids are not flagged.
    """
    if not tables:
        return rows
    id_structs = (
        struct(lit(name).alias("name"), col(name).alias("id")) for name in tables
    )
    referenced_ids = rows.select(inline(array(*id_structs))).dropna().distinct()
    existing_ids = {
        name: table.select(col(name).alias("id")) for name, table in tables.items()
    }
    missing_ids = materialize(
        referenced_ids.join(
            union_labelled(existing_ids, "name"), ["name", "id"], "left_anti"
        )
    )
    for name in tables:
        flag_col = prefix + name
        ids = (
            missing_ids.filter(col("name") == name)
            .select("id", lit(True))
            .toDF(name, flag_col)
        )
        rows = lookup_join(rows, ids, name).withColumn(
            flag_col, col(flag_col).isNotNull()
        )
    return rows


def semi_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``table``. Both sides may have hot keys."""
    return lookup_join(rows, table.select(on).distinct(), on, "left_semi")


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except ``keep``, to disambiguate the two sides of a self-join."""
    return rows.toDF(
        *(name if name in keep else prefix + name for name in rows.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, with each row's source name in the first column, ``label_col``."""
    return union_all(
        rows.select(lit(name).alias(label_col), "*") for name, rows in dfs.items()
    )
