"""Joins between wide text rows and the narrow lookup tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starfold.llm import bloom
from starfold.llm.columns import unique_column_name
from starfold.plans.staging import materialize

# At up to 16 bytes per key, this limit gives a broadcast hash table of about 40 MB.
MAX_BROADCAST_KEYS = 500_000


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unique_column_name("fields", rows)
    with_struct = rows.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on null-safe equality of ``key`` and the table's first column.

    The table's other columns are added, replacing those of the same name. The join does not share
    a shuffle with an adjacent aggregation, so adaptive query execution can split a skewed key.
    """
    left_key = unique_column_name("own", rows, table)
    right_key = unique_column_name("other", rows, table)
    value_cols = table.columns[1:]
    keyed_rows = rows.withColumn(left_key, key).drop(*value_cols)
    condition = col(left_key).eqNullSafe(col(right_key))
    return keyed_rows.join(table.toDF(right_key, *value_cols), condition, how).drop(
        left_key, right_key
    )


class LookupTable:
    """A narrow, materialized table keyed by its first column, for joins where few rows match.

    Its row count determines the join strategy but never affects the result. Between
    ``MAX_BROADCAST_KEYS`` and ``bloom.CAPACITY`` rows, a broadcast Bloom filter of the keys
    prefilters the wide side of the join. Spark broadcasts the table itself only if its measured
    size is small enough.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = materialize(table)
        self._count = self._table.count()
        self._filter = None
        if MAX_BROADCAST_KEYS < self._count <= bloom.CAPACITY:
            self._filter = bloom.BloomFilter(
                self._table.select(table.columns[0]), self._count
            )

    def attach_to(self, rows: DataFrame, key: Column) -> DataFrame:
        """Left join ``rows`` to this table, adding its value columns as ``join_lookup`` does."""
        return self._left_join(rows, key, self._table)

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Join like ``attach_to``, but return only the rows whose key is in the table."""
        candidates = rows if self._filter is None else self._filter.split(rows, key)[0]
        return join_lookup(candidates, key, self._table, "inner")

    def _left_join(self, rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
        if self._filter is None:
            return join_lookup(rows, key, table)
        candidates, non_candidates = self._filter.split(rows, key)
        unmatched = non_candidates.drop(*table.columns[1:])
        return join_lookup(candidates, key, table).unionByName(
            unmatched, allowMissingColumns=True
        )


class KeySet(LookupTable):
    """A set of distinct short keys, broadcast if there are at most ``MAX_BROADCAST_KEYS``."""

    def __init__(self, keys: DataFrame) -> None:
        super().__init__(keys.toDF("key").distinct())
        if self._count <= MAX_BROADCAST_KEYS:
            self._table = broadcast(self._table)

    def drop(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is not in the set (an anti join)."""
        match_col = unique_column_name("found", rows)
        joined = self._left_join(
            rows, key, self._table.withColumn(match_col, lit(True))
        )
        return joined.filter(col(match_col).isNull()).drop(match_col)
