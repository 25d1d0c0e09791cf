"""Helpers for embedding small Python collections in the query plan as arrays or DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

_FAIL_FAST = {"mode": "FAILFAST"}


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes one call per element."""
    return from_json(
        lit(json.dumps(list(values))), f"array<{element_type}>", _FAIL_FAST
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame without Python workers. ``schema`` maps column names to types."""
    fields = ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
    records = [dict(zip(schema, row)) for row in rows]
    return spark.tvf.inline(array_literal(records, f"struct<{fields}>"))
