"""Test helpers for comparing results, inspecting query plans and injecting failures."""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starfold.schema import SCHEMAS
from starfold.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for index, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
        assert (
            rows_match
        ), f"row {index} of {len(actual_rows)} and {len(expected_rows)}: {left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_failure(
    target_class: type, method_name: str, after_call: bool = False
) -> AbstractContextManager:
    """Patch a method to raise ``InterruptedError`` before or after the original runs."""
    original = getattr(target_class, method_name)

    def raise_interrupted(*args: object) -> None:
        if after_call:
            original(*args)
        raise InterruptedError

    return mock.patch.object(target_class, method_name, raise_interrupted)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def remove_outputs_periodically() -> None:
        for _ in range(20):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_outputs_periodically)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [None if isinstance(value, float) else (value,) for value in row]
    )
    floats = [value for value in row if isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right
