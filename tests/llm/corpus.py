"""Small corpora for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    """key count hash content group row doc id size digest component value rank point
    _own _other _found _fields _family _paths _place _suspected _slice _index _hash _block
    _words a.b""".split()
)


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    table = to_arrow_table(name, rows)
    for extra_column in COLLIDING_COLUMNS:
        table = table.append_column(
            extra_column, pa.array(["extra"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the extra columns were preserved, then collect the given columns as tuples."""
    table = df.toArrow()
    assert all(
        set(table[extra_column].to_pylist()) <= {"extra"}
        for extra_column in COLLIDING_COLUMNS
    )
    return list(
        zip(*(map(_to_builtin, table[column].to_pylist()) for column in columns))
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql).fetchall()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "ghijklmnop")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Return edge cases: null or duplicate ids, duplicate rows, and null, empty, blank or long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, None),
        (None, text),
        (None, random_text(1, 30)),
        (9004, text),
        (9004, text),
        (9004, random_text(2, 30)),
        (-(2**63), "É 😀 \x00 " + text),
        (2**63 - 1, f"{random_text(3, 60_000)} {text}"),
    ]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def _to_builtin(value: object) -> object:
    if isinstance(value, dict):
        return tuple(value.values())
    return list(map(_to_builtin, value)) if isinstance(value, list) else value
