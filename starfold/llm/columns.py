"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash128(text: Column) -> Column:
    """Return a 16-byte content hash (truncated SHA-256)."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(id_col: str, text_col: str) -> Column:
    """Return a non-null 16-byte hash key that identifies a row by its ID and text."""
    encoded_id = coalesce(F.hex(col(id_col).cast("string")), lit("null"))
    return hash128(concat(encoded_id, lit(":"), sanitize_text(text_col)))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def build_struct(columns: list[str]) -> Column:
    """Combine columns into a struct, quoting names so dots and backticks are treated literally."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A separate ``select`` does not guarantee this: the optimizer may inline the expression into an
    array function, which then re-evaluates it for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_sums(array: Column) -> Column:
    """Compute an array's inclusive prefix sums with a scan that doubles its stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def scan(values: Column) -> Column:
        return aggregate(index_range(ceil(log2(size(values) + 1))), values, scan_step)

    return let(array, scan)
