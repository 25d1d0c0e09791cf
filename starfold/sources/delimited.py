r"""Parsing and formatting for the two delimited text formats.

*Dump format*: one row per line, a one-character delimiter, no header and no quoting. A field that
is exactly ``\N`` is null, an empty field is the empty string, and a backslash escapes the next
character. Spark's CSV reader can neither tell null from empty here nor honour the escapes.

*Ratings format*: ``userid::movieid::rating::ts``, with no nulls and no escapes.

The parsers keep every input row and add the typed columns and a ``well_formed`` flag.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType

from starfold.functions.text import escape, format_plain_decimal, unescape
from starfold.schema import BIGINT, DOUBLE, RATINGS, STRING, TableSpec

# Delimiters for both formats, and the dump format's null marker.
DUMP_DELIMITER = "%"
RATINGS_DELIMITER = "::"
NULL_FIELD = r"\N"

# Patterns for numeric fields. Eighteen digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
_PATTERNS_BY_TYPE = {BIGINT: INTEGER_PATTERN, DOUBLE: NUMBER_PATTERN}

# Dump format equivalents, where a field may be null and any character may be escaped.
_DUMP_INTEGER_PATTERN = r"(?:\\?-)?+(?:\\?[0-9]){1,18}+"
_DUMP_NUMBER_PATTERN = _DUMP_INTEGER_PATTERN + r"(?:\\?\.(?:\\?[0-9])++)?+"
_DUMP_PATTERNS_BY_TYPE = {
    BIGINT: rf"(?:\\N|{_DUMP_INTEGER_PATTERN})",
    DOUBLE: rf"(?:\\N|{_DUMP_NUMBER_PATTERN})",
}


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``line`` in the ratings format. Malformed lines yield null values."""
    pattern = RATINGS_DELIMITER.join(
        _PATTERNS_BY_TYPE[column.dataType] for column in RATINGS.schema
    )
    fields = when(col("well_formed"), split("line", RATINGS_DELIMITER))
    typed_columns = {
        column.name: col("_fields")[position].cast(column.dataType)
        for position, column in enumerate(RATINGS.schema)
    }
    return (
        lines.withColumn("well_formed", col("line").rlike(rf"\A{pattern}\z"))
        .withColumn("_fields", fields)
        .withColumns(typed_columns)
        .drop("_fields")
    )


def parse_dump(
    lines: DataFrame, spec: TableSpec, delimiter: str = DUMP_DELIMITER
) -> DataFrame:
    """Parse ``line`` as a row of ``spec``, trimming trailing spaces from blank-padded columns."""
    _check_delimiter(delimiter)
    delimiter_pattern = re.escape(delimiter)
    # Possessive quantifiers avoid a regex stack overflow on very long fields.
    any_field = rf"(?:[^\\{delimiter_pattern}]++|\\.)*+"
    line = col("line")
    terminated_field = lit(rf"(?s)({any_field}){delimiter_pattern}")
    regex_fields = regexp_extract_all(concat(line, lit(delimiter)), terminated_field)
    fields = when(line.contains("\\"), regex_fields).otherwise(
        split(line, delimiter_pattern)
    )

    field_patterns, typed_columns = [], {}
    for position, column in enumerate(spec.schema):
        raw = col("_fields")[position]
        if column.dataType == STRING:
            text = when(raw != NULL_FIELD, unescape(raw))
            typed_columns[column.name] = (
                rtrim(text) if column.name in spec.max_lengths else text
            )
            field_patterns.append(any_field)
        else:
            typed_columns[column.name] = replace(raw, lit("\\")).try_cast(
                column.dataType
            )
            field_patterns.append(_DUMP_PATTERNS_BY_TYPE[column.dataType])
    return (
        lines.withColumn(
            "well_formed",
            line.rlike(rf"(?s)\A{delimiter_pattern.join(field_patterns)}\z"),
        )
        .withColumn("_fields", when(col("well_formed"), fields))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def format_line(schema: StructType, delimiter: str = ",") -> Column:
    """Serialize the columns of ``schema`` to a single ``line`` column in the dump format."""
    _check_delimiter(delimiter)
    fields = [
        coalesce(_format_field(column, delimiter), lit(NULL_FIELD)) for column in schema
    ]
    return concat_ws(delimiter, *fields).alias("line")


def _format_field(column: StructField, delimiter: str) -> Column:
    value = col(column.name)
    if column.dataType == DOUBLE:
        return format_plain_decimal(value)
    text = value.cast(STRING)
    return text if column.dataType == BIGINT else escape(text, delimiter)


def _check_delimiter(delimiter: str) -> None:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in "\\.-\n\r":
        raise ValueError(f"{delimiter!r} cannot separate fields")
