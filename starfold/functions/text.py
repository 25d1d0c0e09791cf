"""String expressions for backslash escaping, number formatting and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    substring_index,
    trim,
    when,
)

# Maps each backslash-escape letter used in delimited text to its control character.
CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# Matches a backslash that starts an escape sequence, capturing any escaped backslashes before it.
_ESCAPE_PREFIX_PATTERN = r"(?<!\\)((?:\\\\)*+)\\"


def folded(text: Column) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def unpadded_length(text: Column) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def escape(text: Column, delimiter: str) -> Column:
    """Escape backslashes, the delimiter and control characters for use in a delimited field."""
    escapes = {"\\": "\\", delimiter: delimiter}
    escapes |= {control: letter for letter, control in CONTROL_ESCAPES.items()}
    for character, escape_code in escapes.items():
        text = replace(text, lit(character), lit("\\" + escape_code))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``. An unrecognized escape decodes to the character after the backslash."""
    decoded = text
    for letter, control in CONTROL_ESCAPES.items():
        decoded = regexp_replace(
            decoded, _ESCAPE_PREFIX_PATTERN + letter, "$1" + control
        )
    decoded = regexp_replace(decoded, r"(?s)\\(.)", "$1")
    return when(text.contains("\\"), decoded).otherwise(text)


def format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent.

    Whole numbers have no fractional part (``3``). Non-finite values are formatted as ``NaN``,
    ``Infinity`` and ``-Infinity``.
    """
    text = number.cast("string")
    return (
        when(text.endswith(".0"), substring_index(text, ".", 1))
        .when(text.contains("E"), _expand_exponent(_format_shortest_scientific(number)))
        .otherwise(text)
    )


def _format_shortest_scientific(number: Column) -> Column:
    # Before Java 19, a cast can emit extra digits, such as 1.9999999999999998E23 for 2E23.
    candidates = [format_string(f"%.{precision}E", number) for precision in (0, 14, 15)]
    lossless_candidates = [
        when(text.cast("double") == number, text) for text in candidates
    ]
    return coalesce(*lossless_candidates, number.cast("string"))


def _expand_exponent(scientific: Column) -> Column:
    exponent = substring_index(scientific, "E", -1).cast("int")
    digits = regexp_replace(scientific, r"[-.]|E.*", "")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    decimal_text = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    sign = regexp_extract(scientific, "^-?", 0)
    return concat(sign, rtrim(rtrim(decimal_text, lit("0")), lit(".")))
