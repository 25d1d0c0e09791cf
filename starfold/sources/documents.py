"""Read JSON documents and parse them strictly against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, VariantType

from starfold.schema import BIGINT, BUSINESSES, DOCUMENTS, DOUBLE, STRING, struct
from starfold.sources.lines import is_archive, read_lines

# JSON value types accepted for each column type, as reported by ``schema_of_variant``.
_ACCEPTED_VARIANT_TYPES = {
    BIGINT: ["BIGINT"],
    DOUBLE: ["BIGINT", "DECIMAL", "DOUBLE"],
    STRING: ["STRING"],
    ArrayType(STRING): ["ARRAY<STRING>", "ARRAY<VOID>"],
}

_ENVELOPE = "starfold_envelope_6f1c9be2"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection as ``doc_id`` and ``doc``. In JSON Lines, the id is the line number."""
    if is_archive(path):
        return spark.read.schema(DOCUMENTS).parquet(path)
    return read_lines(spark, path).toDF(*DOCUMENTS.fieldNames())


def parse_businesses(
    documents: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse top-level business ``fields`` (default: all) from ``doc`` and add a ``readable`` flag.

    A document is readable if it is exactly one complete JSON object; otherwise all its fields are
    null. A field of the wrong JSON type is null and does not affect the others. ``from_json`` alone
    would coerce numbers to strings and ignore text after the closing brace, so fields are read as
    variants, and the document is parsed inside an array where a sentinel must follow it.
    """
    fields = fields or BUSINESSES.fieldNames()
    record_schema = struct(
        **{name: VariantType() for name in fields}, **{_ENVELOPE: BooleanType()}
    )
    envelope_schema = struct(**{_ENVELOPE: ArrayType(record_schema)}, corrupt=STRING)
    wrapped = concat(
        lit(f'{{"{_ENVELOPE}":['), "doc", lit(f',{{"{_ENVELOPE}":true}}]}}')
    )

    document = get(_ENVELOPE, 0)
    sentinel = get(_ENVELOPE, 1)
    # Variant parsing rejects duplicate keys, which are valid JSON, so recheck corrupt records.
    is_json = json_array_length(concat(lit("["), "doc", lit("]"))).isNotNull()
    is_complete = document.isNotNull() & sentinel[_ENVELOPE].isNotNull()
    is_readable = is_complete & (col("corrupt").isNull() | is_json)
    typed_columns = [
        when(
            is_readable,
            _cast_if_type_matches(document[name], BUSINESSES[name].dataType),
        ).alias(name)
        for name in fields
    ]
    # Use a generator to parse only once; a projection would be inlined into downstream filters.
    parsed = documents.select(
        "*", inline(array(from_json(wrapped, envelope_schema, _STRICT_JSON)))
    )
    return parsed.select(
        *documents.columns, is_readable.alias("readable"), *typed_columns
    )


def may_contain_string(text: str) -> Column:
    """Return a cheap prefilter that passes every ``doc`` with a JSON string equal to ``text``."""
    return col("doc").contains(text) | col("doc").contains("\\")


def _cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        variant_type.isin(_ACCEPTED_VARIANT_TYPES[data_type]), value.try_cast(data_type)
    )
