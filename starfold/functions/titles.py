"""Year extraction and normalization for movie titles."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_extract, regexp_replace

_TITLE_YEAR_PATTERN = r"(?s)\A(.*)\(([0-9]{4})\)"


def extract_title_year(title: Column) -> Column:
    """Extract the year from the last ``(YYYY)`` in the title, or null if there is none."""
    return regexp_extract(title, _TITLE_YEAR_PATTERN, 2).try_cast("int")


def normalize_title(title: Column) -> Column:
    """Lowercase the title and strip its year, accents and non-alphanumeric characters."""

    # Spark has no built-in Unicode normalization.
    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    without_year = regexp_replace(title, _TITLE_YEAR_PATTERN, "$1")
    return regexp_replace(normalize_nfd(lower(without_year)), r"[^\p{L}\p{Nd}]+", "")
