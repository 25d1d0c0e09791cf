"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, expr, floor

SECONDS_PER_DAY = 86_400


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, read as UTC, to epoch seconds, rounding half away from zero."""
    elapsed = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.round(elapsed.cast("decimal(24, 6)")).cast("bigint")


def utc_day_number(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch."""
    return floor(seconds / SECONDS_PER_DAY).cast("int")


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(utc_day_number(seconds))
