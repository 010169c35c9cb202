"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time with seconds, optional fraction and a zone designator.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Epoch milliseconds beyond this overflow Spark's microsecond timestamps.
_MAX_MILLIS = 9_000_000_000_000_000

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to the exact instant; null when out of range."""
    return F.when(F.abs(ms) < F.lit(_MAX_MILLIS), F.timestamp_millis(ms))


def iso_to_ts(text: Column) -> Column:
    """ISO-8601 date-time with a zone designator to an instant, else null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def ts_to_millis(ts: Column) -> Column:
    """Instant to epoch milliseconds, sub-millisecond part truncated."""
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_to_micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))
