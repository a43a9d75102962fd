"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}"
_ISO_ZONE = r":\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"


def epoch_micros(timestamp: str | datetime) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds, assuming UTC if it has no time zone."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def timestamp_lit_from_micros(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def timestamp_lit(timestamp: str | datetime) -> Column:
    """Create a timestamp literal from a datetime or ISO 8601 string."""
    return timestamp_lit_from_micros(epoch_micros(timestamp))


def now() -> Column:
    """Return the current time, truncated to milliseconds.

    The value is a literal, so it is identical across all tables in a commit and all task retries.
    """
    return timestamp_lit_from_micros(
        epoch_micros(datetime.now(UTC)) // MILLISECOND * MILLISECOND
    )


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` between the Unix epoch and a timestamp."""
    return floor_divide(unix_micros(timestamp), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no time zone. Return null if invalid."""
    with_zone = when(text.rlike(_ISO_ZONE), text).otherwise(
        concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    )
    return when(text.rlike(_ISO_DATE), with_zone.try_cast("timestamp"))
