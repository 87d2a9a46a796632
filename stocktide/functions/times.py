"""Date and time expressions. All use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from stocktide.functions.columns import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_WITH_ZONE = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_WITHOUT_ZONE = _DATETIME_PATTERN + r"\z"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast also accepts ``2025`` or ``10:15``, and would
    give the latter today's date.
    """
    text = as_column(text)
    zoned = when(text.rlike(_WITH_ZONE), text).when(
        text.rlike(_WITHOUT_ZONE), concat(text, lit("Z"))
    )
    return zoned.try_cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight UTC."""
    return pmod(unix_seconds(timestamp), lit(DAY))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``."""
    return to_csv(struct(timestamp), {"timestampFormat": "HH:mm:ss", "timeZone": "UTC"})


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)
