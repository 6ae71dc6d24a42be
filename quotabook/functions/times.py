"""Date and time arithmetic in UTC, independent of the session and system time zones."""

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    nullif,
    struct,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_seconds,
    when,
)

from quotabook.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000
_ISO_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, which allows predicate pushdown."""
    return lit(to_utc(dt))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_months(dt: datetime, months: int) -> datetime:
    """Add calendar months, preserving the time of day and clamping to the last day of the target month."""
    dt = to_utc(dt)
    year, month_index = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def format_month(month: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(month, "yyyy-MM")


def format_day(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's UTC date as yyyy-MM-dd. Null becomes `undated`, which sorts after all dates."""
    return coalesce(utc_date(timestamp).cast("string"), lit("undated"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of UTC calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(utc_date(end), utc_date(start))


def epoch_to_timestamp(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null if the value is out of range."""
    epoch_seconds = as_column(epoch_seconds)
    return when(
        epoch_seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_seconds(epoch_seconds),
    )


def parse_provider_timestamp(epoch_seconds: ColumnOrName) -> Column:
    """Parse an optional payment provider timestamp. The provider sends 0 for unset values, which become null."""
    return epoch_to_timestamp(nullif(epoch_seconds, lit(0)))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 with milliseconds, as used in account attributes."""
    timestamp = as_column(timestamp)
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), _ISO_FORMAT))
