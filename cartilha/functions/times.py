"""Timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    overlay,
    timestamp_add,
    unix_micros,
    when,
    year,
)

from cartilha.functions.columns import ColumnOrName, column

HOUR_PARTS = ("year", "month", "day", "hour")

# Regex components of an ISO-8601 timestamp.
_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MINUTE_PREFIX_LENGTH = len("2027-01-04T09:30")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would also accept date-only and time-only strings, and use the session time zone.
    """
    text = column(text)
    utc_suffix = lit("Z")
    with_seconds = overlay(text, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0)
    normalized = (
        when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, utc_suffix),
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_ZONE_PATTERN}\z"), with_seconds
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}\z"),
            concat(with_seconds, utc_suffix),
        )
    )
    return normalized.try_cast("timestamp")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC using `pattern`."""
    return date_format(to_utc_ntz(timestamp), pattern)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 with microseconds; the inverse of `parse_iso_timestamp`."""
    return format_utc_timestamp(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def hour_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the UTC year, month, day and hour of a timestamp, keyed by column name."""
    utc_ts = to_utc_ntz(timestamp)
    parts = (year(utc_ts), month(utc_ts), dayofmonth(utc_ts), hour(utc_ts))
    return dict(zip(HOUR_PARTS, parts))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
