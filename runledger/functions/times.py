"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

DAY_SECONDS = 86_400
DAY_MILLIS = DAY_SECONDS * 1000
LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_iso_micros(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to epoch microseconds, defaulting to UTC; null if invalid."""
    local_time = regexp_extract(
        text, rf"\A({LOCAL_TIME_PATTERN})(?:{UTC_OFFSET_PATTERN})?\z", 1
    )
    local_micros = unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
    offset = substring(text, -6, 6)
    offset_minutes = offset.try_cast("interval hour to minute").cast("bigint")
    has_offset = offset.startswith("+") | offset.startswith("-")
    return local_micros - when(has_offset, offset_minutes * 60_000_000).otherwise(0)


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if non-zero."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return (expr("TIMESTAMP_NTZ'1970-01-01'") + since_epoch).cast("string")


def utc_month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    epoch_day = floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(window_seconds)))
