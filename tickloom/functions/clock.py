"""Arithmetic and formatting for timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` all convert a naive value
through the session time zone, which shifts it by an hour in a daylight-saving gap. These functions
use interval arithmetic and plain casts instead, so they are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    translate,
    when,
)

from tickloom.functions import ColumnOrName, as_column
from tickloom.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# An ISO-8601 date-time with optional fraction and UTC offset. Captures the part before the offset.
_ISO_DATE_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to naive UTC; a naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_lit(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(dt).isoformat(' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return call_function(
        "div", as_column(end) - as_column(start), interval_lit(MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start``, floored to whole seconds."""
    return floor_div(micros_between(start, end), SECOND // MICROSECOND)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_lit(EPOCH), timestamp)


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, counting buckets of ``width`` from the epoch."""
    return floor_div(epoch_micros(timestamp), width // MICROSECOND)


def slot_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return timestamp_lit(EPOCH) + interval_lit(width) * as_column(bucket_index)


def floor_timestamp(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``width``."""
    return slot_start(time_bucket_index(timestamp, width), width)


def next_time_boundary(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the first multiple of ``width`` strictly after ``timestamp``."""
    return slot_start(time_bucket_index(timestamp, width) + 1, width)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return as_column(timestamp).cast("date")


def _format_iso(timestamp: ColumnOrName) -> Column:
    return replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))


def format_iso_minute(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM``."""
    return substring_index(_format_iso(timestamp), ":", 2)


def format_iso_utc(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting the fraction when it is zero."""
    text = _format_iso(timestamp)
    padded = rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("+00:00"))


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYYMMDDTHHMMSS``."""
    return translate(substring_index(_format_iso(timestamp), ".", 1), "-:", "")


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date-time, ignoring its UTC offset; return null if it is invalid."""
    return regexp_extract(text, _ISO_DATE_TIME, 1).try_cast("timestamp_ntz")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null for zero (unknown) or a year outside 1 to 9999."""
    seconds = as_column(seconds)
    in_range = seconds.between(
        (datetime.min - EPOCH) // SECOND, (datetime.max - EPOCH) // SECOND
    )
    return when(in_range & (seconds != 0), slot_start(seconds, SECOND))
