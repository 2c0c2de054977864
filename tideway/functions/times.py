"""Parsing, formatting and arithmetic for timezone-naive timestamps.

Built-ins such as ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert a ``timestamp_ntz``
through the session time zone, which shifts times that fall in a daylight saving gap. These helpers
avoid that conversion, so their results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Accepted formats for a request's begin or end date, each with an optional time: 20240305 14:30, 3/5/2024 9:05.
_COMPACT_BOUND_PATTERN = r"\A(?!0000)(\d{4})(\d{2})(\d{2})( \d{1,2}:\d{1,2})?\z"
_SLASHED_BOUND_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})( \d{1,2}:\d{1,2})?\z"


def timestamp(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of minutes from ``start`` to ``end``, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("long") / 60)


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add ``minutes``, which may be negative, to a timestamp."""
    return as_column(ts) + F.expr("INTERVAL 1 MINUTE") * minutes


def epoch_minutes(ts: ColumnOrName) -> Column:
    """Return minutes since the Unix epoch, the integer time axis used for windows and slices."""
    return minutes_between(timestamp("1970-01-01"), ts)


def from_epoch_minutes(minutes: ColumnOrName) -> Column:
    """Convert minutes since the Unix epoch to a timestamp. Inverse of :func:`epoch_minutes`."""
    return add_minutes(timestamp("1970-01-01"), as_column(minutes))


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(ts), "month")


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, or return null if invalid."""
    return _parse(text, _ISO_DATE_PATTERN, "date")


def parse_minute(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` as a timestamp, or return null if invalid."""
    return _parse(text, _ISO_DATE_PATTERN + r" \d{2}:\d{2}", "timestamp_ntz")


def parse_second(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, or return null if invalid."""
    return _parse(text, _ISO_DATE_PATTERN + r" \d{2}:\d{2}:\d{2}", "timestamp_ntz")


def parse_bound(text: ColumnOrName) -> Column:
    """Parse a request's begin or end date as a timestamp, or return null if invalid. The time defaults to midnight."""
    text = as_column(text)
    compact_case = F.when(
        text.rlike(_COMPACT_BOUND_PATTERN),
        F.regexp_replace(text, _COMPACT_BOUND_PATTERN, "$1-$2-$3$4"),
    )
    normalised = compact_case.when(
        text.rlike(_SLASHED_BOUND_PATTERN),
        F.regexp_replace(text, _SLASHED_BOUND_PATTERN, "$3-$1-$2$4"),
    )
    return normalised.try_cast("timestamp_ntz")


def format_bound(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd HH:mm``, as the service expects for begin and end dates."""
    return F.translate(F.substring(as_column(ts).cast("string"), 1, 16), "-", "")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with seconds, e.g. ``2024-03-05T14:30:00``."""
    return F.translate(F.substring(as_column(ts).cast("string"), 1, 19), " ", "T")
