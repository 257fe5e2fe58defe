"""Timestamp parsing and arithmetic.

All timestamps are ``timestamp_ntz``. Unlike ``date_trunc``, ``date_format`` and ``timestampdiff``,
nothing here converts to a zoned timestamp, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, floor, lit, substring

from twinledger.model import LOCAL_OFFSET_HOURS

MICROS_PER_SECOND = 1_000_000

# yyyy-MM-dd from 1900 on, optionally followed by a space or T, HH:mm:ss and up to six decimals.
_TIMESTAMP_PATTERN = (
    r"\A(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp; null if invalid. Spark's cast alone is too lenient."""
    return expr(
        f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a string column as a timestamp and return its date; null if invalid."""
    return parse_timestamp(column).cast("date")


def is_unreadable(column: str) -> Column:
    """Return true for non-null strings that cannot be parsed as a timestamp."""
    return col(column).isNotNull() & parse_timestamp(column).isNull()


def timestamp_literal(value: str | date) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Build an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL {count:d} SECONDS")


def to_utc(local_ts: Column) -> Column:
    return local_ts - seconds(LOCAL_OFFSET_HOURS * 3600)


def from_utc(utc_ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return utc_ts + seconds(offset_hours * 3600) if offset_hours else utc_ts


def local_date(utc_ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Return the date of a UTC timestamp in the time zone ``offset_hours`` east of UTC."""
    return from_utc(utc_ts, offset_hours).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds, exact over the full timestamp range."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    elapsed = (timestamp - timestamp_literal("0001-01-01")).cast("bigint")
    return floor(elapsed / max(width_seconds, 1))


def month_label(column: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(column.cast("date").cast("string"), 1, len("yyyy-MM"))
