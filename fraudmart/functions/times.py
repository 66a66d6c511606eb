"""Column expressions for dates and timezone-naive timestamps (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    make_dt_interval,
    to_date,
    when,
)

# Spark's casts accept many formats and year 0; the feeds use a single format and start at year 1.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# The epoch of Excel serial dates, and the serial numbers of 0001-01-01 and 9999-12-31.
_SERIAL_ORIGIN = "DATE '1899-12-30'"
_SERIAL_RANGE = (-693_593, 2_958_465)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def date_literal(day: date) -> Column:
    """Build a date literal that is safe for dates read from the data; ``lit`` fails before the year 1000."""
    return expr(f"DATE '{day}'")


def is_in_dates(column: Column | str, dates: Iterable[date]) -> Column:
    """Return whether a date column is in ``dates``, as a predicate that allows partition and row group pruning."""
    return (col(column) if isinstance(column, str) else column).isin(
        [date_literal(day) for day in dates]
    )


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the whole seconds elapsed from ``start_column`` to ``end_column``."""
    return (col(end_column) - col(start_column)).cast("long")


def epoch_seconds(column: str) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00."""
    return (col(column) - timestamp_literal(datetime(1970, 1, 1))).cast("long")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would convert through the session time zone."""
    return to_date(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp; null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd`` date; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_serial_timestamp(text: Column) -> Column:
    """Parse an Excel serial number as a timestamp, rounded to the nearest second; null outside years 1 to 9999."""
    days = text.try_cast("double")
    seconds = when(days.between(*_SERIAL_RANGE), F.round(days * 86_400).cast("long"))
    return expr(_SERIAL_ORIGIN).cast("timestamp_ntz") + seconds * interval_literal(
        timedelta(seconds=1)
    )


def parse_serial_date(text: Column) -> Column:
    """Parse an Excel serial number as a date, truncating any fraction; null outside years 1 to 9999."""
    days = text.try_cast("double").try_cast("int")
    return when(days.between(*_SERIAL_RANGE), date_add(expr(_SERIAL_ORIGIN), days))
