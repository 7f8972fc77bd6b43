"""Expressions for ``timestamp_ntz`` and calendar attributes, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofweek,
    expr,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    transform,
    trunc,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SUNDAY, SATURDAY = 0, 6

TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that strictly parses a string column as ``timestamp_ntz``.

    Any non-null value that is not a valid ``YYYY-MM-DD HH:MM:SS`` timestamp fails the job, with or
    without ANSI mode. A plain cast would trim whitespace, accept partial timestamps and discard
    time zones.
    """
    return (
        f"CASE WHEN {column} IS NOT NULL THEN coalesce("
        f"CASE WHEN {column} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END, "
        f"raise_error(concat('{column} is no valid time: ', {column}))) END"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a string column as ``timestamp_ntz``; see ``parse_timestamp_sql``."""
    return expr(parse_timestamp_sql(column))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days between two dates or timestamps."""
    return datediff(to_date(end), to_date(start))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    offsets = sequence(lit(0), datediff(end, start))
    return when(
        start <= end, transform(offsets, lambda offset: date_add(start, offset))
    )


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return day_of_week(day).isin(SUNDAY, SATURDAY)
