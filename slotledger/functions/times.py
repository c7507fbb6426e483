"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    floor,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def wall_clock(moment: date | datetime) -> Column:
    """Return a timestamp_ntz literal, interpreting a date as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def in_period(timestamp_col: str, start: date | None, end: date | None) -> Column:
    """Return whether ``timestamp_col`` is in ``[start, end)``; None leaves that side unbounded."""
    start_condition = (
        lit(True) if start is None else col(timestamp_col) >= wall_clock(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (col(timestamp_col) < wall_clock(end))
    )


def month_start(timestamp: Column | str) -> Column:
    """Return midnight on the first day of the month, as timestamp_ntz."""
    return trunc(to_date(timestamp), "month").cast("timestamp_ntz")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar quarter, as a date."""
    return trunc(to_date(timestamp), "quarter")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(to_date(timestamp)) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact decimal seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def add_days(timestamp: Column, days: int) -> Column:
    return timestamp + make_dt_interval(lit(days))
