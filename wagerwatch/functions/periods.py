"""Local calendar periods of the platform (UTC+7) as zone-independent expressions.

Instants (``timestamp``) are turned into local dates through epoch arithmetic, so
the result does not depend on the session time zone.  Wall-clock times
(``timestamp_ntz``) such as settle_time are compared as stored, never shifted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerwatch.config import LOCAL_OFFSET_MICROS, MICROS_PER_DAY


def local_date(instant: Column) -> Column:
    """Calendar date at UTC+7 of an instant (timestamp column)."""
    days = F.floor((F.unix_micros(instant) + F.lit(LOCAL_OFFSET_MICROS)) / F.lit(float(MICROS_PER_DAY)))
    return F.date_from_unix_date(days.cast("int"))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def month_bounds(as_of: _dt.date) -> tuple[_dt.date, _dt.date]:
    """First day of as_of's month and of the next month."""
    start = as_of.replace(day=1)
    nxt = (start + _dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def day_bounds(as_of: _dt.date) -> tuple[_dt.date, _dt.date]:
    return as_of, as_of + _dt.timedelta(days=1)


def wall_clock(day: _dt.date) -> Column:
    """Midnight of `day` as a timestamp_ntz literal."""
    return F.lit(day).cast("timestamp_ntz")


def in_open_interval(t: Column, start: _dt.date, end: _dt.date, include_start: bool = False) -> Column:
    """start < t < end on wall-clock midnights (start <= t with include_start)."""
    lower = t >= wall_clock(start) if include_start else t > wall_clock(start)
    return lower & (t < wall_clock(end))


def settle_day(settle_time: Column) -> Column:
    """The local day a settle time belongs to; null exactly at midnight (no day)."""
    day = F.to_date(settle_time)
    return F.when(settle_time != day.cast("timestamp_ntz"), day)


def settle_month(settle_time: Column) -> Column:
    """First day of the month a settle time belongs to; null exactly at 00:00 on the 1st."""
    first = F.trunc(F.to_date(settle_time), "month")
    return F.when(settle_time != first.cast("timestamp_ntz"), first)
