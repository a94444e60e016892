"""Event-time parsing and whole-minute differences, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second; four-digit year, one or two digits elsewhere, nothing more.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

MICROS_PER_MINUTE = 60_000_000


def parse_event_time(text: Column) -> Column:
    """Parse ``y-M-d H:m:s`` text (padded or not) as a UTC instant; null unless a real date
    with hour 0-23 and minute and second 0-59."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed whole minutes from ``start`` to ``end``, truncated toward zero (microseconds count)."""
    return F.call_function("div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_MINUTE))


def utc_instant(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ``'YYYY-MM-DD HH:MM:SS'`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "").replace(" UTC", ""))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour containing an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant in UTC, zero padded."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400)
    day = F.date_from_unix_date(days.cast("int"))
    sod = secs - days * 86400
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(sod / 3600).cast("int"), F.floor((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"),
    )
