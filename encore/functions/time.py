"""Time conversions and the calendar parts of the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_millis_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall-clock timestamp_ntz, whatever the session zone.

    Adding an interval to a timestamp_ntz never consults the session time zone, unlike
    casting the result of ``timestamp_millis``.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms.cast("bigint"), _epoch())


def ntz_to_epoch_millis(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond column."""
    return F.to_date(epoch_millis_to_ntz(ms))


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, week, month, year, weekday of a timestamp_ntz.

    week is the ISO-8601 week (1-53) while year is the calendar year, so 2018-12-31 is
    week 1 of 2018. weekday runs from '0' (Sunday) to '6' (Saturday) and is text;
    ``dayofweek`` counts Sunday as 1, so one is subtracted.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        (F.dayofweek(ts) - 1).cast("string").alias("weekday"),
    ]


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding date d."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_trunc("week", d.cast("timestamp_ntz")).cast("date")


def epoch_millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant, the type event-time watermarks need."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(ms.cast("bigint"))


def instant_to_ntz(ts: Column | str) -> Column:
    """A TIMESTAMP instant as its UTC wall-clock timestamp_ntz, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
