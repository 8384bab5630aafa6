"""Time arithmetic on UTC instants, written with epoch seconds.

Floors and calendar fields are computed from ``unix_seconds`` so they give UTC results
whatever the session zone is, and they stay plain codegen-friendly arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def floor_to(ts, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def minute_start(ts) -> Column:
    return floor_to(ts, MINUTE)


def hour_start(ts) -> Column:
    return floor_to(ts, HOUR)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    s = epoch_seconds(ts)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(DAY))) / DAY).cast("int"))


def epoch_hour(ts) -> Column:
    """The whole hours from 1970-01-01 00:00 UTC to an instant."""
    return F.floor(epoch_seconds(ts) / HOUR)


def utc_hour(ts) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(DAY)) / HOUR).cast("int")


def utc_minute_of_hour(ts) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(HOUR)) / MINUTE).cast("int")


def shift_minutes(ts, minutes) -> Column:
    """``ts`` moved by a whole number of minutes (a column or an int)."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_seconds(epoch_seconds(ts) + m.cast("long") * MINUTE)


def day_minute_to_ts(day: Column, hour: Column, minute: Column) -> Column:
    """The instant of ``hour:minute`` UTC on a calendar date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + hour.cast("long") * HOUR
                               + minute.cast("long") * MINUTE)


def seconds_between(later, earlier) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
