"""Calendar columns: business weeks start on Monday 00:00."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def day_of(ts: Column | str) -> Column:
    return F.to_date(ts)


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7) + 1


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal from text, a datetime or a date."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond.

    Computed on the wall-clock values, whatever the session time zone, so a
    daylight-saving change between the two instants does not shift it.
    """
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


EPOCH = "1970-01-01 00:00:00"


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value ``ts``, zone-free."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), ts)


def from_wall_micros(us: Column | str) -> Column:
    """The wall-clock timestamp (TIMESTAMP_NTZ) ``us`` microseconds after 1970-01-01 00:00."""
    us = F.col(us) if isinstance(us, str) else us
    return F.timestamp_add("MICROSECOND", us, ts_literal(EPOCH))


def as_instant(ts: Column | str) -> Column:
    """The wall-clock value read as a UTC instant (TIMESTAMP), for event-time watermarks;
    the same for every session time zone."""
    return F.timestamp_micros(wall_micros(ts))


def parse_day(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Python datetime for a run-date parameter given as text or date."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a run date: {value!r}")
