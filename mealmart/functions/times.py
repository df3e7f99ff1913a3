"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert an NTZ value to the session
time zone, which shifts values that fall into a daylight-saving gap. These expressions use only
interval arithmetic, so their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def instant(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, converting a timezone-aware ``moment`` to UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Count the whole periods of length ``duration`` from the Unix epoch to ``timestamp``."""
    micros = epoch_micros(timestamp)
    period_micros = F.lit(duration // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_number`."""
    return instant(EPOCH) + interval(duration) * period_index


def floor_to(timestamp: Column, duration: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``duration``."""
    remainder = F.pmod(epoch_micros(timestamp), F.lit(duration // MICROSECOND))
    return timestamp - interval(MICROSECOND) * remainder


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, interval(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(instant(EPOCH), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return period_start(F.unix_micros(timestamp), MICROSECOND)
