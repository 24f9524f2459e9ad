"""Poll calendars as column expressions.

A feed polls on every multiple of `poll_minutes` after midnight UTC; a feed with a session also
keeps only some weekdays (cron numbering, 1 = Monday) and an inclusive range of UTC hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmill.feeds import Feed

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_minutes(ts: Column | str, minutes: int) -> Column:
    """Start of the `minutes`-long bucket holding `ts`, buckets aligned to midnight (and the hour)."""
    step = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts).cast("timestamp")) / step) * step)


def floor_ntz_to_minutes(ts: Column | str, minutes: int) -> Column:
    """As `floor_to_minutes` for a timestamp_ntz column, keeping the ntz type."""
    return floor_to_minutes(_col(ts).cast("timestamp"), minutes).cast("timestamp_ntz")


def ceil_to_minutes(ts: Column | str, minutes: int) -> Column:
    """First bucket start at or after `ts`."""
    step = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.ceil(F.unix_micros(_col(ts).cast("timestamp")) / step) * step)


def cron_weekday(ts: Column | str) -> Column:
    """Day of week in cron numbering: 1 = Monday ... 7 = Sunday (Spark's `weekday` is 0 = Monday)."""
    return F.weekday(_col(ts)) + 1


def in_session(ts: Column | str, weekdays=(1, 2, 3, 4, 5), first_hour: int | None = 14,
               last_hour: int | None = 21) -> Column:
    """Whether `ts` (UTC) falls on one of `weekdays` within hours first_hour..last_hour inclusive."""
    t = _col(ts)
    cond = F.lit(True)
    if weekdays is not None:
        cond = cond & cron_weekday(t).isin(list(weekdays))
    if first_hour is not None:
        cond = cond & (F.hour(t) >= first_hour)
    if last_hour is not None:
        cond = cond & (F.hour(t) <= last_hour)
    return cond & t.isNotNull()


def feed_session(ts: Column | str, feed: Feed) -> Column:
    """The feed's own session test; always true (for non-null times) for round-the-clock feeds."""
    return in_session(ts, feed.weekdays, feed.first_hour, feed.last_hour)
