"""Time column helpers for naive (zone-less) timestamps.

All arithmetic is done in integer microseconds or with interval addition on
``timestamp_ntz`` values, so no session time zone ever enters the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def iso_date(text: Column) -> Column:
    """The date that a yyyy-MM-dd text states; anything else is null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def add_micros(ts: Column, n: Column) -> Column:
    return F.timestamp_add("MICROSECOND", n, ts)


def add_seconds(ts: Column, n: Column) -> Column:
    return F.timestamp_add("SECOND", n, ts)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Elapsed seconds (double) from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def floor_second(ts: Column) -> Column:
    """``ts`` with its fraction of a second removed."""
    return add_micros(ts, -F.pmod(micros(ts), F.lit(1000000)))


def round_second(ts: Column) -> Column:
    """``ts`` rounded to the nearest whole second, an exact half to the even second."""
    us = micros(ts)
    frac = F.pmod(us, F.lit(1000000))
    whole = (us - frac) / F.lit(1000000)
    up = (frac > 500000) | ((frac == 500000) & (F.pmod(whole, F.lit(2)) == 1))
    return add_seconds(floor_second(ts), F.when(up, F.lit(1)).otherwise(F.lit(0)))


def hour_floor(ts: Column) -> Column:
    """``ts`` with minutes, seconds and fraction set to zero."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros(ts), F.lit(3600 * 1000000)), ts)


def at_minutes(day: Column, minutes: Column) -> Column:
    """Midnight of ``day`` plus a number of minutes, as a naive timestamp."""
    return F.timestamp_add("MINUTE", minutes, F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")))
