"""Time arithmetic on zone-less (NTZ) timestamps.

All arithmetic is done in microseconds since the epoch of the zone-less clock,
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions.codes import col_of

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_of(ts))


def from_epoch_micros(us) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col_of(us), F.expr(_EPOCH))


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def round_to_second(ts) -> Column:
    """Half-up rounding to the whole second: .500000 rounds up, .499999 down."""
    us = epoch_micros(ts) + F.lit(MICROS_PER_SECOND // 2)
    return from_epoch_micros(F.floor(us / F.lit(MICROS_PER_SECOND)).cast("long") * F.lit(MICROS_PER_SECOND))


def to_local(ts, tz: str) -> Column:
    """Wall-clock time in ``tz`` (an IANA zone id) of a UTC zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col_of(ts))


def clock_text(us) -> Column:
    """A duration in microseconds as ``HH:mm:ss`` of a 24-hour clock (wraps, truncates fractions)."""
    secs = F.floor(F.pmod(col_of(us), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(secs / 3600),
                           F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60)))


def age_month_bounds(birth, years: int) -> tuple[Column, Column]:
    """First and last day (at midnight) of the month in which ``birth`` reaches ``years``."""
    reached = F.add_months(F.to_date(col_of(birth)), 12 * years)
    return (F.trunc(reached, "MM").cast("timestamp_ntz"), F.last_day(reached).cast("timestamp_ntz"))


def run_label(ts, tz: str = "America/New_York") -> Column:
    """A UTC instant as local 12-hour text, ``yyyy-MM-dd hh:mm:ss AM``."""
    return F.date_format(to_local(ts, tz), "yyyy-MM-dd hh:mm:ss a")


def same_day(ts, day, lag_days: int = 0) -> Column:
    """``ts`` falls on the calendar date ``lag_days`` before ``day``."""
    return F.to_date(col_of(ts)) == F.date_sub(F.to_date(col_of(day)), lag_days)
