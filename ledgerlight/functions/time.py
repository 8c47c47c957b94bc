"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_to(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def next_tick(ts: Column | str, interval_seconds: int = 30) -> Column:
    """First whole multiple of the interval since the epoch strictly after ts."""
    step = interval_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_to(micros, step) + F.lit(step))


def tick_start(ts: Column | str, interval_seconds: int) -> Column:
    """Start of the epoch-aligned interval holding ts, as epoch microseconds."""
    step = interval_seconds * MICROS_PER_SECOND
    return _floor_to(F.unix_micros(_col(ts)), step)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, microseconds kept, as DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / MICROS_PER_SECOND


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds, rounded down."""
    micros = F.unix_micros(_col(ts))
    return (_floor_to(micros, 1000) / 1000).cast("long")
