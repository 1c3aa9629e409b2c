"""Time, number and text expressions used across the jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
WHITE_SPACE = " \t\n\x0b\f\r"


def utc(text: str) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM[:SS]' as a UTC instant."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ts(value: datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def minutes(n: float) -> timedelta:
    return timedelta(minutes=n)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def minute_of(c: Column) -> Column:
    return F.date_trunc("minute", c)


def bucket_start(c: Column, bucket_minutes: int) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ``c``."""
    width = bucket_minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def in_window(c: Column, as_of: datetime, lookback: timedelta) -> Column:
    """``as_of - lookback < c <= as_of``: the trailing window of an evaluation."""
    return (c > ts(as_of - lookback)) & (c <= ts(as_of))


def utc_date(c: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def percent_text(v: Column) -> Column:
    """0.85 -> '85.0%'; null stays null."""
    return F.when(v.isNotNull(), F.format_string("%.1f%%", v * 100))


def number_text(v: Column) -> Column:
    """Shortest plain decimal with at most six fractional digits: 0.85, 1, 0."""
    fixed = F.format_string("%.6f", v)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_MINUTE))
