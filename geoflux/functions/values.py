"""Cleaning and time expressions on columns (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loggers write this number where a value is missing.
MISSING_SENTINEL = 99999.0


def valid(c: Column | str) -> Column:
    """The value when it is a real measurement, else NULL.

    NULL, NaN and anything of absolute size 99999 or more count as missing.
    NaN must go before any avg/max, since it poisons them.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(MISSING_SENTINEL)), c)


def is_valid(c: Column | str) -> Column:
    return valid(c).isNotNull()


def minute_of_day(t: Column | str) -> Column:
    t = F.col(t) if isinstance(t, str) else t
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def minute_start(t: Column | str) -> Column:
    t = F.col(t) if isinstance(t, str) else t
    return F.date_trunc("minute", t)


def utc_day(t: Column | str) -> Column:
    t = F.col(t) if isinstance(t, str) else t
    return F.to_date(t)


def ts(value) -> Column:
    """A timestamp literal from a string or datetime."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def in_range(t: Column, start, end, inclusive_end: bool = False) -> Column:
    """``start <= t < end`` (or ``<= end``); a None bound is open."""
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= ts(start))
    if end is not None:
        cond = cond & ((t <= ts(end)) if inclusive_end else (t < ts(end)))
    return cond
