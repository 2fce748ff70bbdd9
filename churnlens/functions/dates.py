"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_week_start(d: Column | str) -> Column:
    """Monday of the ISO week that holds date ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7.
    return F.date_sub(c, ((F.dayofweek(c) + 5) % 7).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of date ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as BIGINT (NULL if either is NULL)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b).cast("long")


def seconds_between_floor(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000)).cast("long")
