"""Calendar arithmetic on UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def cycle_days(created_at: Column, end_date: Column) -> Column:
    """Whole days from the UTC date of ``created_at`` to ``end_date``; negative kept."""
    return F.datediff(end_date, utc_date(created_at))


def age_micros(created_at: Column, snapshot: dt.datetime) -> Column:
    """Microseconds from ``created_at`` to the snapshot instant, as an exact integer."""
    snap = int(snapshot.timestamp()) * 1_000_000
    return (F.lit(snap).cast("decimal(38,0)") - F.unix_micros(created_at).cast("decimal(38,0)"))


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def quarter_end(d: Column) -> Column:
    """Last day of the calendar quarter of a date."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
