"""Time-zone independent timestamp helpers.

Keys and ids hash a stamp as UTC text, and daily statistics group by UTC date.
Spark's own casts follow the session time zone, so these helpers work from the
epoch microseconds instead and give the same answer under any session setting.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _split(ts: Column) -> tuple[Column, Column]:
    us = F.unix_micros(ts)
    time_of_day = F.pmod(us, F.lit(_DAY_US))
    days = ((us - time_of_day) / F.lit(_DAY_US)).cast("int")
    return days, time_of_day


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days, _ = _split(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(days)


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and the fraction without
    trailing zeros when the fraction is nonzero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days, tod = _split(ts)
    secs = F.floor(tod / F.lit(1_000_000))
    frac = tod - secs * F.lit(1_000_000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(secs / 3600)), two(F.floor(secs / 60) % 60), two(secs % 60)
    )
    fraction = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    )
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "), clock, fraction)


def utc_day_range(ts: Column | str, day: date, last: date | None = None) -> Column:
    """``ts`` falls on the UTC ``day``, or on a day from it to ``last``. The bounds are literals, so the
    predicate reaches a Parquet scan and skips row groups of other days."""
    ts = F.col(ts) if isinstance(ts, str) else ts

    def start(of: date) -> int:
        return int(datetime(of.year, of.month, of.day, tzinfo=timezone.utc).timestamp()) * 1_000_000

    return ((ts >= F.timestamp_micros(F.lit(start(day))))
            & (ts < F.timestamp_micros(F.lit(start(last or day) + _DAY_US))))
