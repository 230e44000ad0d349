"""Calendar arithmetic on UTC timestamps, independent of the session time zone.

The stored table is partitioned by the UTC calendar day of ``sale_date``.
Spark's ``to_date`` and ``date_format`` follow the session time zone, so the
day and the text form are derived from ``unix_micros`` instead.  Filters on a
day use instant bounds, which reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def as_date(value: dt.date | str) -> dt.date:
    """A run date given as a date, a datetime or ISO text, cut to its day.

    Text may carry a valid time of day; anything else raises ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(value).date()


def day_start(day: dt.date | str) -> dt.datetime:
    """Midnight UTC of ``day`` as an aware datetime (a timestamp literal)."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def on_utc_day(ts: Column, day: dt.date | str) -> Column:
    """True when ``ts`` falls on ``day`` in UTC: [00:00:00, next midnight)."""
    lo = day_start(day)
    hi = lo + dt.timedelta(days=1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column) -> Column:
    """``ts`` in UTC as yyyy-MM-dd HH:mm:ss; fractions of a second dropped."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    secs = F.floor((micros - days * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(secs % 3600 / 60)), two(secs % 60))
    return F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "), clock)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss text as a UTC instant; null when malformed."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(shaped, parsed)


def parse_iso_date(text: Column) -> Column:
    """Parse yyyy-MM-dd text naming a real calendar day; null otherwise."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_batch_date(raw: Column) -> Column:
    """A run-date text to midnight text when it is a plain year-month-day.

    Year, month and day joined by hyphens, month and day with one or two
    digits and forming a real date, become ``yyyy-MM-dd 00:00:00``; any other
    text (a time of day, an impossible date, junk) passes through unchanged.
    """
    plain = raw.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    day = F.try_to_date(raw, "yyyy-M-d")
    return F.when(plain & day.isNotNull(), F.concat(day.cast("string"), F.lit(" 00:00:00"))).otherwise(raw)
