"""Date and time helpers that are independent of the session time zone.

Epoch seconds are split arithmetically into a UTC date and a time of day, so
results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(_DAY)).cast("int"))


def timestamp_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_day(F.unix_seconds(ts))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def ctime_text(seconds: Column) -> Column:
    """Epoch seconds as ``'Thu May  5 12:01:00 2022'`` in UTC.

    English day and month abbreviations, the day of month padded with a space
    to two characters, a 24-hour clock and a four-digit year.
    """
    day = epoch_day(seconds)
    in_day = F.pmod(seconds, F.lit(_DAY))
    hh = F.lpad((in_day / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((in_day % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((in_day % 60).cast("string"), 2, "0")
    return F.concat(
        F.date_format(day, "EEE MMM "),
        F.lpad(F.dayofmonth(day).cast("string"), 2, " "),
        F.lit(" "),
        hh,
        F.lit(":"),
        mm,
        F.lit(":"),
        ss,
        F.lit(" "),
        F.year(day).cast("string"),
    )


def month_day_year(text: Column) -> Column:
    """``'M/D/YY'`` text to a date in 2000-2099; null when unreadable."""
    return F.try_to_date(text, "M/d/yy")


def whole_seconds_between(later: Column, earlier_seconds: Column) -> Column:
    """Whole seconds (rounded down) from epoch seconds to a timestamp."""
    micros = F.unix_micros(later) - earlier_seconds * F.lit(1_000_000)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
