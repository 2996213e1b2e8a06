"""Parsing and arithmetic on zone-less timestamps.

All timestamps are ``timestamp_ntz``: wall-clock values with no zone. Parsing goes through a
strict regular expression and ``try_cast``, so malformed text, impossible dates
(February 30) and hour 24 all give null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
US_SCHEDULE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\|(\d{1,2}):(\d{1,2})\z"
ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_us_schedule(date_col: Column | str, time_col: Column | str) -> Column:
    """``M/D/YYYY`` plus ``H:MM`` (one- or two-digit fields) as a timestamp; null when invalid.

    Both are joined by a bar, which no timestamp holds, so only text of the right shape is
    rewritten into one that the cast accepts.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.regexp_replace(F.concat(d, F.lit("|"), t), US_SCHEDULE, "$3-$1-$2 $4:$5").try_cast("timestamp_ntz")


def parse_iso_seconds(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp; null when invalid (fixed-width fields)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_SECONDS), c.try_cast("timestamp_ntz"))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp (no zone involved)."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def micros_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in microseconds, by wall-clock interval arithmetic.

    ``timestamp_diff`` on zone-less timestamps goes through the session time zone, so across a
    daylight-saving change it would be off by an hour; interval fields are zone-free.
    """
    iv = later - earlier

    def part(name: str) -> Column:
        return F.extract(F.lit(name), iv)

    whole_minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return whole_minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def utc_to_local(ts: Column, zone: Column) -> Column:
    """Convert a UTC wall-clock timestamp to the wall clock of ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def clock_text(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a zone-less timestamp, from its fields.

    ``date_format`` goes through the session time zone and would shift a wall-clock time that
    falls in a daylight-saving gap (02:58 becomes 03:58); the fields do not.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(c), F.minute(c), F.second(c)))


def datetime_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less timestamp, from its fields (see :func:`clock_text`)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    date = F.format_string("%04d-%02d-%02d", F.year(c), F.month(c), F.dayofmonth(c))
    return F.when(c.isNotNull(), F.concat(date, F.lit(" "), clock_text(c)))


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zone-less timestamp, from its fields."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))
