"""Capture timestamps: lenient parsing, calendar parts, calendar flags and UUIDs.

Capture stamps are naive local time; no time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form: YYYY-MM-DD HH:MM:SS with an optional 1-6 digit fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_timestamp(col: Column) -> Column:
    """Text to a naive timestamp; any other form, or an impossible calendar time, gives NULL."""
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def date_parts(ts: Column) -> dict[str, Column]:
    """Calendar parts of a timestamp, by output column name."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "date": F.to_date(ts),
        "timestamp": F.substring(ts.cast("string"), 12, 8),  # as written, whatever the session's time zone
        "quarter": F.quarter(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "month_name": F.date_format(ts, "MMMM"),
    }


def is_leap_year(year: Column) -> Column:
    """Gregorian leap-year rule."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def calendar_flags(ts: Column) -> dict[str, Column]:
    """Month, quarter and leap-year flags of a timestamp's date; NULL gives false."""
    d = F.to_date(ts)
    quarter_start = F.trunc(d, "quarter")
    flags = {
        "is_month_start": F.dayofmonth(d) == 1,
        "is_month_end": d == F.last_day(d),
        "is_quarter_start": d == quarter_start,
        "is_quarter_end": d == F.date_sub(F.add_months(quarter_start, 3), 1),
        "is_leap_year": is_leap_year(F.year(d)),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}


def uuid_from_text(text: Column) -> Column:
    """A UUID-formatted (8-4-4-4-12 lowercase hex) digest of a text; equal texts, equal ids."""
    h = F.md5(text)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def timestamp_uuid(ts: Column) -> Column:
    """Repeatable UUID of a capture timestamp; the NULL timestamp has its own value."""
    text = F.coalesce(F.concat(F.lit("ts:"), ts.cast("string")), F.lit("ts:<null>"))
    return uuid_from_text(text)
