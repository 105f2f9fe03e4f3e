"""Timestamp parsing and bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsbeat.functions.binding import bind

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"T\d\d:\d\d:\d\d"
_OFFSET = r"(Z|[+-]\d\d:?\d\d)"

# A calendar date, with or without separators, and optionally a time to any precision and an offset.
_ISO_TIME = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)

# An ISO week date (year, week, weekday) or ordinal date (year, day of year).
_WEEK_OR_ORDINAL_DATE = r"\A(\d{4})(-?)(?:W(\d\d)\2([1-7])|(\d{3}))(?=T|\z)"


def parse_offset_time(text: Column) -> Column:
    """Parse exactly `yyyy-MM-ddTHH:mm:ss` plus `Z`, `±hhmm` or `±hh:mm`; otherwise return null."""
    return F.when(
        text.rlike(rf"\A{_DATE}{_TIME_OF_DAY}{_OFFSET}\z"), text.try_cast("timestamp")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Return null for invalid input.

    Supports calendar, week and ordinal dates in both basic and extended format, with a period or
    comma before fractional seconds.
    """
    calendar_text = F.when(
        text.rlike(_WEEK_OR_ORDINAL_DATE), bind(text, _to_calendar_date)
    ).otherwise(text)
    extended_text = F.regexp_replace(
        F.regexp_substr(calendar_text, F.lit(_ISO_TIME)),
        _ISO_TIME,
        r"$1-$3-$4T$5:$6:$7.$8\0$9",
    )
    zero_filled = F.regexp_replace(extended_text, r"(?<=[T:])(?=[:.])", "00")
    normalized = F.when(
        text.rlike(rf"\A{_DATE}{_TIME_OF_DAY}{_OFFSET}\z"), text
    ).otherwise(F.regexp_replace(zero_filled, r"(\.\d+)\z", "$1Z"))
    return normalized.try_cast("timestamp")


def _to_calendar_date(text: Column) -> Column:
    """Convert a leading week or ordinal date to a calendar date, or return null if out of range."""
    year, week, weekday, day_of_year = (
        F.regexp_extract(text, _WEEK_OR_ORDINAL_DATE, group).try_cast("int")
        for group in (1, 3, 4, 5)
    )
    # ISO week 1 contains January 4, and a week belongs to the year of its Thursday.
    january_4 = F.make_date(year, F.lit(1), F.lit(4))
    thursday = F.date_add(F.trunc(january_4, "week"), 7 * week - 4)
    anchor = F.coalesce(thursday, F.date_add(january_4, day_of_year - 4))
    date = F.date_add(anchor, F.coalesce(weekday - 4, F.lit(0))).cast("string")
    return F.when(
        F.year(anchor) == year,
        F.regexp_replace(text, F.lit(_WEEK_OR_ORDINAL_DATE), date),
    )


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate the timestamp to whole seconds."""
    return F.date_trunc("second", timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the start of the timestamp's UTC hour."""
    return F.timestamp_seconds(time_bucket_index(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_month_name(timestamp: Column | str) -> Column:
    """Format the timestamp's UTC month as `yyyy-MM`."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")
