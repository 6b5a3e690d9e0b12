"""Timestamp parsing and bucketing by date, week and hour.

Calendar fields are computed in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    element_at,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Larger gaps between records, such as those caused by placeholder dates, count as series breaks.
MAX_GAP_DAYS = 366

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|{_OFFSET})\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates."""
    # Casting supports offsets only up to 18 hours, whereas RFC 3339 allows up to 23:59.
    wall_clock = regexp_replace(text, rf"{_OFFSET}\z", "Z").try_cast("timestamp_ltz")
    offset = text.substr(-6, 6).try_cast("interval hour to minute")
    timestamp = coalesce(text.try_cast("timestamp_ltz"), wall_clock - offset)
    return when(text.rlike(_RFC_3339), timestamp)


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in `time_zone`."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def week_label(monday: Column) -> Column:
    """A week's first and last day, such as `2024-12-30/2025-01-05`."""
    return concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def day_number(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Used as a sort key in reports."""
    return weekday(date) + 1


def day_name(iso_weekday: Column) -> Column:
    """Return the full English weekday name for a `day_number` value."""
    return element_at(lit(list(WEEKDAYS)), iso_weekday)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)
