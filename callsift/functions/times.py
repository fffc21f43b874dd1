"""Timestamp parsing and date/time helpers. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyy-MM-dd or dd-MM-yyyy, followed by HH:mm or HH:mm:ss.
_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_YEAR_LAST_PATTERN = r"\d\d-\d\d-(?!0000)\d{4}"
_DATE_PATTERN = f"(?:{_YEAR_FIRST_PATTERN}|{_YEAR_LAST_PATTERN})"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

_MICROS_PER_DAY = 86_400_000_000


def _parse_timestamp(text: Column, pattern: str, month_first: bool) -> Column:
    """Parse with one regex check and one cast, which is much cheaper than trying each format in turn."""
    text = F.trim(text)
    first_part = F.substring(text, 1, 2)
    second_part = F.substring(text, 4, 2)
    month, day = (first_part, second_part) if month_first else (second_part, first_part)
    reordered = F.concat(
        F.concat_ws("-", F.substring(text, 7, 4), month, day), F.substring(text, 11, 9)
    )
    iso_text = F.when(F.substring(text, 3, 1) == "-", reordered).otherwise(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("timestamp_ntz"))


def parse_call_time(text: Column, month_first: bool = False) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``. Return null unless it has both a valid date and a valid time."""
    return _parse_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", month_first)


def parse_report_date(text: Column, month_first: bool = False) -> Column:
    """Parse ``text`` as a date, allowing an optional time. Return null if invalid."""
    return _parse_timestamp(
        text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?", month_first
    ).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date. Return null if invalid."""
    return F.when(text.rlike(rf"\A{_YEAR_FIRST_PATTERN}\z"), text.try_cast("date"))


def lacks_seconds(text: Column) -> Column:
    """Return whether a valid call time string has only minute precision."""
    return F.length(F.trim(text)) == len("yyyy-MM-dd HH:mm")


def second_of_day(timestamp: Column) -> Column:
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def is_night(hour: Column) -> Column:
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def utc_day(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day) * _MICROS_PER_DAY)
