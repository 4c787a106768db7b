"""Parse free-form purchase dates, which ingestion accepts only when ``freeform_dates`` is enabled.

Each format is a regex that reorders the text into year, month and day. The first format that
yields a valid date is used, and day-first formats take precedence over month-first ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_add,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from reeltally.functions.numbers import parse_number

# English month names and their abbreviations, in calendar order.
MONTH_NAMES = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t(?:ember)?)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)

# Weekdays, ordinal suffixes and filler words, in English and Vietnamese.
_NOISE_PATTERN = (
    r"(?U)\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?"
    r"|thứ (?:[2-7]|hai|ba|tư|năm|sáu|bảy)|chủ nhật"
    r"|the|of|at|ngày|ngay|tháng|thang|thg|năm|nam|lúc)\b"
    r"|(?<=\d)(?:st|nd|rd|th)\b"
)
# An offset must include minutes unless it follows UTC or GMT, to avoid matching a date's start.
_OFFSET_PATTERN = (
    r"(?:(?<=utc|gmt)|\s*(?=[+-]\d\d:?\d\d\b))([+-])(\d\d?)(?::?(\d\d))?(?![/.\-]\d)"
)
_TIME_PATTERN = (
    r"(?:(?<=\d)t|\A|\s)(\d\d?)[:h](\d\d)(?::(\d\d)(?:\.\d+)?)?\s*([ap]m)?"
    rf"(?:\s*(?:z|utc|gmt))?(?:{_OFFSET_PATTERN})?\b"
)

# Two-digit years below the pivot map to 20xx, and the rest to 19xx.
CENTURY_PIVOT = 69

# Spreadsheet serial dates count days from this origin. The range covers the years 2000 to 2099.
_SERIAL_ORIGIN = "1899-12-30"
_SERIAL_RANGE = (36_526, 73_050)


class DateFormat(NamedTuple):
    """A date format: a regex over normalized text, and the order of its year, month, day groups."""

    name: str
    pattern: str
    order: str


_YEAR_PATTERN = r"(\d{4}|\d\d)"
DATE_FORMATS = (
    DateFormat("month_name", rf"(\d\d?) m(\d\d?) {_YEAR_PATTERN}", "$3-$2-$1"),
    DateFormat("month_name", rf"m(\d\d?) (\d\d?) {_YEAR_PATTERN}", "$3-$1-$2"),
    DateFormat("month_name", r"(\d{4}) m(\d\d?) (\d\d?)", "$1-$2-$3"),
    DateFormat("year_first", r"(\d{4}) (\d\d?) (\d\d?)", "$1-$2-$3"),
    DateFormat("year_first", r"((?:19|20)\d\d)(\d\d)(\d\d)", "$1-$2-$3"),
    DateFormat("day_first", rf"(\d\d?) (\d\d?) {_YEAR_PATTERN}", "$3-$2-$1"),
    DateFormat("day_first", r"(\d\d)(\d\d)((?:19|20)\d\d)", "$3-$2-$1"),
    DateFormat("month_first", rf"(\d\d?) (\d\d?) {_YEAR_PATTERN}", "$3-$1-$2"),
)


def normalize_date_text(text: Column | str) -> Column:
    """Normalize a date to numbers and month tokens: ``3rd of April, 26`` becomes ``3 m4 26``."""
    normalized = regexp_replace(
        regexp_replace(lower(text), _TIME_PATTERN, " "), _NOISE_PATTERN, " "
    )
    for number, name in enumerate(MONTH_NAMES, start=1):
        normalized = regexp_replace(
            normalized, rf"(?<!\p{{L}}){name}(?!\p{{L}})", f" m{number} "
        )
    return trim(regexp_replace(normalized, r"(?U)[\s/.,'\-]+", " "))


def parse_time_of_day(text: Column | str) -> Column:
    """Parse the time in a date string to seconds from midnight UTC: 0 if absent, null if invalid."""

    def extract_group(group: int) -> Column:
        return regexp_extract(lower(text), _TIME_PATTERN, group)

    hour, minute, second, zone_hours, zone_minutes = (
        zeroifnull(extract_group(group).try_cast("int")) for group in (1, 2, 3, 6, 7)
    )
    am_pm = extract_group(4)
    hour_24 = when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + (am_pm == "pm").cast("int") * 12
    )
    offset_minutes = when(extract_group(5) == "-", -1).otherwise(1) * (
        zone_hours * 60 + zone_minutes
    )
    is_valid = (
        (hour_24 < 24)
        & (greatest(minute, second, zone_minutes) < 60)
        & (zone_hours <= 18)
    )
    return when(is_valid, (hour_24 * 60 + minute - offset_minutes) * 60 + second)


def _parse_with_format(normalized_text: Column, date_format: DateFormat) -> Column:
    pattern = rf"\A{date_format.pattern}\z"
    ymd = regexp_replace(normalized_text, pattern, date_format.order)
    short_year = regexp_extract(ymd, r"\A(\d\d)-", 1).try_cast("int")
    century = when(short_year < CENTURY_PIVOT, "20").when(short_year.isNotNull(), "19")
    return when(
        normalized_text.rlike(pattern), concat_ws("", century, ymd).try_cast("date")
    )


def parse_freeform_date(text: Column | str, normalized_text: Column) -> Column:
    """Return a ``(day, style)`` struct for the first format that yields a valid date, or null.

    Relative dates such as "yesterday" are not parsed, because their entry date is unknown.
    """
    serial = parse_number(text)
    serial_date = date_add(lit(_SERIAL_ORIGIN).cast("date"), serial.cast("int"))
    candidates = [("sheet_serial", when(serial.between(*_SERIAL_RANGE), serial_date))]
    candidates += [
        (fmt.name, _parse_with_format(normalized_text, fmt)) for fmt in DATE_FORMATS
    ]
    structs = [
        struct(day.alias("day"), lit(name).alias("style")) for name, day in candidates
    ]
    return get(
        F.filter(array(*structs), lambda candidate: candidate["day"].isNotNull()), 0
    )
