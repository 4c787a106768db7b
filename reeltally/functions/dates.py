"""Column functions for purchase dates, month labels and calendar periods.

Timestamps are represented as integer epoch seconds, so no result depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    inline,
    lit,
    month,
    regexp_replace,
    replace,
    struct,
    substring,
    timestamp_seconds,
    trim,
    trunc,
    unix_seconds,
    when,
    year,
    zeroifnull,
)

from reeltally.functions.text import full_match_or_null

WEEKLY = "WEEKLY"
MONTHLY = "MONTHLY"
PERIOD_UNITS = {WEEKLY: "week", MONTHLY: "month"}

# Numbers above the first threshold are epoch seconds; above the second, epoch milliseconds.
EPOCH_SECONDS_THRESHOLD = 10**9
EPOCH_MILLISECONDS_THRESHOLD = 10**12

# Timestamps outside this range are treated as data entry errors.
MIN_EPOCH_SECONDS = int(datetime(1678, 1, 1, tzinfo=UTC).timestamp())
MAX_EPOCH_SECONDS = int(datetime(2262, 4, 11, 23, 59, 59, tzinfo=UTC).timestamp())

SECONDS_PER_DAY = 86_400

_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = rf"\A(\d{{4}}-\d\d-\d\d)(?:([T ]\d\d:\d\d)(?:(:\d\d)(?:\.\d+)?)?(?:Z|{_OFFSET_PATTERN})?)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)([/.-])(\d\d?)\2(\d{4})( \d\d?:\d\d(?::\d\d)?)?\z"
_MONTH_LABEL_PATTERN = r"\A(?:T|Tháng )([1-9]|1[0-2])/([1-9]\d{3})\z"


def ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch seconds."""
    return (utc_time - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def parse_epoch(number: Column) -> Column:
    """Normalize epoch seconds or milliseconds to seconds. Out-of-range values return null."""
    seconds = when(number > EPOCH_MILLISECONDS_THRESHOLD, number / 1000).otherwise(
        number
    )
    return when(
        (number > EPOCH_SECONDS_THRESHOLD) & (seconds < MAX_EPOCH_SECONDS + 1),
        floor(seconds),
    )


def parse_text_date(text: Column) -> Column:
    """Parse a stripped ISO or day-first date, with an optional time, to epoch seconds.

    The offset defaults to UTC and the time to midnight. The format is detected per row.
    """
    iso = when(text.rlike(_ISO_PATTERN), regexp_replace(text, _ISO_PATTERN, "$1$2$3"))
    normalized = iso.when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1$5"),
    )
    offset = full_match_or_null(substring(text, -6, 6), _OFFSET_PATTERN).cast(
        "interval hour to minute"
    )
    return ntz_to_timestamp(normalized.try_cast("timestamp_ntz")) - 60 * zeroifnull(
        offset.cast("bigint")
    )


def to_business_date(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to a date in ``time_zone``. Out-of-range values return null."""
    valid_seconds = when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds
    )
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(valid_seconds), time_zone)
    )
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date. Invalid dates and other formats return null."""
    return full_match_or_null(trim(text), r"(?!0000)\d{4}-\d\d-\d\d").try_cast("date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return period_start(day, WEEKLY)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return period_start(day, MONTHLY)


def period_start(day: Column | str, period_type: str) -> Column:
    """Truncate a date to the first day of its ``WEEKLY`` or ``MONTHLY`` period."""
    return trunc(day, PERIOD_UNITS[period_type])


def explode_periods(
    day: Column | str, period_types: tuple[str, ...] = (WEEKLY, MONTHLY)
) -> Column:
    """Explode a row into one row per period type, adding ``period_start`` and ``period_type``."""
    periods = [
        struct(
            period_start(day, period_type).alias("period_start"),
            lit(period_type).alias("period_type"),
        )
        for period_type in period_types
    ]
    return inline(array(*periods))


def shorten_month_label(label: Column | str) -> Column:
    """Convert ``Tháng 4/2026`` to ``T4/2026``, the format that targets use."""
    return replace(label, lit("Tháng "), lit("T"))


def format_month_label(day: Column | str) -> Column:
    """Format a date as a month label, such as ``T4/2026``."""
    return concat(lit("T"), month(day), lit("/"), year(day))


def parse_month_label(label: Column) -> Column:
    """Parse a strict ``T4/2026`` or ``Tháng 4/2026`` label to the first day of its month."""
    first_day = regexp_replace(label, _MONTH_LABEL_PATTERN, "$2-$1-01").try_cast("date")
    return when(label.rlike(_MONTH_LABEL_PATTERN), first_day)
