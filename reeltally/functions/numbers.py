"""Parse numbers from manually entered text.

Spark's casts accept ``500d``, ``NaN`` and ``inf``, so each parser validates the format first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, trim, when

from reeltally.functions.text import full_match_or_null, strip

MONEY_TYPE = "decimal(38,6)"

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal as a double. Values with separators, units or other text are null."""
    number = full_match_or_null(strip(text), _DECIMAL_PATTERN).cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow to infinity into NaN.
    return nanvl(number % math.inf, lit(None))


def coerce_amount(text: Column | str) -> Column:
    """Parse an amount, defaulting to 0 if it is null or unparseable."""
    return coalesce(parse_number(text), lit(0.0))


def count_devices(boxes: Column | str, routers: Column | str) -> Column:
    """Sum boxes and routers, then truncate toward zero. Returns null on 32-bit overflow."""
    return (coerce_amount(boxes) + coerce_amount(routers)).try_cast("int")


def parse_money(text: Column | str) -> Column:
    """Parse a decimal to six places, rounding half up. Returns null if invalid or too large."""
    number = full_match_or_null(trim(text), _DECIMAL_PATTERN)
    # Rescaling a decimal such as 1e-999999999 would exhaust the executor's memory.
    rounds_to_zero = F.abs(number.cast("double")) < 1e-7
    return when(rounds_to_zero, lit(0).cast(MONEY_TYPE)).otherwise(
        number.try_cast(MONEY_TYPE)
    )


def parse_count(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. Any other input returns null."""
    return full_match_or_null(trim(text), _INTEGER_PATTERN).try_cast("bigint")
