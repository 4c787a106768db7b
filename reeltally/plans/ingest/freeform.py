"""Purchase date parsing for standard formats, with an optional free-form fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from reeltally.config import DEFAULTS, Settings
from reeltally.functions import dates, freeform_dates, numbers
from reeltally.functions.text import null_to_empty, strip


def _with_purchase_timestamp(resolved: DataFrame) -> DataFrame:
    """Add ``instant`` by parsing ``date_text`` as an epoch, or else as an ISO or day-first date."""
    timestamp = coalesce(
        dates.parse_epoch(col("_number")), dates.parse_text_date(col("_text"))
    )
    # Intermediate columns keep the generated code small enough for the JVM to compile.
    temp_cols = {
        "_number": numbers.parse_number("date_text"),
        "_text": strip("date_text"),
    }
    return (
        resolved.withColumns(temp_cols)
        .withColumn("instant", timestamp)
        .drop(*temp_cols)
    )


def parse_standard_dates(
    resolved: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``log_date``, which is null unless ``date_text`` is in a standard format."""
    business_date = dates.to_business_date(col("instant"), settings.time_zone)
    return (
        _with_purchase_timestamp(resolved)
        .withColumn("log_date", business_date)
        .drop("instant")
    )


def parse_freeform_dates(
    resolved: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse ``date_text`` in any supported format, adding ``log_date`` and ``date_style``.

    Dates that the standard parser accepts keep their value and are labeled ``standard``, so the
    fallback patterns only run on the few remaining rows. Unparseable text is labeled ``unreadable``
    and blank text ``missing``. As in the standard parser, a time without a time zone is UTC.
    """
    standard_ts = col("instant")
    normalized_text = col("_words")
    parsed = col("_reading")
    midnight_ts = unix_date(parsed["day"]).cast("bigint") * dates.SECONDS_PER_DAY
    fallback_ts = midnight_ts + freeform_dates.parse_time_of_day("date_text")
    date_style = (
        when(strip(null_to_empty("date_text")) == "", "missing")
        .when(col("log_date").isNull(), "unreadable")
        .otherwise(coalesce(parsed["style"], lit("standard")))
    )
    parse_expr = when(
        normalized_text.isNotNull(),
        freeform_dates.parse_freeform_date("date_text", normalized_text),
    )
    return (
        _with_purchase_timestamp(resolved)
        .withColumn(
            "_words",
            when(standard_ts.isNull(), freeform_dates.normalize_date_text("date_text")),
        )
        .withColumn("_reading", parse_expr)
        .withColumn(
            "instant", when(parsed.isNull(), standard_ts).otherwise(fallback_ts)
        )
        .withColumn(
            "log_date", dates.to_business_date(col("instant"), settings.time_zone)
        )
        .withColumn("date_style", date_style)
        .drop("instant", "_words", "_reading")
    )
