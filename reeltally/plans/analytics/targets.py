"""Revenue versus target by handle and calendar month, counting each sale and target once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    explode,
    last_day,
    lit,
    sequence,
    when,
    zeroifnull,
)

from reeltally.functions.channels import target_lookup_name
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import month_start, parse_month_label
from reeltally.functions.metrics import safe_divide, sum_or_zero
from reeltally.functions.numbers import parse_money
from reeltally.operators.unions import union_all
from reeltally.operators.windows import daily_window
from reeltally.rules import ChannelRules

TARGET_MONTH_KEY = ["target_name", "month_start"]


def with_target_keys(tiktok_orders: DataFrame, rules: ChannelRules) -> DataFrame:
    """Add the ``target_name`` and ``month_start`` keys, dropping orders with a null name or date."""
    return tiktok_orders.filter(all_not_null("channel_name", "log_date")).withColumns(
        {
            "target_name": target_lookup_name(col("channel_name"), rules.target_handle),
            "month_start": month_start("log_date"),
        }
    )


def get_monthly_targets(targets: DataFrame) -> DataFrame:
    """Return the maximum parseable ``target_revenue`` per target name and valid month."""
    return (
        targets.select(
            col("channel_name").alias("target_name"),
            parse_month_label(col("month_label")).alias("month_start"),
            parse_money("target_revenue").alias("target_revenue"),
        )
        .filter(all_not_null(*TARGET_MONTH_KEY))
        .groupBy(*TARGET_MONTH_KEY)
        .agg(F.max("target_revenue").alias("target_revenue"))
    )


def target_coverage(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute target attainment, including targets without sales and sales without targets."""
    actual = col("actual_revenue")
    target = col("target_revenue")
    status = when(target > 0, when(actual >= target, "met").otherwise("missed"))
    return (
        union_all([sales.select(*TARGET_MONTH_KEY, "revenue"), targets])
        .groupBy(*TARGET_MONTH_KEY)
        .agg(
            sum_or_zero("revenue").alias("actual_revenue"),
            F.max(target).alias("target_revenue"),
        )
        .withColumn("achievement_rate", safe_divide(actual, target) * 100)
        .withColumn("status", status.otherwise("no_target"))
    )


def month_pacing(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute month-to-date revenue pacing for every day of each month with a positive target."""
    target = col("target_revenue").cast("double")
    month_to_date = col("month_to_date")
    day = dayofmonth("log_date")
    days_in_month = dayofmonth(last_day("month_start"))
    daily_revenue = sales.groupBy("target_name", "log_date").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        targets.filter(target > 0)
        .withColumn("days_in", explode(sequence(lit(0), days_in_month - 1)))
        .withColumn("log_date", date_add("month_start", "days_in"))
        .join(daily_revenue, ["target_name", "log_date"], "left")
        .withColumn(
            "month_to_date",
            zeroifnull(F.sum("revenue").over(daily_window(*TARGET_MONTH_KEY))),
        )
        .select(
            "target_name",
            "log_date",
            "month_to_date",
            (target * day / days_in_month).alias("expected_to_date"),
            (month_to_date * days_in_month / day).alias("projected_revenue"),
            (month_to_date * days_in_month >= target * day).alias("on_track"),
        )
    )
