"""Daily revenue forecasts per channel, and a regression of revenue on engagement."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    date_add,
    datediff,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from reeltally.functions.columns import all_not_null
from reeltally.functions.metrics import clamp_non_negative, log_scale, sum_or_zero
from reeltally.functions.numbers import is_finite
from reeltally.operators.aggregates import agg_daily_engagement
from reeltally.operators.projections import create_empty_df
from reeltally.plans.analytics.channels import CHANNEL_DAY_KEY
from reeltally.plans.predictive.fitting import HoldoutMetrics, publish_predictions
from reeltally.session import materialize
from reeltally.sources.warehouse import Warehouse

PREDICTIONS = "revenue_forecasts"

_HISTORY_DAYS = 28
_HALF_LIFE_DAYS = 21
_REGRESSION_TERMS = {
    "views": "total_views",
    "engagement": "total_engagement",
    "new_videos": "new_videos",
}
_COEFFICIENTS_SCHEMA = {
    "term": "string",
    "coefficient": "double",
    "observations": "bigint",
}


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's revenue across all channels relative to the mean, Monday first."""
    weekday_revenue = history.groupBy(F.weekday("log_date")).agg(
        F.sum(clamp_non_negative("revenue"))
    )
    totals = dict(weekday_revenue.collect())
    mean = sum(totals.values()) / 7
    return [totals.get(weekday, 0.0) / mean if mean else 1.0 for weekday in range(7)]


def forecast(
    daily_revenue: DataFrame, cutoff: datetime.date, horizon: int = 14
) -> DataFrame:
    """Forecast ``horizon`` days from the cutoff for each channel with sales in the history window.

    A channel's daily revenue is too noisy to carry forward, so its level is an exponentially
    weighted mean and weekly seasonality is pooled across all channels. The ``baseline`` is a
    seasonal naive forecast that repeats the channel's last seven days.
    """
    start_date, end_date = (
        cutoff + datetime.timedelta(days) for days in (-_HISTORY_DAYS, horizon - 1)
    )
    in_range = daily_revenue.filter(
        all_not_null("channel_key") & col("log_date").between(start_date, end_date)
    )
    channel_days = materialize(
        in_range.select(*CHANNEL_DAY_KEY, "revenue"), "revenue-days"
    )
    offset = datediff("log_date", lit(cutoff))
    days_ahead = col("ahead")
    is_training_row = (offset < 0) & is_finite(col("revenue"))

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weight = F.pow(decay, -offset) / sum(
        decay**age for age in range(1, _HISTORY_DAYS + 1)
    )
    level = clamp_non_negative(F.sum(when(is_training_row, weight * col("revenue"))))
    seasonality = get(
        lit(_compute_weekday_factors(channel_days.filter(is_training_row))),
        F.weekday("log_date"),
    )

    def revenue_at_offset(day_offset: Column) -> Column:
        return zeroifnull(try_element_at("by_offset", day_offset))

    return (
        channel_days.groupBy("channel_key")
        .agg(
            level.alias("level"),
            F.min(offset).alias("first_offset"),
            map_from_entries(collect_list(struct(offset, "revenue"))).alias(
                "by_offset"
            ),
        )
        .filter(col("first_offset") < 0)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn("log_date", date_add(lit(cutoff), days_ahead))
        .select(
            *CHANNEL_DAY_KEY,
            revenue_at_offset(days_ahead).alias("actual_revenue"),
            (col("level") * seasonality).alias("forecast_revenue"),
            revenue_at_offset(days_ahead % 7 - 7).alias("baseline"),
        )
    )


def publish_forecast(
    daily_revenue: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> HoldoutMetrics:
    """Publish the forecast starting at ``cutoff`` and return its mean squared error."""
    scored = forecast(daily_revenue, cutoff)
    actual = col("actual_revenue")
    return publish_predictions(
        warehouse,
        PREDICTIONS,
        scored,
        lambda prediction: (prediction - actual) ** 2,
        "forecast_revenue",
    )


def fit_engagement_regression(
    deltas: DataFrame, daily_revenue: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Regress daily channel revenue on views, engagement and new videos, all log-scaled.

    A single aggregation computes the means and covariances for the closed-form ridge solution.
    """
    observations = (
        agg_daily_engagement(deltas.filter(all_not_null(*CHANNEL_DAY_KEY)))
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            *[
                sum_or_zero(source_col).alias(term)
                for term, source_col in _REGRESSION_TERMS.items()
            ]
        )
        .join(
            daily_revenue.select(*CHANNEL_DAY_KEY, "revenue"), CHANNEL_DAY_KEY, "left"
        )
        .select(
            *[log_scale(name).alias(name) for name in (*_REGRESSION_TERMS, "revenue")]
        )
    )
    variables = observations.columns
    count, means, covariances = observations.agg(
        F.count("*"),
        array(*[avg(name) for name in variables]),
        array(
            *[covar_pop(term, name) for term in _REGRESSION_TERMS for name in variables]
        ),
    ).first()
    if not count:
        return create_empty_df(deltas.sparkSession, _COEFFICIENTS_SCHEMA)

    scatter = count * np.reshape(covariances, (len(_REGRESSION_TERMS), len(variables)))
    slopes = np.linalg.solve(
        scatter[:, :-1] + l2_penalty * np.eye(len(_REGRESSION_TERMS)), scatter[:, -1]
    )
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(_REGRESSION_TERMS, slopes)),
    }
    term_structs = [
        struct(lit(term), lit(float(value))) for term, value in coefficients.items()
    ]
    output_cols = inline(array(*term_structs)), lit(count).cast("bigint")
    return deltas.sparkSession.range(1).select(*output_cols).toDF(*_COEFFICIENTS_SCHEMA)
