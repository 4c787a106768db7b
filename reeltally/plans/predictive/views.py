"""Video view models: first-week views forecast from the first day, and view decay rates."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from reeltally.functions.metrics import clamp_non_negative
from reeltally.operators.dedup import keep_first_per_group
from reeltally.operators.windows import (
    calendar_range_window,
    median_from_distribution,
    compute_value_distribution,
)
from reeltally.plans.analytics.videos import compute_one_day_gains
from reeltally.plans.predictive.fitting import (
    HoldoutMetrics,
    LinearModel,
    publish_predictions,
)
from reeltally.sources.warehouse import Warehouse

MODEL_NAME = "view_growth_model"
PREDICTIONS = "view_forecasts"

_ENGAGEMENT_COLUMNS = ("total_likes", "total_comments", "total_shares", "total_saves")
# Counter errors and viral spikes are unpredictable. Growth is clipped to these two
# quantiles so that such outliers do not skew the fit away from the typical video.
_GROWTH_QUANTILES = [0.05, 0.95]


@dataclass(frozen=True)
class GrowthModel(LinearModel):
    """Predicts a video's log view growth. The baseline scales early views by ``median_ratio``."""

    low: float = 0.0
    high: float = 0.0
    median_ratio: float = 1.0

    def clipped(self, log_growth: Column) -> Column:
        """Clip log growth to the range ``[low, high]``."""
        return greatest(lit(self.low), least(log_growth, lit(self.high)))


def _video_age_days() -> Column:
    return datediff("log_date", "published_date")


def build_first_week_examples(series: DataFrame) -> DataFrame:
    """Build one example per video, with its views one day after publication as ``early_views``.

    ``launch_views`` holds the views one day earlier, and ``actual_views`` those six days later.
    """

    def views_at_offset(days: int) -> Column:
        return F.max("total_views").over(calendar_range_window("video_id", days, days))

    snapshots = series.select(
        "video_id",
        "log_date",
        "published_date",
        col("total_views").alias("early_views"),
        views_at_offset(-1).alias("launch_views"),
        views_at_offset(6).alias("actual_views"),
        *_ENGAGEMENT_COLUMNS,
    )
    day_one_snapshots = snapshots.filter(
        (_video_age_days() == 1) & (col("early_views") > 0)
    )
    return keep_first_per_group(day_one_snapshots, ["video_id"], ["log_date"])


def _build_features() -> dict[str, Column]:
    """Build log views and log count-to-view ratios. Null or out-of-range counts only set a flag."""
    views = col("early_views")
    features = {"reach": log(views)}
    for name in ("launch_views", *_ENGAGEMENT_COLUMNS):
        log_rate = when(col(name).between(1, views), log(col(name) / views))
        features[f"{name}_rate"] = zeroifnull(log_rate)
        features[f"{name}_unknown"] = log_rate.isNull().cast("double")
    return features


def train(examples: DataFrame, cutoff: datetime.date, warehouse: Warehouse) -> None:
    """Train the model on videos whose first week ended before ``cutoff`` and save it."""
    early_views = col("early_views")
    actual_views = col("actual_views")
    train_df = examples.filter((date_add("log_date", 6) < cutoff) & (actual_views >= 0))
    log_growth = log1p(actual_views) - log1p(early_views)
    # Rounding keeps cardinality low, so the exact quantiles need little memory.
    (quantiles,) = train_df.agg(
        percentile(F.round(log_growth, 3), _GROWTH_QUANTILES)
    ).first()
    model = GrowthModel()
    if quantiles:
        ratios = compute_value_distribution(
            train_df.select((actual_views / early_views).alias("ratio")), [], "ratio"
        )
        (low, high), (median_ratio,) = (
            quantiles,
            ratios.agg(median_from_distribution("ratio")).first(),
        )
        model = GrowthModel(low=low, high=high, median_ratio=median_ratio)
        features = _build_features()
        labeled_df = train_df.withColumns(
            {**features, "label": model.clipped(log_growth)}
        )
        model = model.fitted(
            LinearRegression(solver="normal", regParam=1e-4), labeled_df, features
        )
    model.save(warehouse, MODEL_NAME)


def predict(
    examples: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> HoldoutMetrics:
    """Score videos published on or after ``cutoff`` with the saved model and publish the result."""
    model = GrowthModel.load(warehouse, MODEL_NAME)
    early_views = col("early_views")
    actual_views = col("actual_views")
    log_growth = clamp_non_negative(model.clipped(model.score()))
    scored = (
        examples.filter(col("published_date") >= cutoff)
        .withColumns(_build_features())
        .select(
            "video_id",
            "published_date",
            early_views,
            actual_views,
            (early_views + (early_views + 1.0) * expm1(log_growth)).alias(
                "predicted_views"
            ),
            (early_views * model.median_ratio).alias("baseline"),
        )
    )

    def absolute_log_error(prediction: Column) -> Column:
        return when(actual_views > 0, F.abs(log1p(prediction) - log1p(actual_views)))

    return publish_predictions(
        warehouse, PREDICTIONS, scored, absolute_log_error, "predicted_views"
    )


def view_decay(series: DataFrame, min_distinct_ages: int = 5) -> DataFrame:
    """Fit ``gain = launch_gain / (age + 1) ** decay`` to each video's positive one-day gains.

    ``decay`` is small for evergreen videos and negative for those whose gains are still rising.
    """
    log_gain = log("gain")
    log_age = log1p(_video_age_days())
    return (
        compute_one_day_gains(series)
        .filter((col("gain") > 0) & (_video_age_days() >= 1))
        .groupBy("video_id")
        .agg(
            count("*").alias("points"),
            (0 - regr_slope(log_gain, log_age)).alias("decay"),
            exp(regr_intercept(log_gain, log_age)).alias("launch_gain"),
            count_distinct(_video_age_days()).alias("ages"),
        )
        .filter(col("ages") >= min_distinct_ages)
        .drop("ages")
    )
