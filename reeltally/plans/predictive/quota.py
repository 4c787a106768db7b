"""Mid-month prediction of which editors are likely to miss their monthly quota."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import month_start
from reeltally.operators.windows import previous_month_value
from reeltally.plans.predictive.fitting import (
    HoldoutMetrics,
    LinearModel,
    sigmoid,
    publish_predictions,
)
from reeltally.sources.warehouse import Warehouse

MODEL_NAME = "quota_miss_model"
PREDICTIONS = "quota_warnings"

MID_MONTH_DAY = 15


@dataclass(frozen=True)
class QuotaMissModel(LinearModel):
    """Predicts the log odds of a missed quota. The baseline is the training ``miss_rate``."""

    miss_rate: float = 0.5


def build_quota_examples(posts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one labeled example per channel, editor and month that has a post by mid-month."""
    editor_keys = ["channel_key", "editor_name"]
    early_posts = col("early_posts")
    return (
        posts.filter(all_not_null("video_id", *editor_keys))
        .groupBy(*editor_keys, month_start("published_date").alias("month_start"))
        .agg(
            count_if(dayofmonth("published_date") <= MID_MONTH_DAY).alias(
                "early_posts"
            ),
            count("*").alias("posts"),
        )
        .select(
            *editor_keys,
            "month_start",
            early_posts,
            zeroifnull(previous_month_value("posts", *editor_keys)).alias(
                "posts_before"
            ),
            (early_posts >= settings.monthly_quota).alias("already_met"),
            (col("posts") < settings.monthly_quota).alias("missed"),
        )
        .filter(early_posts > 0)
    )


def _build_features() -> dict[str, Column]:
    return {
        "pace": log("early_posts"),
        "habit": log1p("posts_before"),
        "newcomer": (col("posts_before") == 0).cast("double"),
    }


def train(examples: DataFrame, month: datetime.date, warehouse: Warehouse) -> None:
    """Train the model on the examples before ``month`` and save it."""
    train_df = examples.filter(col("month_start") < month)
    label = col("missed").cast("double").alias("label")
    not_yet_met = ~col("already_met")
    not_yet_met_count, miss_rate = train_df.agg(
        count_if(not_yet_met), avg(label)
    ).first()
    model = QuotaMissModel()
    if not_yet_met_count:
        # Collapse identical examples into one weighted row, so each iteration scans very few rows.
        features = _build_features()
        weighted_df = (
            train_df.filter(not_yet_met)
            .withColumns(features)
            .groupBy(*features, label)
            .count()
        )
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
        model = QuotaMissModel(miss_rate=miss_rate).fitted(
            estimator, weighted_df, features
        )
    model.save(warehouse, MODEL_NAME)


def predict(
    examples: DataFrame, month: datetime.date, warehouse: Warehouse
) -> HoldoutMetrics:
    """Score the examples for ``month`` with the saved model and publish the predictions."""
    model = QuotaMissModel.load(warehouse, MODEL_NAME)
    miss_probability = when(col("already_met"), 0.0).otherwise(sigmoid(model.score()))
    scored = (
        examples.filter(col("month_start") == month)
        .withColumns(_build_features())
        .select(
            "channel_key",
            "editor_name",
            "early_posts",
            "missed",
            miss_probability.alias("p_miss"),
        )
        .withColumn("baseline", lit(model.miss_rate))
    )
    label = col("missed").cast("double")
    return publish_predictions(
        warehouse,
        PREDICTIONS,
        scored,
        lambda prediction: (prediction - label) ** 2,
        "p_miss",
    )
