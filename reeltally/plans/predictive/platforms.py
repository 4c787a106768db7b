"""Predict the source platform of untagged orders.

Channel name and product type both correlate with the platform. The model consists of tagged order
counts per value of each feature. The number of channels grows with the business, so the model is
stored as a table and joined at scoring time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    log,
    lower,
    when,
    zeroifnull,
)

from reeltally.config import INSTAGRAM, PLATFORMS
from reeltally.plans.predictive.fitting import (
    HoldoutMetrics,
    sigmoid,
    publish_predictions,
)
from reeltally.sources.warehouse import Warehouse

MODEL_NAME = "platform_model"
PREDICTIONS_TABLE = "platform_predictions"

# Smoothing strength: the order count at which a feature value's own rate and the prior weigh equally.
_PRIOR_PSEUDOCOUNTS = {"channel_name": 2, "product_type": 20}


def _is_training_order(cutoff: datetime.date) -> Column:
    return (col("platform").isin(*PLATFORMS) & (col("log_date") < cutoff)).eqNullSafe(
        True
    )


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def train(orders: DataFrame, cutoff: datetime.date, warehouse: Warehouse) -> None:
    """Train on tagged orders sold before ``cutoff`` and publish the model."""
    feature_map_args = [
        expr for name in _PRIOR_PSEUDOCOUNTS for expr in (lit(name), lower(name))
    ]
    counts = (
        orders.filter(_is_training_order(cutoff))
        .select(
            "platform", explode(create_map(*feature_map_args)).alias("clue", "value")
        )
        .groupBy("clue", "value")
        .agg(
            count("*").alias("seen"),
            count_if(col("platform") == INSTAGRAM).alias("hits"),
        )
    )
    warehouse.replace_table(MODEL_NAME, counts)


def score(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_instagram`` and ``baseline``, the Instagram rate across all training orders.

    Each feature shifts the log odds from the prior toward its value's smoothed rate. Values not
    seen in training have no effect.
    """
    product_counts = model.filter(col("clue") == "product_type")
    total_count, instagram_count = (
        product_counts.agg(F.sum("seen"), F.sum("hits")).fillna(0).first()
    )
    prior = lit((instagram_count + 1) / (total_count + 2))
    scored = orders.withColumn("_log_odds", _logit(prior))
    for feature, pseudocount in _PRIOR_PSEUDOCOUNTS.items():
        smoothed_rate = (col("hits") + pseudocount * prior) / (
            col("seen") + pseudocount
        )
        log_odds_shifts = model.filter(col("clue") == feature).select(
            col("value").alias("_value"),
            (_logit(smoothed_rate) - _logit(prior)).alias("_shift"),
        )
        scored = (
            scored.join(log_odds_shifts, lower(feature) == col("_value"), "left")
            .withColumn("_log_odds", col("_log_odds") + zeroifnull("_shift"))
            .drop("_value", "_shift")
        )
    return scored.select(
        *orders.columns,
        sigmoid(col("_log_odds")).alias("p_instagram"),
        lit(instagram_count / total_count if total_count else 0.5).alias("baseline"),
    )


def predict(
    orders: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> HoldoutMetrics:
    """Score orders outside the training set with the saved model and publish the predictions."""
    platform = col("platform")
    label = when(platform.isin(*PLATFORMS), (platform == INSTAGRAM).cast("double"))
    scored = score(
        orders.filter(~_is_training_order(cutoff)), warehouse.read(MODEL_NAME)
    )
    return publish_predictions(
        warehouse,
        PREDICTIONS_TABLE,
        scored,
        lambda prediction: (prediction - label) ** 2,
        "p_instagram",
    )
