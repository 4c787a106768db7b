"""Shared utilities for model persistence, scoring and evaluation against a baseline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit

from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LossFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class PersistedModel:
    """Base class for small sets of parameters or metrics persisted as warehouse metadata."""

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save a new version under ``name``. Earlier versions are retained."""
        warehouse.bookmark(name).update(**asdict(self))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load the latest version saved under ``name``."""
        params = warehouse.bookmark(name).read()
        if not params:
            raise LookupError(f"{name} has not been saved in {warehouse.location}")
        return cls(**params)


def with_feature_vector(df: DataFrame, features: Collection[Column | str]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    return df.withColumn("features", array_to_vector(array(*features)))


@dataclass(frozen=True)
class LinearModel(PersistedModel):
    """A linear model scored as a native column expression. An untrained model scores 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def fitted(
        self, estimator: Estimator, training_df: DataFrame, features: Collection[str]
    ) -> Self:
        """Fit a Spark ML linear estimator and return a copy of this model with its coefficients."""
        spark_model = estimator.fit(with_feature_vector(training_df, features))
        weights = dict(zip(features, spark_model.coefficients.toArray().tolist()))
        return replace(self, intercept=spark_model.intercept, weights=weights)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class HoldoutMetrics(PersistedModel):
    """The mean loss of a model and its baseline, and the number of labelled ``rows`` evaluated."""

    rows: int
    model: float | None
    baseline: float | None


def publish_predictions(
    warehouse: Warehouse,
    name: str,
    scored: DataFrame,
    loss_fn: LossFunction,
    prediction_col: str,
) -> HoldoutMetrics:
    """Publish scored rows and return the mean loss of ``prediction_col`` and ``baseline``.

    ``loss_fn`` compares either column with the label and returns null for unlabelled rows. The
    metrics are logged and saved as ``<name>_error``.
    """
    warehouse.replace_table(name, scored)
    model_loss = loss_fn(col(prediction_col))
    baseline_loss = loss_fn(col("baseline"))
    loss_summary = warehouse.read(name).agg(
        count(model_loss), avg(model_loss), avg(baseline_loss)
    )
    metrics = HoldoutMetrics(*loss_summary.first())
    metrics.save(warehouse, f"{name}_error")
    log.info("%s: %s", name, metrics)
    return metrics
