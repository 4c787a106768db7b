"""Channel segmentation by reach, engagement and revenue, for setting comparable targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    least,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from reeltally.functions.columns import all_not_null
from reeltally.functions.metrics import clamp_non_negative, engagement_gain, log_scale
from reeltally.functions.numbers import is_finite
from reeltally.operators.unions import union_all
from reeltally.plans.predictive.fitting import PersistedModel, with_feature_vector

MODEL_NAME = "channel_segments_model"
ASSIGNMENTS_TABLE = "channel_segments"
FEATURE_COLUMNS = ("reach", "engagement_rate", "earnings")

# A feature with a smaller standard deviation is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def build_channel_features(deltas: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ``reach``, ``engagement_rate`` and ``earnings`` for each channel with views."""
    gains = deltas.select(
        "channel_key", "daily_views", engagement_gain().alias("engagement")
    )
    views = col("daily_views")
    return (
        union_all([gains, sales.select("channel_key", "revenue")])
        .filter(all_not_null("channel_key"))
        .groupBy("channel_key")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("daily_views", "engagement", "revenue")
            ]
        )
        .filter(views > 0)
        .select(
            "channel_key",
            log(views).alias("reach"),
            least(clamp_non_negative("engagement") / views, lit(1.0)).alias(
                "engagement_rate"
            ),
            log_scale("revenue").alias("earnings"),
        )
    )


def _finite_or_null(col_name: str) -> Column:
    return when(is_finite(col(col_name)), col(col_name))


@dataclass(frozen=True)
class SegmentationModel(PersistedModel):
    """Feature standardization parameters and the segment centroids in standardized space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0,) * len(FEATURE_COLUMNS),)

    @classmethod
    def fit(
        cls, channels: DataFrame, num_segments: int = 5, num_runs: int = 3
    ) -> SegmentationModel:
        """Run k-means with several seeds and keep the model with the lowest training cost."""
        means, stddevs = channels.agg(
            array(
                *[zeroifnull(avg(_finite_or_null(name))) for name in FEATURE_COLUMNS]
            ),
            array(
                *[
                    zeroifnull(stddev_pop(_finite_or_null(name)))
                    for name in FEATURE_COLUMNS
                ]
            ),
        ).first()
        base_model = cls(means, stddevs)
        if max(stddevs) <= _MIN_STDDEV:
            return base_model
        train_df = with_feature_vector(channels, base_model._standardized())
        kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01)
        models = [kmeans.fit(train_df, {kmeans.seed: seed}) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return replace(
            base_model,
            centres=sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            ),
        )

    def assign(self, channels: DataFrame) -> DataFrame:
        """Add each channel's nearest ``segment``. Segments are numbered by ascending reach."""
        features = self._standardized()

        def squared_distance(centroid: Sequence[float]) -> Column:
            return sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid)
            )

        distances = array(*map(squared_distance, self.centres))
        nearest_index = array_position(distances, array_min(distances)) - 1
        return channels.withColumn("segment", nearest_index.cast("int"))

    def _standardized(self) -> list[Column]:
        return [
            (
                zeroifnull((_finite_or_null(name) - mean) / stddev)
                if stddev > _MIN_STDDEV
                else lit(0.0)
            )
            for name, mean, stddev in zip(FEATURE_COLUMNS, self.means, self.deviations)
        ]
