"""Jobs that train a model, publish its predictions to a warehouse and return them.

A job with a ``cutoff`` trains only on data before that date. With ``train=False``, a job scores
with the model saved in the same warehouse by an earlier run.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.predictive import platforms, quota, revenue, segments, views
from reeltally.plans.reports.models import ReportModels
from reeltally.session import materialize
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def order_platforms(
    tables: SourceTables, warehouse: Warehouse, cutoff: date, train: bool = True
) -> DataFrame:
    """Predict the platform of untagged and recent orders in the latest loadable snapshot."""
    output_columns = ["response_id", "item_no", "platform"]
    feature_columns = ["channel_name", "product_type"]
    latest_orders = OrderFeeds.of(tables).newest_loadable().orders
    orders = materialize(
        latest_orders.select(*output_columns, *feature_columns, "log_date"), "orders"
    )
    if train:
        platforms.train(orders, cutoff, warehouse)
    platforms.predict(orders, cutoff, warehouse)
    return warehouse.read(platforms.PREDICTIONS_TABLE).select(
        *output_columns, "p_instagram"
    )


def video_views(
    tables: SourceTables, warehouse: Warehouse, cutoff: date, train: bool = True
) -> DataFrame:
    """Forecast first-week views for each video published on or after the cutoff."""
    examples = materialize(
        views.build_first_week_examples(ReportModels.of(tables).series), "first-days"
    )
    if train:
        views.train(examples, cutoff, warehouse)
    views.predict(examples, cutoff, warehouse)
    return warehouse.read(views.PREDICTIONS).drop("baseline")


def predict_quota_misses(
    tables: SourceTables, warehouse: Warehouse, cutoff: date, train: bool = True
) -> DataFrame:
    """Predict each editor's probability of missing the quota in the month of the cutoff."""
    month = cutoff.replace(day=1)
    examples = materialize(
        quota.build_quota_examples(ReportModels.of(tables).posts, tables.settings),
        "cases",
    )
    if train:
        quota.train(examples, month, warehouse)
    quota.predict(examples, month, warehouse)
    return warehouse.read(quota.PREDICTIONS).drop("baseline")


def channel_revenue(
    tables: SourceTables, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Forecast each active channel's revenue for two weeks from the cutoff."""
    revenue.publish_forecast(ReportModels.of(tables).daily_revenue, cutoff, warehouse)
    return warehouse.read(revenue.PREDICTIONS).drop("baseline")


def assign_channel_segments(
    tables: SourceTables, warehouse: Warehouse, train: bool = True
) -> DataFrame:
    """Assign each channel that has views to a segment."""
    models = ReportModels.of(tables)
    features = materialize(
        segments.build_channel_features(models.deltas, models.sales), "channel-traits"
    )
    if train:
        segments.SegmentationModel.fit(features).save(warehouse, segments.MODEL_NAME)
    segmentation_model = segments.SegmentationModel.load(warehouse, segments.MODEL_NAME)
    warehouse.replace_table(
        segments.ASSIGNMENTS_TABLE, segmentation_model.assign(features)
    )
    return warehouse.read(segments.ASSIGNMENTS_TABLE)


PREDICTORS: dict[str, Callable[[SourceTables, Warehouse, date, bool], DataFrame]] = {
    "order_platforms": order_platforms,
    "video_views": video_views,
    "quota_misses": predict_quota_misses,
}
