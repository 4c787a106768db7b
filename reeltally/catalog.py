"""Registry of the library's queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.analytics import queries as analytics
from reeltally.plans.ingest import queries as ingest
from reeltally.plans.maintenance import queries as maintenance
from reeltally.plans.predictive import queries as predictive
from reeltally.plans.publishing import queries as publishing
from reeltally.plans.quality import queries as quality
from reeltally.plans.reports import queries as reports
from reeltally.plans.steps import cleaning, feeds, measures, storage
from reeltally.streaming import queries as streaming
from reeltally.streaming.feeds import LiveFeedHealth, LiveRecordRegistry
from reeltally.streaming.refresh import RefreshOnArrival
from reeltally.streaming.runner import StreamingJob
from reeltally.streaming.sales import LiveDailyRevenue, LiveTargetAlerts
from reeltally.streaming.videos import (
    LatestVideoState,
    LiveDailyPerformance,
    LivePostingQuota,
    LiveVideoDeltas,
)

Query = Callable[[SparkSession, str], DataFrame]


def _collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect the public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


GROUPS = {
    "reports": _collect_queries(reports),
    "ingest": _collect_queries(ingest),
    "publishing": _collect_queries(publishing),
    "maintenance": _collect_queries(maintenance),
    "quality": _collect_queries(quality),
    "analytics": _collect_queries(analytics),
    "predictive": _collect_queries(predictive),
    "streaming": _collect_queries(streaming),
    "steps": _collect_queries(feeds, cleaning, measures, storage),
}
QUERIES = {name: query for group in GROUPS.values() for name, query in group.items()}

LIVE_JOBS: dict[str, type[StreamingJob]] = {
    "refresh": RefreshOnArrival,
    "daily_performance": LiveDailyPerformance,
    "daily_revenue": LiveDailyRevenue,
    "posting_quota": LivePostingQuota,
    "video_deltas": LiveVideoDeltas,
    "latest_video_state": LatestVideoState,
    "target_alerts": LiveTargetAlerts,
    "feed_records": LiveRecordRegistry,
    "feed_health": LiveFeedHealth,
}
