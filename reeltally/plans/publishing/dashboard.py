"""Incremental sync of daily revenue to a dashboard sheet, using numbered change batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reeltally.operators.projections import create_empty_df
from reeltally.operators.unions import union_all
from reeltally.schemas import to_ddl
from reeltally.sources.folders import ProgressStore

REVENUE_TOLERANCE = 0.001

_KEY_SCHEMA = {"log_date": "date", "channel_key": "string"}
_METRICS_SCHEMA = {"revenue": "double", "orders": "bigint", "devices": "bigint"}
_RECORD_SCHEMA = {
    "batch_no": "int",
    **_KEY_SCHEMA,
    "action": "string",
    **_METRICS_SCHEMA,
}


def detect_revenue_changes(report: DataFrame, dashboard_state: DataFrame) -> DataFrame:
    """Return each key's ``action`` (null if unchanged) and its metrics after that is applied."""
    combined = union_all(
        df.select(*_KEY_SCHEMA, struct(*_METRICS_SCHEMA).alias(side))
        for side, df in {"new": report, "old": dashboard_state}.items()
    )
    new, old = F.max("new"), F.max("old")
    within_tolerance = F.abs(new["revenue"] - old["revenue"]) <= REVENUE_TOLERANCE
    unchanged = (new == old) | within_tolerance & (
        new.dropFields("revenue") == old.dropFields("revenue")
    )
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(unchanged, None)
        .otherwise("update")
    )
    metrics = when(unchanged, old).otherwise(new)
    diff = combined.groupBy(*_KEY_SCHEMA).agg(
        action.alias("action"), metrics.alias("figures")
    )
    return diff.select(*_KEY_SCHEMA, "action", "figures.*")


class RevenueExport:
    """Writes and reads numbered batches of JSON change records in an export folder.

    A batch is committed once its manifest, which points to its ``records`` folder, is written under
    ``batches``. Output of an export that fails before then is ignored, so it is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._batches = ProgressStore(spark, f"{self._folder}/batches")

    def export(self, report: DataFrame) -> int:
        """Write the changes since the last export as a new batch and return its batch number."""
        last_batch = self._batches.read()
        attempt_id = uuid.uuid4().hex
        batch_no = last_batch.get("batch_no", 0) + 1
        batch = {
            "batch_no": batch_no,
            "records": f"records/{attempt_id}",
            "shown": f"shown/{attempt_id}",
        }
        previous_diff = (
            self._compared(last_batch)
            if last_batch
            else create_empty_df(self._spark, _RECORD_SCHEMA)
        )
        dashboard_state = previous_diff.filter(~col("action").eqNullSafe("delete"))
        diff = detect_revenue_changes(report, dashboard_state).select(
            lit(batch_no).alias("batch_no"), "*"
        )
        diff.write.parquet(self._path(batch, "shown"))
        changes = self._compared(batch).filter(col("action").isNotNull())
        changes.write.json(self._path(batch, "records"), ignoreNullFields=False)
        self._batches.update(**batch)
        return batch_no

    def read(self) -> DataFrame:
        """Read the change records of all committed batches."""
        paths = [self._path(batch, "records") for batch in self._batches.history()]
        return self._spark.read.schema(to_ddl(_RECORD_SCHEMA)).json(
            paths, mode="FAILFAST"
        )

    def _path(self, batch: dict, path_key: str) -> str:
        return f"{self._folder}/{batch[path_key]}"

    def _compared(self, batch: dict) -> DataFrame:
        return self._spark.read.schema(to_ddl(_RECORD_SCHEMA)).parquet(
            self._path(batch, "shown")
        )
