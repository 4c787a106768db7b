"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.folders import StorageDirectory, TempDirectory

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache holds, and streaming repeats it.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The live tables accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. Omit ``master`` with ``spark-submit``."""
    builder = SparkSession.builder.appName("reeltally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_CONFIG | dict(overrides or {})).getOrCreate()
    for setting, default in {
        "spark.sql.session.timeZone": "UTC",
        **SQL_DEFAULTS,
    }.items():
        spark.conf.set(setting, spark.conf.get(setting, default))
    return spark


@contextmanager
def override_conf(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes."""
    return override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def apply_sql_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``SQL_DEFAULTS`` that the caller's session has not set."""
    with ExitStack() as stack:
        for setting, default in SQL_DEFAULTS.items():
            if spark.conf.get(setting, None) is None:
                stack.enter_context(override_conf(spark, setting, default))
        yield


def get_scratch_root(spark: SparkSession) -> str:
    """Name the shared space that ``spark.checkpoint.dir`` points to.

    Only a local session may leave that setting out. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="reeltally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{_scratch_scope_dir.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place this context's scratch paths under a temporary directory that is deleted on exit."""
    scope_dir = TempDirectory(StorageDirectory(spark, get_scratch_root(spark)))
    token = _scratch_scope_dir.set(scope_dir.path)
    try:
        yield
    finally:
        _scratch_scope_dir.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the planner size statistics for
    later joins. ``spark`` is the session to read with, and defaults to the DataFrame's own.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its scratch tables and shuffle files."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
