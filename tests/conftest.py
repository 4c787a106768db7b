"""Shared pytest fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from reeltally.catalog import QUERIES
from reeltally.session import build_session
from reeltally.sources.warehouse import Warehouse
from tests.comparison import WorkedExample
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(spark, tmp_path):
    """Return a function that runs a named query against only the given rows."""

    def run_query(name, **tables):
        return WorkedExample(
            QUERIES[name](spark, write_tables(tmp_path / name, **tables))
        )

    return run_query


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that simulates a killed job by raising on a method's nth call."""

    @contextmanager
    def inject_failure(owner, method, call=1):
        call_counter = count(1)
        original = getattr(owner, method)

        def failing_method(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, method, failing_method)
            yield

    return inject_failure


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
