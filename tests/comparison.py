"""Helpers for comparing Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from itertools import takewhile
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reeltally.plain_sql import build_standalone_sql
from reeltally.schemas import SOURCE_SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB over the source tables and return its column names and rows."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted deterministically by value."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        rounded_floats = [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]
        return exact_values, rounded_floats

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@dataclass(frozen=True)
class WorkedExample:
    """Fluent assertions for comparing a result with hand-computed expected rows."""

    result: DataFrame

    def only(self, *columns: str) -> WorkedExample:
        """Select the columns to compare."""
        return WorkedExample(self.result.select(*columns))

    def where(self, condition: str) -> WorkedExample:
        """Filter the rows to compare."""
        return WorkedExample(self.result.filter(condition))

    def gives(self, *expected_rows: tuple) -> None:
        """Assert that the result contains exactly these rows."""
        assert_same_rows(self.result, expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that the columns and rows match a SQL query's result, and return the row count."""
    columns, rows = run_sql(query, data_dir)
    assert actual.columns == columns, f"got {actual.columns}, expected {columns}"
    assert_same_rows(actual, rows)
    return len(rows)


def get_reference_rows(name: str, data_dir: str | Path) -> list[SimpleNamespace]:
    """Return the rows of a named reference SQL query, as input for a brute-force calculation."""
    columns, rows = run_sql(build_standalone_sql(name), data_dir)
    return [SimpleNamespace(**dict(zip(columns, row))) for row in rows]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def capture_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of all queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_desc() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    plans: list[str] = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_desc()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id, iter_executions_desc()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the jobs that ``action`` triggers."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))
