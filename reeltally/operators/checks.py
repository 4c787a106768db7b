"""Data quality checks. Each returns its results as rows; ``enforce_checks`` raises on failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from reeltally.errors import DataCheckError
from reeltally.functions.columns import all_not_null
from reeltally.operators.unions import union_all


def enforce_checks(results_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` if ``passed`` is false in any result row."""
    failure = results_df.filter(~col("passed")).first()
    if failure is not None:
        raise DataCheckError(f"{message}: {failure.asDict()}")


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Keys with a null are ignored."""
    return (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true for a row, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each violating row in full, once per null column, identified in ``column_name``."""
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    null_columns = matching_condition_names(
        {name: col(name).isNull() for name in columns}
    )
    return df.filter(any_null).withColumn("column_name", explode(null_columns))


def check_split_row_counts(
    source_df: DataFrame, splits: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row that reconciles the source row count with the total across its splits."""
    tagged_dfs = [source_df.select(lit(True).alias("in_whole"))]
    tagged_dfs += [
        split_df.select(lit(False).alias("in_whole")) for split_df in splits.values()
    ]
    return (
        union_all(tagged_dfs)
        .agg(
            count_if("in_whole").alias("whole_rows"),
            count_if(~col("in_whole")).alias("part_rows"),
        )
        .withColumn("passed", col("whole_rows") == col("part_rows"))
    )
