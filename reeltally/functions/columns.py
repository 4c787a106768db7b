"""Helpers for columns of any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from reeltally.schemas import quote_identifier


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names))
