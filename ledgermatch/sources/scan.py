"""Generic scan of a stored history table: a column list, AND-ed filters and
one sort key. Filters are applied before the projection so they may use
columns that are not returned; both reach the Parquet reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_OPERATORS = ("eq", "neq", "ilike")


def scan_table(table: DataFrame, columns: Sequence[str] | None = None,
               filters: Sequence[tuple[str, str, object]] = (),
               order: tuple[str, bool] | None = None) -> DataFrame:
    """``filters`` holds ``(operator, column, value)`` with operator ``eq``,
    ``neq`` or ``ilike`` (a case-insensitive LIKE pattern); ``order`` is
    ``(column, ascending)``."""
    for operator, column, value in filters:
        c = F.col(column)
        if operator == "eq":
            table = table.where(c == F.lit(value))
        elif operator == "neq":
            table = table.where(c != F.lit(value))
        elif operator == "ilike":
            table = table.where(c.ilike(str(value)))
        else:
            raise ValueError(f"unknown filter operator {operator!r}; use one of {FILTER_OPERATORS}")
    if columns:
        table = table.select(*columns)
    if order:
        column, ascending = order
        table = table.orderBy(F.col(column).asc() if ascending else F.col(column).desc())
    return table
