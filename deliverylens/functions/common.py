"""Small column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_double(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def not_equal_or_null(col, value) -> Column:
    """The dashboard '!=' operator: true when the column differs or is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(value))


def not_empty(col) -> Column:
    """Neither NULL nor the empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def isin_if_set(col, values) -> Column:
    """Exact membership when a list is given; TRUE when the filter is unset."""
    if values is None:
        return F.lit(True)
    c = F.col(col) if isinstance(col, str) else col
    values = list(values)
    if not values:
        return F.lit(False)
    return c.isin(values)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``; NULL for a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
