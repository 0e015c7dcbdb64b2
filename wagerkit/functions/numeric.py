"""Guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL.

    Plain division raises under ANSI mode, which is Spark's default.
    """
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def percent_of_total(part: Column | str, total: Column | str) -> Column:
    """A share in percent as a double; 0 when the total is 0."""
    return F.coalesce(F.try_divide(_c(part).cast("double") * 100.0, _c(total).cast("double")), F.lit(0.0))
