"""Comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables hold a different number of times, with both numbers.

    Columns are those of ``before``, matched by name, then ``rows_before`` and ``rows_after``.
    Whole rows are compared, NULL being equal to NULL, so the tables need no key. Copies are
    counted before they are shuffled.
    """
    if sorted(before.columns) != sorted(after.columns):
        raise ValueError(f"columns differ: {before.columns} and {after.columns}")
    columns = [F.col(f"`{name}`") for name in before.columns]
    rows = before.select(*columns, F.lit(1).alias("__before"), F.lit(0).alias("__after")).unionAll(
        after.select(*columns, F.lit(0), F.lit(1))
    )
    counted = rows.groupBy(*columns).agg(F.sum("__before").alias("rows_before"), F.sum("__after").alias("rows_after"))
    return counted.where("rows_before <> rows_after")
