"""Row filters on time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerkit.functions.time import typed_literal
from wagerkit.sources.sampling import recent_rows


def filter_lookback(df: DataFrame, ts_col: str, as_of: dt.date | str | None, days: int) -> DataFrame:
    """Rows from midnight ``days`` days before ``as_of`` onwards (inclusive, no upper bound).

    ``as_of=None`` means today. The bound is a literal of the column's own type, so the
    comparison reaches the Parquet scan as a pushed filter.
    """
    return recent_rows(df, ts_col, as_of, days)


def filter_after_mark(df: DataFrame, col: str, mark, overlap_days: int = 0) -> DataFrame:
    """Rows with ``col`` strictly after ``mark``; every row when ``mark`` is None.

    Rows on the mark, before it, or with a NULL ``col`` drop, however late they arrived.
    ``overlap_days`` moves the bound back so late rows are re-read; pair it with a keyed
    merge so re-read rows replace rather than repeat.
    """
    if mark is None:
        return df
    kind = df.schema[col].dataType.simpleString()
    if overlap_days:
        if isinstance(mark, dt.datetime):
            mark = mark - dt.timedelta(days=overlap_days)
        elif isinstance(mark, dt.date):
            mark = mark - dt.timedelta(days=overlap_days)
        else:
            mark = dt.date.fromisoformat(str(mark)) - dt.timedelta(days=overlap_days)
    return df.where(F.col(f"`{col}`") > typed_literal(mark, kind))
