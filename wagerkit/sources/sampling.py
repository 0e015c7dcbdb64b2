"""Quick looks at recent rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerkit.functions.time import lookback_start


def recent_rows(df: DataFrame, ts_col: str, as_of: dt.date | str | None, days_back: int) -> DataFrame:
    """Rows with ``ts_col`` at or after midnight ``days_back`` days before ``as_of``.

    Inclusive and with no upper bound, so ``days_back=7`` spans eight dates plus any
    future-stamped rows. NULL times drop out.
    """
    kind = df.schema[ts_col].dataType.simpleString()
    return df.where(F.col(f"`{ts_col}`") >= lookback_start(as_of, days_back, kind))


def sample_recent(
    df: DataFrame,
    ts_col: str,
    as_of: dt.date | str | None = None,
    days_back: int = 7,
    max_rows: int | None = 10000,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Recent rows, capped at ``max_rows``; not a random sample.

    ``max_rows=None`` returns the whole window and ``0`` returns no rows. Without
    ``order_by`` which rows survive the cap is up to Spark (an early ``LIMIT`` that stops
    reading once it has enough); with ``order_by`` the pick is repeatable.
    """
    window = recent_rows(df, ts_col, as_of, days_back)
    if order_by:
        window = window.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_by])
    if max_rows is None:
        return window
    return window.limit(int(max_rows))
