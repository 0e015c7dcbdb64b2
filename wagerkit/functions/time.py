"""Date and timestamp helpers.

Local placement times are wall-clock ``TIMESTAMP_NTZ``. Bounds are built in the column's own
type, so comparisons stay on the bare column and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback_start(as_of: dt.date | str | None, days: int, kind: str = "timestamp_ntz") -> Column:
    """Midnight ``days`` days before ``as_of`` as a literal of type ``kind``.

    ``as_of`` of ``None`` means today's date in the session time zone.
    """
    if as_of is None:
        return F.date_sub(F.current_date(), int(days)).cast(kind)
    start = _as_date(as_of) - dt.timedelta(days=int(days))
    if kind == "date":
        return F.lit(start)
    return F.lit(f"{start.isoformat()} 00:00:00").cast(kind)


def typed_literal(value, kind: str) -> Column:
    """A literal cast to ``kind`` (for example ``date`` or ``timestamp_ntz``)."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast(kind)


def day_of(col: Column | str) -> Column:
    """Calendar date of a timestamp (wall-clock for ``TIMESTAMP_NTZ``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
