"""Audit columns and processing stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("created_timestamp", "created_by", "updated_timestamp", "updated_by")


def processing_stamp(run_ts: dt.datetime | str | None = None) -> Column:
    """The run's timestamp as a constant ``TIMESTAMP`` column.

    With ``run_ts`` of ``None`` it is the query start time (``current_timestamp``), which is
    the same in every row of one query but differs between queries; pass a fixed ``run_ts``
    when stored and previewed values must agree.
    """
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        return F.lit(run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")
    return F.lit(str(run_ts)).cast("timestamp")


def add_audit_columns(df: DataFrame, user: str = "system", run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Append created/updated time and user, in that order.

    Existing columns with these names are overwritten, the created ones included.
    """
    stamp = processing_stamp(run_ts)
    kept = [c for c in df.columns if c not in AUDIT_COLUMNS]
    return df.select(
        *[F.col(f"`{c}`") for c in kept],
        stamp.alias("created_timestamp"),
        F.lit(user).cast("string").alias("created_by"),
        stamp.alias("updated_timestamp"),
        F.lit(user).cast("string").alias("updated_by"),
    )
