"""String cleaning and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(col: Column | str) -> Column:
    """Trim outer U+0020 spaces, then lower-case with full Unicode rules.

    Tabs and no-break spaces are not trimmed, and NULL stays NULL. Spark's ``trim`` removes
    only the ASCII space and ``lower`` follows Java's Unicode case mapping, so a dotted capital
    I becomes ``i`` plus a combining dot. Cleaning is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def format_timestamp(col: Column | str) -> Column:
    """Render a local time as 'yyyy-MM-dd HH:mm:ss'; NULL stays NULL (never the text 'None').

    A cast writes the wall-clock time as it is. ``date_format`` would first take it for a
    time of the session's zone, where some local times do not exist.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.left(c.cast("timestamp_ntz").cast("string"), F.lit(19))
