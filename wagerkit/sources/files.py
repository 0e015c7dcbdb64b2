"""Reading folders of files that may be damaged or change while they are read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagerkit.sources.tables import files_not_read_in_full, read_parquet

log = logging.getLogger(__name__)


def tolerant_read(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    ignore_corrupt: bool = False,
    ignore_missing: bool = False,
    report: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Read Parquet under ``folder``, skipping unreadable and/or vanished files for this read only.

    A declared schema is required, because schema inference could pick a damaged file.
    With ``report`` the files that were not read in full (skipped, cut short at a damaged
    place, or empty) are listed and logged; that costs one more pass over the data. Returns
    (rows, those files).
    """
    rows = read_parquet(spark, folder, schema, ignore_corrupt=ignore_corrupt, ignore_missing=ignore_missing)
    skipped: list[str] = []
    if report:
        probe = read_parquet(spark, folder, schema, ignore_corrupt=ignore_corrupt, ignore_missing=ignore_missing)
        skipped = [r["file_path"] for r in files_not_read_in_full(probe).collect()]
        if skipped:
            log.warning("%d file(s) not read in full: %s", len(skipped), skipped)
    return rows, skipped
