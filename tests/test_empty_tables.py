"""Every kind of job on tables that exist but hold no rows: empty results, not errors."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from wagerkit.operators.quality import ValidationFailed
from wagerkit.plans import jobs

TABLES = ("bet_legs", "gameplay_legs", "can_bet_legs", "bet_ledger", "ledger_changes")


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for table in TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).coalesce(1).write.parquet(
            str(Path(folder) / f"{table}.parquet")
        )
    return folder


def test_summary_job_refuses_to_publish_an_empty_summary(spark, empty_dir):
    with pytest.raises(ValidationFailed):
        jobs.betting_summary_refresh(spark, empty_dir, schema="empty_tables")
