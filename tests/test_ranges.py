"""Tables kept in ranges: a merge reads and writes only the ranges its changes fall in."""

# Ledger rows and changes are made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from wagerkit.plans.ledger import merge_changes
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sinks.publish import  published_table, staged_publish
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA

NOON = dt.datetime(2024, 6, 10, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 6, 9)


def _ledger(spark):
    return spark.createDataFrame([(i, DAY, "won", Decimal(1), Decimal(2), NOON) for i in range(100)], LEDGER_SCHEMA)


def _changes(spark, *ids):
    return spark.createDataFrame([(900 + i, i, DAY, "lost", Decimal(1), None, NOON) for i in ids], CHANGES_SCHEMA)


def _runs(spark, target):
    rows = spark.table(published_table(spark, target)).select("run", "key_range").distinct().collect()
    return {r["key_range"]: r["run"] for r in rows}


def test_a_table_published_without_ranges_is_merged_whole(spark):
    target = f"{fresh_database(spark, 't_range_plain')}.ledger"
    staged_publish(_ledger(spark), target)
    merge_changes(spark, target, _changes(spark, 7, 100))
    assert spark.table(target).count() == 101
    assert spark.table(target).where("status = 'lost'").count() == 2
