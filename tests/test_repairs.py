"""Second runs: after a stop, a late row, a repeated merge or a damaged file. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.legs_small import legs_small
from wagerkit.functions.text import format_timestamp
from wagerkit.operators.aggregates import approx_distinct
from wagerkit.plans import jobs, ledger, regrades
from wagerkit.plans.legs import apply_row_function
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sinks.publish import overwrite_table
from wagerkit.sources import read_source
from wagerkit.sources.files import tolerant_read
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA

UTC = dt.timezone.utc


def change(number, bet, status, day, hour=5, date=dt.date(2024, 6, 9), returns="1.00"):
    return (number, bet, date, status, Decimal("10.00"), returns and Decimal(returns), dt.datetime(2024, 6, day, hour, tzinfo=UTC))


def test_a_leg_landing_later_on_the_last_loaded_day_is_counted(spark, tmp_path):
    legs = legs_small(spark).where("load_date IS NOT NULL")
    newest = legs.agg(F.max("load_date")).first()[0]
    legs.write.parquet(f"{tmp_path}/bet_legs.parquet")
    run = {"spark": spark, "source": str(tmp_path), "schema": "t_late_leg"}
    before = jobs.summary_load_mode(**run).agg(F.sum("bet_count")).first()[0]
    late = legs.limit(1).withColumns({"bet_id": F.lit(987654).cast("long"), "load_date": F.lit(newest)})
    late.write.mode("append").parquet(f"{tmp_path}/bet_legs.parquet")
    assert jobs.summary_load_mode(**run).agg(F.sum("bet_count")).first()[0] == before + 1


def test_quarantined_changes_of_all_merges_are_kept_once(spark):
    target = f"{fresh_database(spark, 't_quarantine')}.ledger"
    changes = spark.createDataFrame([change(1, None, "won", 10), change(2, None, "lost", 11), change(3, 5, "won", 11)], CHANGES_SCHEMA)
    ledger.replay_by_day(spark, target, changes)
    ledger.merge_changes(spark, target, changes)
    assert sorted(r["change_id"] for r in spark.table(f"{target}_quarantine").collect()) == [1, 2]


def test_valid_changes_are_handed_on_by_name(spark, small_dir):
    database = fresh_database(spark, "t_valid")
    found = ledger.ledger_change_validation(spark, small_dir, f"{database}.good", f"{database}.bad")
    everything = read_source(spark, small_dir, "ledger_changes").count()
    assert found.count() + spark.table(f"{database}.good").count() == everything


def test_a_file_damaged_past_its_footer_is_reported(spark, tmp_path):
    folder = str(tmp_path / "legs")
    rows = spark.range(0, 60_000, 1, 3).withColumn("noise", F.xxhash64("id"))
    rows.write.option("compression", "none").option("parquet.block.size", 50_000).parquet(folder)
    files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    with open(f"{folder}/{files[1]}", "r+b") as file:
        file.seek(os.path.getsize(f"{folder}/{files[1]}") // 2)
        file.write(b"\xff" * 60_000)
    for name in os.listdir(folder):  # a checksum would hide the damage from the reader
        if name.endswith(".crc"):
            os.remove(f"{folder}/{name}")
    read, skipped = tolerant_read(spark, folder, rows.schema, ignore_corrupt=True)
    assert 40_000 < len(read.collect()) < 60_000
    assert [os.path.basename(path) for path in skipped] == [files[1]]


def test_row_functions_get_exact_values(spark):
    rows = spark.createDataFrame([(9007199254740993, 1), (None, 2)], "a long, b int")
    got = apply_row_function(rows, lambda a, b: None if a is None else a + b, ["a", "b"], "c", LongType())
    assert [r["c"] for r in got.collect()] == [9007199254740994, None]


def test_local_times_print_as_they_are(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS t")
        assert rows.select(format_timestamp("t")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_inputs_from_several_namespaces_and_dotted_names(spark, small_dir):
    database = fresh_database(spark, "t_source")
    overwrite_table(spark.range(3), f"{database}.bet_legs")
    source = {"bet_legs": f"spark_catalog.{database}", "bet_ledger": small_dir}
    assert read_source(spark, source, "bet_legs").count() == 3
    assert read_source(spark, source, "bet_ledger").count() > 0


def test_jobs_take_their_source_from_the_settings(spark, small_dir):
    spark.conf.set("wagerkit.source_catalog", small_dir)
    try:
        assert jobs.routed_ledger_publish(spark, schema="t_settings").count() > 0
    finally:
        spark.conf.unset("wagerkit.source_catalog")


def test_status_moves_follow_each_bets_changes(spark):
    start = [(1, None, "pending", Decimal("10.00"), None, dt.datetime(2024, 6, 1, tzinfo=UTC))]
    changes = [change(1, 1, "won", 10), change(1, 1, "won", 10), change(3, 1, "lost", 10), change(2, 1, "won", 10), change(4, 2, "won", 9)]
    got = regrades.status_transitions(spark.createDataFrame(start, LEDGER_SCHEMA), spark.createDataFrame(changes, CHANGES_SCHEMA))
    assert {tuple(r)[:4] for r in got.collect()} == {("pending", "won", 1, 1), ("won", "won", 1, 1), ("won", "lost", 1, 1), (None, "won", 1, 1)}


def test_late_changes_show_what_they_alter(spark):
    start = [(1, dt.date(2024, 6, 9), "won", Decimal("10.00"), Decimal("2.00"), dt.datetime(2024, 6, 9, tzinfo=UTC))]
    changes = [change(1, 1, "lost", 12, returns="0.00"), change(2, 2, "won", 9)]
    got = regrades.late_impact(spark.createDataFrame(start, LEDGER_SCHEMA), spark.createDataFrame(changes, CHANGES_SCHEMA))
    day = dt.date(2024, 6, 9)
    assert {tuple(r)[:5] for r in got.collect()} == {(day, "lost", 1, 0, 1), (day, "won", 0, 2, 1)}


def test_approximate_counts_stay_near_the_exact_ones(spark, small_dir):
    legs = read_source(spark, small_dir, "bet_legs")
    exact = legs.agg(F.count_distinct("bet_id")).first()[0]
    assert abs(approx_distinct(legs, None, "bet_id").first()[0] / exact - 1) < 0.06
