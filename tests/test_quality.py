"""Quality checks: column selection rules, empty tables, and parameterised SQL safety."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.legs_small import legs_small
from wagerkit.operators import quality
from wagerkit.operators.dealing import deal_out
from wagerkit.operators.quality import duplicate_report, null_profile, null_ranking, value_range
from wagerkit.plans.legs import summary_source_sql


def test_null_profile_column_rules(spark):
    wide = spark.createDataFrame([tuple([None] * 12)], ", ".join(f"c{i} string" for i in range(12)))
    assert null_profile(wide).collect()[0].columns_checked == 10
    none_checked = null_profile(wide, []).collect()[0]
    assert (none_checked.columns_checked, none_checked.total_nulls, none_checked.null_counts) == (0, 0, {})
    repeated = null_profile(wide, ["c1", "c1", "c2"]).collect()[0]
    assert (repeated.columns_checked, repeated.total_nulls) == (2, 2)


def test_empty_strings_are_not_null(spark):
    df = spark.createDataFrame([("", 0.0), (" ", float("nan")), (None, None)], "s string, x double")
    row = null_profile(df).collect()[0]
    assert row.null_counts == {"s": 1, "x": 1}


def test_ranges_and_rankings_on_empty_input(spark):
    empty = legs_small(spark).limit(0)
    row = value_range(empty, "bet_placed_local_ts").collect()[0]
    assert (row.min_date, row.max_date) == (None, None)
    assert null_ranking(empty).count() == 0
    report = duplicate_report({"t": empty}).collect()[0]
    assert (report.total_rows, report.distinct_rows, report.duplicate_rows, report.rows_with_copies) == (0, 0, 0, 0)


def test_duplicate_report_counts_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")]
    report = duplicate_report({"t": spark.createDataFrame(rows, "id int, v string")}).collect()[0]
    assert (report.total_rows, report.distinct_rows, report.duplicate_rows, report.rows_with_copies) == (6, 3, 3, 2)


def test_duplicates_of_a_larger_table_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "deal_out", partial(deal_out, rows_per_task=50))
    rows = spark.range(2000).select((F.col("id") % 1500).alias("id"), F.lit(None).cast("string").alias("v"))
    found = duplicate_report({"t": rows})
    assert "hashpartitioning(id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 40)" in plan
    assert tuple(found.first()) == ("t", 2000, 1500, 500, 500)


def test_sql_table_name_is_an_identifier_not_text(spark):
    legs_small(spark).createOrReplaceTempView("legs_small_view")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW `legs odd-name` AS SELECT * FROM legs_small_view")
    got = summary_source_sql(spark, "`legs odd-name`", dt.date(2024, 3, 31), 30)
    assert got.count() == 6
    with pytest.raises(Exception):
        summary_source_sql(spark, "legs; DROP TABLE x", dt.date(2024, 3, 31), 30).count()
