"""Column functions: cleaning, keyword categories, ratios, audit columns, time bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagerkit.functions.audit import add_audit_columns
from wagerkit.functions.categories import category_sql_function, keyword_category
from wagerkit.functions.numeric import percent_of_total, safe_ratio
from wagerkit.functions.text import clean_name, format_timestamp

CATEGORY_CASES = [
    ("Soccer", "Football"),
    ("American Football", "Football"),
    ("tennis football", "Football"),
    ("BASKETBALL", "Basketball"),
    ("WNBA", "Basketball"),
    ("pinball", "Basketball"),
    ("Baseball", "Baseball"),
    ("MLB", "Baseball"),
    ("Field Hockey", "Hockey"),
    ("nhl", "Hockey"),
    ("Table Tennis", "Tennis"),
    ("NFL", "Other"),
    ("Golf", "Other"),
    ("Fútbol", "Other"),
    ("", "Other"),
    (None, "Other"),
]


def test_keyword_category_follows_rule_order(spark):
    df = spark.createDataFrame([(c,) for c, _ in CATEGORY_CASES], "s string")
    got = [r[0] for r in df.select(keyword_category("s")).collect()]
    assert got == [want for _, want in CATEGORY_CASES]


def test_category_sql_function_matches_column_expression(spark):
    spark.sql(category_sql_function("sport_category_test"))
    df = spark.createDataFrame([(c,) for c, _ in CATEGORY_CASES], "s string")
    rows = df.select(keyword_category("s").alias("a"), F.expr("sport_category_test(s)").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_categoriser_runs_without_python_worker(spark):
    df = spark.createDataFrame([("Soccer",)], "s string").select(keyword_category("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_clean_name_trims_spaces_only_and_lowercases_unicode(spark):
    rows = [(" Soccer ",), ("\tSoccer",), ("Soccer ",), ("İce Hockey",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_name("s")).collect()]
    assert got == ["soccer", "\tsoccer", "soccer ", "i̇ce hockey", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" aAbBİı\t xyzXYZ", max_size=8), min_size=1, max_size=10))
def test_clean_name_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(clean_name("s").alias("c"))
    twice = once.select(clean_name("c").alias("c"))
    assert once.collect() == twice.collect()


def test_safe_ratio_and_percent(spark):
    df = spark.createDataFrame([(10, 4), (5, 0), (None, 2), (3, None)], "a bigint, b bigint")
    ratios = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert ratios == [2.5, None, None, None]
    pct = [r[0] for r in df.select(percent_of_total("a", "b")).collect()]
    assert pct == [250.0, 0.0, 0.0, 0.0]


def test_audit_columns_overwrite_and_order(spark):
    run_ts = dt.datetime(2024, 7, 1, 8, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "x", "old")], "id bigint, v string, created_by string")
    out = add_audit_columns(df, user="etl", run_ts=run_ts)
    assert out.columns == ["id", "v", "created_timestamp", "created_by", "updated_timestamp", "updated_by"]
    row = out.collect()[0]
    assert row.created_by == "etl" and row.updated_by == "etl"
    assert row.created_timestamp == row.updated_timestamp == dt.datetime(2024, 7, 1, 8, 0)


def test_format_timestamp_keeps_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(format_timestamp("t")).collect()] == ["2024-01-02 03:04:05", None]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "date"])
def test_lookback_bound_is_pushed_to_the_scan(spark, small_dir, kind):
    from wagerkit.operators.filters import filter_lookback
    from wagerkit.sources.tables import read_source

    legs = read_source(spark, small_dir, "bet_legs")
    col = "bet_placed_local_ts" if kind == "timestamp_ntz" else "load_date"
    plan = filter_lookback(legs, col, dt.date(2024, 6, 30), 30)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual({col}" in plan
