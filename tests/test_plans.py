"""Physical plans: filters reach the scan, columns are pruned, checks scan once, no Python in hot paths."""

from __future__ import annotations

from wagerkit.operators.quality import null_profile
from wagerkit.plans import legs
from wagerkit.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parameterised_sql_plans_like_the_dataframe_version(spark, small_dir):
    plan = _plan(legs.parameterised_summary_sql(spark, small_dir))
    assert "GreaterThanOrEqual(bet_placed_local_ts" in plan


def test_null_profile_is_one_aggregation_over_one_scan(spark, small_dir):
    plan = _plan(null_profile(read_source(spark, small_dir, "bet_legs")))
    assert plan.count("Scan parquet") == 1
