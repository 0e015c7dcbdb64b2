"""Interactive exploration of recent legs: one bounded sample, profiled once.

The sample (last ``days_back`` days, capped at ``max_rows``) is drawn once and checkpointed
to the shared folder, so every section of the profile sees the same rows and the source is
scanned once. The result is one long report table, ``(section, position, item, value)``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.functions.categories import keyword_category
from wagerkit.operators.aggregates import group_count_sum_avg
from wagerkit.operators.quality import null_profile, value_range
from wagerkit.operators.ranking import top_k
from wagerkit.session import shared_dir
from wagerkit.sources.sampling import sample_recent
from wagerkit.sources.tables import read_source

DEFAULT_AS_OF = dt.date(2024, 6, 30)
REPORT_COLUMNS = ("section", "position", "item", "value")


def _section(df: DataFrame, section: str, position, item, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        position.cast("int").alias("position"),
        item.cast("string").alias("item"),
        value.cast("string").alias("value"),
    )


def profile_sample(sample: DataFrame, preview_rows: int = 10, top: int = 10, listing: int = 20) -> DataFrame:
    """Count, schema, NULL profile, time range, preview, top sports and category listing."""
    spark = sample.sparkSession
    parts = [
        _section(sample.agg(F.count(F.lit(1)).alias("n")), "row_count", F.lit(1), F.lit("rows"), F.col("n")),
        _section(
            spark.createDataFrame(
                [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(sample.schema.fields)],
                "pos int, name string, type string",
            ),
            "schema",
            F.col("pos"),
            F.col("name"),
            F.col("type"),
        ),
    ]
    nulls = null_profile(sample).select(F.explode("null_counts").alias("column", "n"))
    parts.append(_section(nulls, "null_count", F.lit(None), F.col("column"), F.col("n")))
    rng = value_range(sample, "bet_placed_local_ts")
    parts.append(_section(rng, "time_range", F.lit(1), F.lit("min_date"), F.col("min_date")))
    parts.append(_section(rng, "time_range", F.lit(2), F.lit("max_date"), F.col("max_date")))
    preview = sample.limit(preview_rows).select(F.to_json(F.struct(*sample.columns)).alias("row"))
    parts.append(_section(preview, "preview", F.lit(None), F.lit("row"), F.col("row")))
    sports = group_count_sum_avg(sample, {"sport_name": "leg_sport_name_reporting"}, "bet_portion")
    ranked = top_k(sports, [F.col("bet_count").desc(), F.col("sport_name").asc_nulls_last()], top)
    parts.append(_section(ranked, "top_sport", F.col("rank"), F.col("sport_name"), F.col("bet_count")))
    names = sample.select(F.col("leg_sport_name_reporting").alias("sport_name")).distinct()
    cats = names.withColumn("sport_category", keyword_category("sport_name"))
    listed = top_k(cats, [F.col("sport_category").asc(), F.col("sport_name").asc_nulls_first()], listing)
    parts.append(_section(listed, "category", F.col("rank"), F.col("sport_name"), F.col("sport_category")))
    return reduce(DataFrame.unionByName, parts)


def recent_legs_exploration(
    spark: SparkSession,
    source: str,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    days_back: int = 7,
    max_rows: int | None = 10000,
) -> DataFrame:
    """Profile of online legs from the last ``days_back`` days, capped at ``max_rows`` rows."""
    shared_dir(spark)
    legs = read_source(spark, source, "bet_legs")
    sample = sample_recent(legs, "bet_placed_local_ts", as_of, days_back, max_rows).checkpoint()
    return profile_sample(sample)
