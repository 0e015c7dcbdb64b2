"""Further sportsbook reports over the given tables: busy hours, settlement lag, channel mix
and open exposure. Each is one declarative plan with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerkit.functions.numeric import percent_of_total, safe_ratio
from wagerkit.functions.text import clean_name
from wagerkit.plans.channels import LEG_COLUMNS, read_channels
from wagerkit.sources.tables import read_source


def hourly_stake_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Legs, distinct bets and stake of online legs per weekday (1 = Monday) and hour of placement.

    Wall-clock local time; legs without a time are left out.
    """
    legs = read_source(spark, source, "bet_legs").where(F.col("bet_placed_local_ts").isNotNull())
    weekday = ((F.dayofweek("bet_placed_local_ts") + 5) % 7 + 1).cast("int")
    return legs.groupBy(
        weekday.alias("weekday"), F.hour("bet_placed_local_ts").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.count_distinct("bet_id").alias("bet_count"),
        F.sum("bet_portion").alias("total_stake"),
    )


def settlement_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Settled ledger bets by status and whole days from first placement to settlement.

    A bet's placement time is the earliest non-NULL time among its online legs; bets
    without legs or without a settlement date are left out. Legs are reduced to one row
    per bet (map-side) before the join, so the join moves one row per bet, not per leg.
    """
    placed = (
        read_source(spark, source, "bet_legs")
        .where(F.col("bet_id").isNotNull())
        .groupBy(F.col("bet_id").alias("id"))
        .agg(F.min("bet_placed_local_ts").alias("placed"))
        .where(F.col("placed").isNotNull())
    )
    settled = read_source(spark, source, "bet_ledger").where(F.col("date").isNotNull())
    lag = F.datediff(F.col("date"), F.to_date("placed")).cast("int")
    return (
        settled.join(placed, "id")
        .groupBy("status", lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("bet_count"), F.sum("stake").alias("total_stake"))
    )


def channel_share_by_sport(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned sport and ISO week: each channel's legs, stake and share of the week's legs.

    The window runs over (sport, week) groups of the aggregated rows: at most three rows
    each, one per channel.
    """
    feeds = read_channels(spark, source)
    tagged = [df.select(F.lit(label).alias("channel"), *LEG_COLUMNS) for label, df in feeds.items()]
    legs = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).where(F.col("bet_placed_local_ts").isNotNull())
    grouped = legs.groupBy(
        clean_name("leg_sport_name_reporting").alias("sport_name_clean"),
        F.date_trunc("week", F.col("bet_placed_local_ts")).cast("date").alias("week_start"),
        "channel",
    ).agg(F.count(F.lit(1)).alias("leg_count"), F.sum("bet_portion").alias("total_stake"))
    per_week = Window.partitionBy("sport_name_clean", "week_start")
    return grouped.withColumn(
        "leg_share_percent", percent_of_total(F.col("leg_count"), F.sum("leg_count").over(per_week))
    )


def pending_exposure_by_competition(spark: SparkSession, source: str) -> DataFrame:
    """Open exposure: pending ledger bets per raw competition of their online legs.

    A bet counts once per competition it has legs in; ``open_stake`` sums the portions of
    those legs (exact copies once), and ``avg_open_stake`` is stake per pending bet.
    Legs are first cut to pending bets with a semi-join (adaptive execution broadcasts the
    pending ids when their measured size is small), then de-duplicated, so the expensive
    distinct runs on open legs only; the hot competition is reduced map-side.
    """
    pending = read_source(spark, source, "bet_ledger").where(F.col("status") == "pending").select(F.col("id").alias("bet_id"))
    legs = read_source(spark, source, "bet_legs").where(F.col("bet_id").isNotNull())
    open_legs = legs.join(pending, "bet_id", "left_semi").distinct()
    return (
        open_legs.groupBy(F.col("leg_competition_name_reporting").alias("competition_name"))
        .agg(F.count_distinct("bet_id").alias("pending_bets"), F.sum("bet_portion").alias("open_stake"))
        .withColumn("avg_open_stake", safe_ratio("open_stake", "pending_bets"))
    )
