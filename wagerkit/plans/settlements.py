"""Reports and history built on the ledger and its changes: monthly revenue, payouts per market,
gaps between legs and ledger, every state of a bet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.functions.categories import keyword_category
from wagerkit.functions.numeric import safe_ratio
from wagerkit.functions.text import clean_name
from wagerkit.plans.ledger import apply_changes, publish_ledger
from wagerkit.session import quote_name
from wagerkit.sinks.catalog import fresh_database, table_exists
from wagerkit.sinks.ranges import merge_ranges
from wagerkit.sources.tables import read_source

STATE_COLUMNS = ["id", "change_id", "date", "status", "stake", "returns", "valid_from"]


# Monthly revenue -------------------------------------------------------------------------


def bet_categories(legs: DataFrame) -> DataFrame:
    """Sport category of each bet: that of its legs with a sport, 'Mixed' when they differ."""
    category = keyword_category("leg_sport_name_reporting")
    return (
        legs.where(F.col("bet_id").isNotNull() & F.col("leg_sport_name_reporting").isNotNull())
        .groupBy(F.col("bet_id").alias("id"))
        .agg(F.min(category).alias("first"), F.max(category).alias("last"))
        .select("id", F.when(F.col("first") == F.col("last"), F.col("first")).otherwise("Mixed").alias("sport_category"))
    )


def monthly_revenue(ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """Stake, returns and gross win of settled bets per month and sport category.

    Bets without returns are counted as unpriced and left out of the sums. A bet without any
    leg that names a sport has category NULL.
    """
    settled = ledger.where(F.col("date").isNotNull() & (F.col("status") != "pending"))
    priced = F.col("returns").isNotNull()
    totals = (
        settled.join(bet_categories(legs), "id", "left")
        .groupBy(F.trunc("date", "month").alias("month"), "sport_category")
        .agg(
            F.count(F.lit(1)).alias("bet_count"),
            F.count_if(~priced).alias("unpriced_bets"),
            F.sum(F.when(priced, F.col("stake"))).alias("total_stake"),
            F.sum("returns").alias("total_returns"),
        )
    )
    win = (F.col("total_stake") - F.col("total_returns")).cast("decimal(28,2)")
    return totals.withColumn("gross_win", win).withColumn(
        "hold_percent", safe_ratio(F.col("gross_win") * 100, "total_stake")
    )


def monthly_revenue_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue of settled online bets, after merging the change feed into the ledger."""
    ledger = apply_changes(read_source(spark, source, "bet_ledger"), read_source(spark, source, "ledger_changes"))
    return monthly_revenue(ledger, read_source(spark, source, "bet_legs"))


# Payouts and gaps ------------------------------------------------------------------------


def market_payouts(ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """What each market of each sport takes in and pays out.

    A settled bet's stake and returns are shared over its legs by their portions, replayed legs
    counting once. Bets without returns, without legs, or whose portions sum to 0 are left out.
    """
    settled = ledger.where("date IS NOT NULL AND returns IS NOT NULL AND status <> 'pending'")
    own = legs.where("bet_id IS NOT NULL AND bet_portion IS NOT NULL").repartition("bet_id").distinct()
    whole = F.sum("bet_portion").over(Window.partitionBy("bet_id"))  # a bet has few legs
    part = F.col("bet_portion").cast("double") / F.col("whole").cast("double")
    shared = (
        own.withColumn("whole", whole)
        .where("whole <> 0")
        .join(settled.select(F.col("id").alias("bet_id"), "stake", "returns"), "bet_id")
        .groupBy(
            clean_name("leg_sport_name_reporting").alias("sport_name"),
            clean_name("leg_market_name_reporting").alias("market_name"),
        )
        .agg(
            F.count_distinct("bet_id").alias("bet_count"),
            F.sum(F.col("stake").cast("double") * part).alias("total_stake"),
            F.sum(F.col("returns").cast("double") * part).alias("total_returns"),
        )
    )
    return shared.withColumn("payout_percent", safe_ratio(F.col("total_returns") * 100, "total_stake"))


def settlement_gaps(ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """Bets with legs but no ledger row, ledger rows without legs, and bets still pending."""
    bets = (
        legs.where("bet_id IS NOT NULL")
        .repartition("bet_id")
        .distinct()
        .groupBy("bet_id")
        .agg(
            F.min("bet_placed_local_ts").alias("bet_date"),
            F.max("load_date").alias("last_load_date"),
            F.sum("bet_portion").alias("legs_stake"),
        )
    )
    both = bets.join(ledger.select("id", "status", "stake"), F.col("bet_id") == F.col("id"), "full_outer")
    unsettled, no_legs = F.col("id").isNull(), F.col("bet_id").isNull()
    gap = F.when(unsettled, "not_in_ledger").when(no_legs, "no_legs").when(F.col("status") == "pending", "pending")
    return both.withColumn("gap", gap).where("gap IS NOT NULL").select(
        F.coalesce("bet_id", "id").alias("bet_id"),
        "gap",
        "bet_date",
        "last_load_date",
        F.when(unsettled, F.col("legs_stake")).otherwise(F.col("stake")).cast("decimal(28,2)").alias("stake"),
    )


def _merged_ledger(spark: SparkSession, source: str) -> DataFrame:
    return apply_changes(read_source(spark, source, "bet_ledger"), read_source(spark, source, "ledger_changes"))


def market_payout_report(spark: SparkSession, source: str) -> DataFrame:
    """Stake, returns and payout of settled online bets per sport and market, to set margins."""
    return market_payouts(_merged_ledger(spark, source), read_source(spark, source, "bet_legs"))


def settlement_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Online bets that the ledger lacks or has as pending, and ledger bets without legs."""
    return settlement_gaps(_merged_ledger(spark, source), read_source(spark, source, "bet_legs"))


# History ---------------------------------------------------------------------------------


def ledger_states(ledger: DataFrame) -> DataFrame:
    """Ledger rows as the first states of their bets, with no change id."""
    return ledger.withColumns({"change_id": F.lit(None).cast("bigint"), "valid_from": F.col("updated_ts")}).select(*STATE_COLUMNS)


def change_states(changes: DataFrame) -> DataFrame:
    """Changes as states; those without a bet id are left out."""
    return changes.where(F.col("id").isNotNull()).withColumn("valid_from", F.col("updated_ts")).select(*STATE_COLUMNS)


def number_states(states: DataFrame) -> DataFrame:
    """Each bet's states in order, with their number and the time they held.

    The ledger row comes first, then changes by time and change id; a change given twice is
    one state. A state ends when the next begins. The window holds one bet's states, which are few.
    """
    turn = Window.partitionBy("id").orderBy(F.col("change_id").isNotNull(), "valid_from", "change_id")
    return states.dropDuplicates(["id", "change_id"]).select(
        "id",
        F.row_number().over(turn).alias("version"),
        "change_id",
        "date",
        "status",
        "stake",
        "returns",
        "valid_from",
        F.lead("valid_from").over(turn).alias("valid_to"),
    )


def extend_history(spark: SparkSession, target: str, states: DataFrame) -> None:
    """Add ``states`` to history ``target``, creating it if missing.

    Only id ranges with new states are written anew. States may come in any order and more than
    once: each bet's history is numbered again from all of its states.
    """
    if table_exists(spark, target):
        merge_ranges(states, target, lambda current: number_states(current.select(*STATE_COLUMNS).unionByName(states)))
    else:
        publish_ledger(spark, number_states(states), target)


def ledger_history_build(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Every state each bet has had and when it held, kept in ``target`` (default: a table in a
    fresh database)."""
    target = target or f"{fresh_database(spark, 'ledger_history')}.ledger_history"
    extend_history(spark, target, ledger_states(read_source(spark, source, "bet_ledger")))
    extend_history(spark, target, change_states(read_source(spark, source, "ledger_changes")))
    return spark.table(quote_name(target))
