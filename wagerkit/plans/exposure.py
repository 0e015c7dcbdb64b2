"""Open stakes and late legs: what the ledger said at a given time.

Both reports order events in time per bet or per competition. Events are first added up per
day or per instant, so what is left to order is bounded by the calendar, and a competition
with a large share of all bets is split over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.functions.text import clean_name
from wagerkit.plans.ledger import apply_changes, utc_day
from wagerkit.sources.tables import read_source

# Legs after settlement -------------------------------------------------------------------


def daily_states(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The last state that each bet had on each UTC day on which it changed: bet_id, day, state.

    Among equal times the greatest change id wins, and any change beats the ledger row.
    """
    columns = ["updated_ts", "change_id", "date", "status", "returns"]
    rows = ledger.withColumn("change_id", F.lit(None).cast("bigint")).select("id", *columns)
    states = rows.unionByName(changes.where(F.col("id").isNotNull()).select("id", *columns))
    return states.groupBy(F.col("id").alias("bet_id"), utc_day("updated_ts").alias("day")).agg(
        F.max(F.struct(*columns)).alias("state")
    )


def legs_landed_settled(legs: DataFrame, ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Legs that landed when their bet was already settled, per bet and load date, with the
    state that held at the start of that day (UTC).

    This is an as-of join: legs and states of a bet are ordered by day, and each load date
    takes the greatest state of the days before it.
    """
    landed = (
        legs.where(F.col("bet_id").isNotNull())
        .distinct()
        .groupBy("bet_id", F.col("load_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("leg_count"), F.sum("bet_portion").cast("decimal(28,2)").alias("legs_stake"))
    )
    both = landed.unionByName(daily_states(ledger, changes), allowMissingColumns=True)
    earlier = Window.partitionBy("bet_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    held = both.withColumn("held", F.max("state").over(earlier))
    return held.where("leg_count IS NOT NULL AND held IS NOT NULL AND held.status <> 'pending'").select(
        "bet_id",
        F.col("day").alias("load_date"),
        "leg_count",
        "legs_stake",
        *[F.col(f"held.{name}") for name in ("date", "status", "returns", "updated_ts")],
    )


def legs_after_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Online legs that landed after their bet had settled, to re-check those settlements."""
    tables = (read_source(spark, source, name) for name in ("bet_legs", "bet_ledger", "ledger_changes"))
    return legs_landed_settled(*tables)


# Open stakes -----------------------------------------------------------------------------


def open_intervals(legs: DataFrame, ledger: DataFrame) -> DataFrame:
    """When each ledger bet was open and with what stake, per competition it includes.

    A bet is open from its first placement time to the midnight that ends its settlement date,
    or for good while it has none. Bets without a time, or placed after that end, never are.
    """
    stakes = (
        legs.where(F.col("bet_id").isNotNull())
        .distinct()
        .groupBy("bet_id", clean_name("leg_competition_name_reporting").alias("competition_name"))
        .agg(F.sum("bet_portion").alias("stake"), F.min("bet_placed_local_ts").alias("first_leg"))
    )
    opened = stakes.withColumn("opened", F.min("first_leg").over(Window.partitionBy("bet_id")))
    closed = ledger.select(F.col("id").alias("bet_id"), F.date_add("date", 1).cast("timestamp_ntz").alias("closed"))
    return (
        opened.join(closed, "bet_id")
        .where("competition_name IS NOT NULL AND opened IS NOT NULL AND (closed IS NULL OR opened < closed)")
        .select("competition_name", F.coalesce("stake", F.lit(0)).alias("stake"), "opened", "closed")
    )


def highest_open_stakes(intervals: DataFrame) -> DataFrame:
    """The greatest stake open at once per competition, when it was first reached, and how many
    bets were open then.

    Openings and closings are added up per instant. Running sums are taken within a day and
    start from the sum of all earlier days.
    """
    opening = F.struct(F.col("opened").alias("moment"), F.col("stake"), F.lit(1).alias("bets"))
    closing = F.struct(F.col("closed").alias("moment"), (-F.col("stake")).alias("stake"), F.lit(-1).alias("bets"))
    steps = intervals.select("competition_name", F.inline(F.array(opening, closing))).where("moment IS NOT NULL")
    instants = steps.groupBy("competition_name", F.to_date("moment").alias("day"), "moment").agg(
        F.sum("stake").alias("stake"), F.sum("bets").alias("bets")
    )
    before = Window.partitionBy("competition_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("competition_name", F.to_date("moment").alias("day")).agg(
        F.sum("stake").alias("day_stake"), F.sum("bets").alias("day_bets")
    )
    carried = days.select(
        "competition_name",
        "day",
        F.coalesce(F.sum("day_stake").over(before), F.lit(0)).alias("stake_before"),
        F.coalesce(F.sum("day_bets").over(before), F.lit(0)).alias("bets_before"),
    )
    so_far = Window.partitionBy("competition_name", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    levels = instants.join(carried, ["competition_name", "day"]).select(
        "competition_name",
        "moment",
        (F.col("stake_before") + F.sum("stake").over(so_far)).alias("open_stake"),
        (F.col("bets_before") + F.sum("bets").over(so_far)).alias("open_bets"),
    )
    # the least of the negated stakes is the greatest stake, at its earliest moment
    first_peak = F.min(F.struct((-F.col("open_stake")).alias("negated"), "moment", "open_bets")).alias("peak")
    peaks = levels.where("open_bets > 0").groupBy("competition_name").agg(first_peak)
    return peaks.select(
        "competition_name",
        (-F.col("peak.negated")).cast("decimal(28,2)").alias("peak_stake"),
        F.col("peak.moment").alias("peak_start"),
        F.col("peak.open_bets").alias("open_bets"),
    )


def open_stake_peaks(spark: SparkSession, source: str) -> DataFrame:
    """The highest stake that was open at once on each competition, to set exposure limits."""
    ledger = apply_changes(read_source(spark, source, "bet_ledger"), read_source(spark, source, "ledger_changes"))
    return highest_open_stakes(open_intervals(read_source(spark, source, "bet_legs"), ledger))
