"""Audits of the ledger's change feed: status moves, late changes, and what a merge changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.operators.difference import changed_rows
from wagerkit.plans.ledger import apply_changes, utc_day
from wagerkit.session import quote_name
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sinks.publish import overwrite_table
from wagerkit.sources.tables import read_source


def status_transitions(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Moves, distinct bets, stake and returns per pair of old and new status.

    A bet's changes follow each other by time, then change id; its first one moves it from its
    ledger status (NULL when the ledger lacks it). Copies of a change count once. The window
    holds one bet's changes, which are few.
    """
    moves = changes.where(F.col("id").isNotNull()).dropDuplicates(["id", "change_id"])
    turn = Window.partitionBy("id").orderBy("updated_ts", "change_id")
    moves = moves.withColumn("previous", F.lag("status").over(turn)).withColumn("turn", F.row_number().over(turn))
    known = ledger.select("id", F.col("status").alias("ledger_status"))
    return (
        moves.join(known, "id", "left")
        .withColumn("old_status", F.when(F.col("turn") == 1, F.col("ledger_status")).otherwise(F.col("previous")))
        .groupBy("old_status", F.col("status").alias("new_status"))
        .agg(
            F.count(F.lit(1)).alias("change_count"),
            F.count_distinct("id").alias("bet_count"),
            F.sum("stake").alias("total_stake"),
            F.sum("returns").alias("total_returns"),
        )
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after the UTC day of their settlement date had ended."""
    return changes.where(utc_day("updated_ts") > F.col("date"))


def late_impact(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Settled totals per date and status without and with the late changes, where they differ
    or a late change carries that date and status. NULL is a key value like any other."""

    def totals(rows: DataFrame, when: str) -> DataFrame:
        return rows.select(
            "date", "status", F.lit(when).alias("when"), "stake", "returns", F.lit(None).cast("bigint").alias("change_id")
        )

    late = late_changes(changes).where(F.col("id").isNotNull())
    on_time = changes.where(~F.coalesce(utc_day("updated_ts") > F.col("date"), F.lit(False)))
    rows = (
        totals(apply_changes(ledger, on_time), "before")
        .unionByName(totals(apply_changes(ledger, changes), "after"))
        .unionByName(late.select("date", "status", F.lit("late").alias("when"), "stake", "returns", "change_id"))
    )

    def of(when: str, column: str) -> F.Column:
        return F.when(F.col("when") == when, F.col(column))

    sums = [F.sum(of(when, c)).alias(f"{c}_{when}") for c in ("stake", "returns") for when in ("before", "after")]
    counts = [F.count_if(F.col("when") == when).alias(f"bets_{when}") for when in ("before", "after")]
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("bets", "stake", "returns")]
    return (
        rows.groupBy("date", "status")
        .agg(F.count_distinct(of("late", "change_id")).alias("late_changes"), *counts, *sums)
        .where((F.col("late_changes") > 0) | ~(same[0] & same[1] & same[2]))
    )


def ledger_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """How the change feed moves bets from status to status."""
    return status_transitions(read_source(spark, source, "bet_ledger"), read_source(spark, source, "ledger_changes"))


def late_change_impact(spark: SparkSession, source: str, late_table: str | None = None) -> DataFrame:
    """What late changes alter in the settled totals.

    The late changes themselves are written to ``late_table``, or to a table in a fresh
    database, for whoever has to approve them.
    """
    changes = read_source(spark, source, "ledger_changes")
    late_table = late_table or f"{fresh_database(spark, 'late_changes')}.late_changes"
    overwrite_table(late_changes(changes), late_table)
    return late_impact(read_source(spark, source, "bet_ledger"), changes)


def ledger_version_diff(spark: SparkSession, source: str) -> DataFrame:
    """Rows that differ between the ledger before and after its changes are merged."""
    before = read_source(spark, source, "bet_ledger")
    return changed_rows(before, apply_changes(before, read_source(spark, source, "ledger_changes")))
