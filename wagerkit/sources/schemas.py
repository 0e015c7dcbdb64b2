"""Declared schemas of the sportsbook tables, and a strict check against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One row per leg of a bet, as the online and Canadian feeds deliver it.
LEGS_SCHEMA = StructType(
    [
        StructField("bet_id", LongType()),
        StructField("leg_number", IntegerType()),
        StructField("bet_placed_local_ts", TimestampNTZType()),
        StructField("leg_sport_name_reporting", StringType()),
        StructField("leg_competition_name_reporting", StringType()),
        StructField("leg_market_name_reporting", StringType()),
        StructField("bet_portion", DecimalType(18, 2)),
        StructField("load_date", DateType()),
    ]
)

# One row per settled (or pending) bet.
LEDGER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("status", StringType()),
        StructField("stake", DecimalType(18, 2)),
        StructField("returns", DecimalType(18, 2)),
        StructField("updated_ts", TimestampType()),
    ]
)

# Full new state of a bet as of updated_ts, identified by change_id.
CHANGES_SCHEMA = StructType([StructField("change_id", LongType()), *LEDGER_SCHEMA.fields])

LEG_NAME_COLUMNS = (
    "leg_sport_name_reporting",
    "leg_competition_name_reporting",
    "leg_market_name_reporting",
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Check ``df`` against ``schema`` and return only the declared columns, in declared order.

    Raises :class:`SchemaMismatch` before any row is read when a declared column is missing
    or has a different type. Extra columns are dropped. Nothing is cast or trimmed.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
