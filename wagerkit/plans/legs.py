"""Jobs over the online legs table: row transforms, profiles, rankings and samples."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from wagerkit.functions.categories import categorise, keyword_category
from wagerkit.functions.numeric import percent_of_total
from wagerkit.functions.text import clean_name, format_timestamp
from wagerkit.operators.aggregates import approx_distinct, group_count_sum_avg
from wagerkit.operators.filters import filter_lookback
from wagerkit.operators.projections import null_flags, project_rename
from wagerkit.operators.quality import null_profile, null_ranking, row_count, validation_report, value_range
from wagerkit.operators.ranking import global_rank, top_k
from wagerkit.session import run_id
from wagerkit.sources.sampling import sample_recent
from wagerkit.sources.schemas import LEG_NAME_COLUMNS, LEGS_SCHEMA
from wagerkit.sources.tables import read_source

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_REQUIRED = ("bet_id", "bet_placed_local_ts", "leg_sport_name_reporting", "bet_portion")


def _legs(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, "bet_legs")


# Row-level transforms ---------------------------------------------------------------------


def legs_lookback_filter(
    spark: SparkSession, source: str, as_of: dt.date | str | None = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Online legs placed from midnight ``days`` days before ``as_of`` onwards."""
    return filter_lookback(_legs(spark, source), "bet_placed_local_ts", as_of, days)


def leg_column_projection(spark: SparkSession, source: str) -> DataFrame:
    """The leg columns the summary uses, under the summary's names."""
    return project_rename(
        _legs(spark, source),
        {
            "bet_placed_local_ts": "bet_date",
            "leg_sport_name_reporting": "sport_name",
            "leg_competition_name_reporting": "competition_name",
            "leg_market_name_reporting": "market_name",
            "bet_id": "bet_id",
            "bet_portion": "bet_portion",
        },
    )


def leg_null_flags(spark: SparkSession, source: str) -> DataFrame:
    """Per leg row, 1/0 flags for NULL id, time, names and portion."""
    checked = ["bet_id", "bet_placed_local_ts", *LEG_NAME_COLUMNS, "bet_portion"]
    return null_flags(_legs(spark, source), checked, carry=["bet_id", "leg_number", "load_date"])


def with_clean_names(legs: DataFrame) -> DataFrame:
    """Legs plus trimmed, lower-cased copies of the three name columns."""
    return legs.withColumns(
        {
            "sport_name_clean": clean_name("leg_sport_name_reporting"),
            "competition_name_clean": clean_name("leg_competition_name_reporting"),
            "market_name_clean": clean_name("leg_market_name_reporting"),
        }
    )


def clean_leg_names(spark: SparkSession, source: str) -> DataFrame:
    """Every online leg with cleaned sport, competition and market names."""
    return with_clean_names(_legs(spark, source))


def sport_categorisation(spark: SparkSession, source: str) -> DataFrame:
    """Every online leg labelled with its sport category (native CASE, no Python worker)."""
    return categorise(_legs(spark, source), "leg_sport_name_reporting")


def apply_row_function(
    df: DataFrame,
    fn: Callable,
    inputs: Sequence[str],
    output: str,
    return_type: DataType = StringType(),
) -> DataFrame:
    """Append ``output`` computed by the caller's Python function ``fn`` of one row's inputs.

    The function runs through an Arrow-batched UDF: rows travel to Python in columnar
    batches, and ``fn`` gets each row's own values (exact integers, None for NULL). The module that
    defines ``fn`` (and this library) is shipped with the UDF by value, so workers need not
    have it installed; large dependencies still belong on the executors (``--py-files``).
    """
    _ship_by_value(fn)

    function = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, function(*[F.col(f"`{c}`") for c in inputs]))


def _ship_by_value(fn: Callable) -> None:
    """Pickle the library, and the module defining ``fn``, by value for Python workers."""
    from pyspark import cloudpickle

    import wagerkit

    cloudpickle.register_pickle_by_value(wagerkit)
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins") and not module.__name__.startswith("wagerkit"):
        package = sys.modules.get(module.__name__.split(".")[0], module)
        if getattr(package, "__file__", None) and "site-packages" not in package.__file__:
            cloudpickle.register_pickle_by_value(package)


def fold_accents(text: str | None) -> str | None:
    """Strip accents (``Montaña`` -> ``Montana``); an example of a caller's row function."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def custom_function_column(spark: SparkSession, source: str) -> DataFrame:
    """Online legs with ``competition_name_ascii``, derived by a caller's Python function."""
    return apply_row_function(
        _legs(spark, source), fold_accents, ["leg_competition_name_reporting"], "competition_name_ascii"
    )


# Categories -------------------------------------------------------------------------------


def category_pairs(legs: DataFrame) -> DataFrame:
    """Distinct raw sport names with their category (computed once per name, after distinct)."""
    names = legs.select(F.col("leg_sport_name_reporting").alias("sport_name")).distinct()
    return names.withColumn("sport_category", keyword_category("sport_name"))


def sport_category_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct raw sport name of the online legs with its category."""
    return category_pairs(_legs(spark, source))


def category_listing(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The first ``k`` distinct raw sport names, ordered by category then name (NULL first)."""
    pairs = category_pairs(_legs(spark, source))
    order = [F.col("sport_category").asc(), F.col("sport_name").asc_nulls_first()]
    return top_k(pairs, order, k).select("rank", "sport_name", "sport_category")


# Grouped profiles -------------------------------------------------------------------------


def sport_leg_totals(spark: SparkSession, source: str) -> DataFrame:
    """Legs, stake and mean stake per leg for each raw sport name."""
    return group_count_sum_avg(_legs(spark, source), {"sport_name": "leg_sport_name_reporting"}, "bet_portion")


def recent_top_sports_by_legs(
    spark: SparkSession, source: str, as_of: dt.date | str | None = DEFAULT_AS_OF, days_back: int = 7, k: int = 10
) -> DataFrame:
    """The ``k`` raw sport names with most legs in the last ``days_back`` days (no row cap)."""
    recent = filter_lookback(_legs(spark, source), "bet_placed_local_ts", as_of, days_back)
    totals = group_count_sum_avg(recent, {"sport_name": "leg_sport_name_reporting"}, "bet_portion")
    order = [F.col("bet_count").desc(), F.col("sport_name").asc_nulls_last()]
    return top_k(totals, order, k).select("rank", "sport_name", "bet_count", "total_stake", "avg_stake")


def daily_sport_summary(spark: SparkSession, source: str) -> DataFrame:
    """Distinct bets, legs and stake per placement day and cleaned sport, with category."""
    legs = _legs(spark, source).where(F.col("bet_placed_local_ts").isNotNull())
    grouped = legs.groupBy(
        F.to_date("bet_placed_local_ts").alias("bet_day"),
        clean_name("leg_sport_name_reporting").alias("sport_name_clean"),
    ).agg(
        F.count_distinct("bet_id").alias("bet_count"),
        F.count(F.lit(1)).alias("leg_count"),
        F.sum("bet_portion").alias("total_stake"),
    )
    return grouped.select(
        "bet_day",
        "sport_name_clean",
        keyword_category("sport_name_clean").alias("sport_category"),
        "bet_count",
        "leg_count",
        "total_stake",
    )


def competition_leg_share(spark: SparkSession, source: str) -> DataFrame:
    """Legs, share of all legs and rank of every raw competition name (the skewed key)."""
    counts = (
        _legs(spark, source)
        .groupBy(F.col("leg_competition_name_reporting").alias("competition_name"))
        .agg(F.count(F.lit(1)).alias("leg_count"))
    )
    total = counts.select(F.sum("leg_count")).scalar()
    shared = counts.withColumn("share_percent", percent_of_total(F.col("leg_count"), total))
    order = [F.col("leg_count").desc(), F.col("competition_name").asc_nulls_last()]
    return global_rank(shared, order).select("competition_name", "leg_count", "share_percent", "rank")


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rows and distinct bets by whole days between placement date and load date."""
    legs = _legs(spark, source)
    lag = F.datediff(F.col("load_date"), F.to_date("bet_placed_local_ts")).cast("int")
    return legs.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("leg_count"), F.count_distinct("bet_id").alias("bet_count")
    )


def approx_distinct_bets(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct bets in the online legs (HyperLogLog++, 2% relative error)."""
    return approx_distinct(_legs(spark, source), None, "bet_id")


def approx_distinct_bets_by_sport(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct bets per raw sport name."""
    return approx_distinct(_legs(spark, source), {"sport_name": "leg_sport_name_reporting"}, "bet_id")


# Quality checks and quick looks -----------------------------------------------------------


def legs_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of rows in the online legs table."""
    return row_count(_legs(spark, source))


def legs_validation_report(
    spark: SparkSession, source: str, required: Sequence[str] = DEFAULT_REQUIRED, min_rows: int = 1
) -> DataFrame:
    """One-row gate report: missing required columns, row count, passed."""
    return validation_report(_legs(spark, source), required, min_rows)


def legs_null_profile(spark: SparkSession, source: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One-pass NULL profile; by default of the first ten columns."""
    return null_profile(_legs(spark, source), columns)


def legs_null_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Columns of the online legs holding NULLs, most first, with their share of rows."""
    return null_ranking(_legs(spark, source))


def legs_time_range(spark: SparkSession, source: str) -> DataFrame:
    """Earliest and latest placement time."""
    return value_range(_legs(spark, source), "bet_placed_local_ts")


def legs_time_range_text(spark: SparkSession, source: str) -> DataFrame:
    """Placement time range as 'yyyy-MM-dd HH:mm:ss' text; NULL (not 'None') when empty."""
    rng = value_range(_legs(spark, source), "bet_placed_local_ts")
    return rng.select(format_timestamp("min_date").alias("min_date"), format_timestamp("max_date").alias("max_date"))


def legs_preview(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Any ``k`` rows of the online legs."""
    return _legs(spark, source).limit(int(k))


def recent_legs_sample(
    spark: SparkSession,
    source: str,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    days_back: int = 7,
    max_rows: int | None = 10000,
) -> DataFrame:
    """Online legs of the last ``days_back`` days, capped at ``max_rows``; not random."""
    return sample_recent(_legs(spark, source), "bet_placed_local_ts", as_of, days_back, max_rows)


def legs_read_with_schema(spark: SparkSession, source: str) -> DataFrame:
    """The online legs read against their declared schema; a mismatch raises before any row."""
    return read_source(spark, source, "bet_legs", schema=LEGS_SCHEMA)


# Parameterised SQL ------------------------------------------------------------------------

# The summary's source query. The table arrives as an identifier parameter and the window as
# value parameters, so nothing is pasted into the statement text.
SUMMARY_SOURCE_SQL = """
SELECT bet_placed_local_ts            AS bet_date,
       leg_sport_name_reporting       AS sport_name,
       leg_competition_name_reporting AS competition_name,
       leg_market_name_reporting      AS market_name,
       count(DISTINCT bet_id)         AS bet_count,
       sum(bet_portion)               AS total_stake
FROM IDENTIFIER(:legs_table)
WHERE bet_placed_local_ts >= CAST(date_sub(:as_of, :days) AS TIMESTAMP_NTZ)
GROUP BY bet_placed_local_ts, leg_sport_name_reporting,
         leg_competition_name_reporting, leg_market_name_reporting
"""


def summary_source_sql(spark: SparkSession, table: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Run :data:`SUMMARY_SOURCE_SQL` against table ``table`` (any catalog name)."""
    return spark.sql(SUMMARY_SOURCE_SQL, args={"legs_table": table, "as_of": as_of, "days": int(days)})


def parameterised_summary_sql(
    spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """The summary's source query as parameterised SQL over the online legs."""
    legs = _legs(spark, source)
    view = f"bet_legs_{run_id()}"
    legs.createOrReplaceTempView(view)
    return summary_source_sql(spark, view, as_of, days)
