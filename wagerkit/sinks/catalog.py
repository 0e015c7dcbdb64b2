"""Catalog housekeeping for the tables jobs publish."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wagerkit.session import quote_name, run_id, safe_name, shared_dir


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when table or view ``name`` exists."""
    return spark.catalog.tableExists(name)


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database below the shared job folder and return its name.

    Every run gets its own namespace and folder, so leftovers of earlier runs never clash
    with the tables this run creates.
    """
    name = f"{safe_name(prefix)}_{run_id()}"
    location = f"{shared_dir(spark)}/wagerkit-warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION '{location}'")
    return name
