"""Table readers.

A *source namespace* is either a folder of Parquet tables (``<root>/<name>.parquet``) or a
catalog namespace (``catalog.schema`` or ``schema``). Jobs name inputs logically and the
namespace decides where they live, so the same job runs against files or catalog tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagerkit.session import quote_name
from wagerkit.sources.schemas import conform


def is_path(namespace: str) -> bool:
    """True when ``namespace`` names a folder rather than a catalog namespace."""
    return "/" in namespace or "://" in namespace or namespace.startswith(".")


def source_path(namespace: str, name: str) -> str:
    """Location of Parquet table ``name`` under a folder namespace."""
    return f"{namespace.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession, namespace: str | Mapping[str, str], name: str, schema: StructType | None = None
) -> DataFrame:
    """Read input ``name`` from a source namespace (folder of Parquet tables or catalog namespace).

    Inputs that lie in different namespaces are given as a mapping from name to namespace.

    With ``schema`` the table must hold every declared column with the declared type
    (see :func:`wagerkit.sources.schemas.conform`).
    """
    if isinstance(namespace, Mapping):
        namespace = namespace[name]
    if is_path(namespace):
        df = spark.read.parquet(source_path(namespace, name))
    else:
        df = spark.table(quote_name(f"{namespace}.{name}"))
    return conform(df, schema) if schema is not None else df


def read_with_schema(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``location`` and refuse it unless it matches the declared schema.

    The check uses the files' footers only, so a mismatch raises before any row is returned.
    """
    return conform(spark.read.parquet(location), schema)


def read_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    ignore_corrupt: bool = False,
    ignore_missing: bool = False,
) -> DataFrame:
    """Read Parquet, optionally skipping unreadable or vanished files for this read only.

    Tolerance is a per-read option, never a session setting, so later reads stay strict.
    Give a schema when tolerating corrupt files: inference could otherwise pick the bad file.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if ignore_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    if isinstance(paths, str):
        return reader.parquet(paths)
    return reader.parquet(*paths)


def files_not_read_in_full(df: DataFrame) -> DataFrame:
    """Files listed for ``df`` that gave no row, or fewer rows than their footer states.

    The first are unreadable, vanished or empty; the others are damaged past their footer.
    Reading no column counts rows by the footers alone, reading all columns counts those that
    can be decoded. The listing is the only driver-side part and holds one entry per file.
    """
    listed = df.sparkSession.createDataFrame([(p,) for p in df.inputFiles()], "file_path string")
    path = F.input_file_name().alias("file_path")
    stated = df.select(path).groupBy("file_path").agg(F.count("*").alias("stated"))
    # the greatest hash is not used, but makes every column be decoded
    whole = df.select(path, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    decoded = whole.groupBy("file_path").agg(F.count("*").alias("decoded"), F.max("row").alias("greatest"))
    complete = stated.join(decoded, "file_path").where("decoded = stated and greatest is not null")
    return listed.join(complete, "file_path", "left_anti")
