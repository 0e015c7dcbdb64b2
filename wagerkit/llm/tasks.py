"""Running Python functions over Arrow batches in tasks, with steady memory."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` for workers that run many tasks.

    Every task receives the function anew, with the tables it refers to. Functions and their
    modules refer to each other, so those of earlier tasks stay in memory until the garbage
    collector runs; large arrays do not make it run. Hence each task starts with a collection
    and ends by handing unused memory back.

    Columns may have any names: those that Spark would read as a path into a struct travel under
    others and have their own again in the batches that the function sees.
    """
    names = rows.columns
    plain = [f"\u241f{at}" if "." in name or "`" in name else name for at, name in enumerate(names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()
        yield from function(batches if plain == names else (batch.rename_columns(names) for batch in batches))
        pa.default_memory_pool().release_unused()

    return (rows if plain == names else rows.toDF(*plain)).mapInArrow(run, schema)
