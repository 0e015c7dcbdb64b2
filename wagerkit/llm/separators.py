"""Token counts from flat token files by scanning for end-of-document identifiers.

A flat token file is nothing but fixed-width token ids, document after document, each closed
by one separator id; there is no index. The file is cut into blocks that tasks search with
vector comparisons. A document may begin in one block and end several later, so the blocks'
results are stitched: a prefix scan over one small row per block carries the position after
the last separator, and the number of documents so far, into the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.llm.staging import dealt_out, staged
from wagerkit.llm.tasks import map_batches

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 32


def separator_positions(tokens: np.ndarray, separator: int) -> np.ndarray:
    """Where a block of token ids holds the separator."""
    return np.flatnonzero(tokens == separator)


def token_counts(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens of every document in the flat token files in column ``path``.

    Ids are unsigned little-endian numbers of ``width`` bytes. Returns ``path``, ``document``
    (its number in the file, from 0), ``start`` (its first token's position), ``tokens``
    (separator not counted) and ``closed``: false for tokens left after the last separator.
    An empty file has no document, two separators in a row enclose one of 0 tokens, and bytes
    short of a whole id at the end are an error. Each file is read once.
    """
    step = max(1, block_bytes // width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            size = store.get_file_info(name).size
            if size % width:
                raise ValueError(f"{path} does not hold whole {width}-byte ids")
            first = np.arange(0, size // width, step)
            last = np.minimum(first + step, size // width)
            yield pa.RecordBatch.from_pydict({"path": pa.array([path] * first.size, pa.string()), "first": first, "last": last})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["first"] * width)
                tokens = np.frombuffer(file.read((row["last"] - row["first"]) * width), f"<u{width}")
            ends = separator_positions(tokens, separator) + row["first"]
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()} | {"ends": [ends]})

    blocks = map_batches(files.select("path"), cut, "path string, first long, last long")
    blocks = dealt_out(blocks, "blocks", BLOCKS_PER_TASK, "path", "first")
    found = staged(map_batches(blocks, search, "path string, first long, last long, ends array<long>"), "separators")

    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        found.select("path", "first", "last", F.size("ends").alias("closed"), F.try_element_at("ends", F.lit(-1)).alias("end"))
        .withColumn("begin", F.coalesce(F.max("end").over(earlier) + 1, F.lit(0)))
        .withColumn("before", F.coalesce(F.sum("closed").over(earlier), F.lit(0)))
    )
    carried = staged(carried, "stitches")
    closed = (
        found.join(carried.select("path", "first", "begin", "before"), ["path", "first"])
        .select("path", "before", F.concat(F.array("begin"), F.transform("ends", lambda end: end + 1)).alias("starts"), F.posexplode("ends").alias("at", "end"))
        .select("path", (F.col("before") + F.col("at")).alias("document"), F.get("starts", F.col("at")).alias("start"), "end")
        .select("path", "document", "start", (F.col("end") - F.col("start")).alias("tokens"), F.lit(True).alias("closed"))
    )
    rest = (
        carried.groupBy("path")
        .agg(F.sum("closed").alias("document"), (F.coalesce(F.max("end") + 1, F.lit(0))).alias("start"), F.max("last").alias("size"))
        .where("size > start")
        .select("path", "document", "start", (F.col("size") - F.col("start")).alias("tokens"), F.lit(False).alias("closed"))
    )
    return closed.union(rest)
