"""SimHash near-duplicates with pigeonring candidate filtering.

A text's fingerprint has a bit set where more than half of its shingle hashes have it. Two
fingerprints that differ in few bits are linked, and linked documents form groups.

Candidates come from the pigeonring principle. Cut the 64 bits into m segments on a ring. If
two fingerprints differ in at most t bits, then from some segment on, every chain of l
consecutive segments differs in at most l * t / m bits. The first segments of such a chain
therefore agree exactly, and the ones after them hold at most one difference, so one half of
those agrees too. These agreeing segments are the join keys; the budgets of the whole chain
then prune candidates before the full bit distance is taken.

Copies share a fingerprint and count once. A key shared by many different fingerprints (near
copies of one text) is never paired up: its members are grouped by the fingerprints one bit
away from them, which links exactly those at most two bits apart, in groups of 65 at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from wagerkit.llm.components import connected_components
from wagerkit.llm.staging import staged
from wagerkit.llm.tasks import map_batches
from wagerkit.sources import read_source

BITS = 64
SEGMENTS = 8
SHINGLE_WORDS = 3
MOST_BITS = 2
PAIRED_KEY_SIZE = 32

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEED = 42


def shingle_values(text: str | None, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words (a shorter text is one run; no words, none)."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    length = min(length, len(words))
    spans = zip(starts[: len(words) - length + 1].tolist(), (ends[length - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], _SEED) for a, b in spans), np.uint64, len(words) - length + 1)


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned 64-bit number; 0 for a text without words."""
    values = shingle_values(text, length)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, values.size, 1 << 16):
        block = values[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > values.size).tobytes(), "big")


def fingerprints(documents: DataFrame, length: int = SHINGLE_WORDS, *kept: Column) -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed long), then ``kept``, per document."""
    rows = documents.select("doc_id", "text", *kept)
    others = rows.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter(
                (fingerprint(text, length) for text in batch.column("text").to_pylist()), np.uint64, batch.num_rows
            )
            columns = {name: batch.column(name) for name in others.names} | {"bits": pa.array(bits.view(np.int64))}
            yield pa.RecordBatch.from_pydict(columns)

    return map_batches(rows, run, StructType(others.fields + [StructField("bits", LongType())]))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segment_masks(segments: int) -> list[int]:
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:])]


def key_masks(segments: int, most_bits: int) -> list[int]:
    """Bit masks of which every pair at most ``most_bits`` apart agrees on at least one."""
    if most_bits == 0:
        return [(1 << BITS) - 1]
    parts = _segment_masks(segments)
    exact = ceil(segments / most_bits) - 1  # chains up to here have a budget below one bit
    single = min(ceil(2 * segments / most_bits) - 1, segments)  # and up to here below two
    half = (single - exact) // 2
    choices = [range(exact, exact + half), range(exact + half, single)] if half else [range(0)]
    masks = {
        sum(parts[(start + i) % segments] for i in [*range(exact), *choice])
        for start in range(segments)
        for choice in choices
    }
    return sorted(masks)


def _chain_within_budget(difference: Column, segments: int, most_bits: int) -> Column:
    """True if from some segment on all chains keep to their share of ``most_bits``."""
    parts = [F.bit_count(difference.bitwiseAND(F.lit(_signed(mask)))) for mask in _segment_masks(segments)]

    def holds(start: int) -> Column:
        total, result = F.lit(0), F.lit(True)
        for length in range(1, segments + 1):
            total = total + parts[(start + length - 1) % segments]
            result = result & (total <= length * most_bits // segments)
        return result

    return reduce(or_, (holds(start) for start in range(segments)))


def near_links(bits: DataFrame, most_bits: int = MOST_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links between different fingerprints (column ``bits``, unique) that suffice to connect
    all those at most ``most_bits`` apart: columns a and b."""
    if not 0 <= most_bits <= 2 or segments <= most_bits:
        raise ValueError("most_bits must be 0, 1 or 2, and there must be more segments than that")
    keys = bits.select(
        "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in key_masks(segments, most_bits)])).alias(
            "mask", "key"
        ),
    )
    shared = staged(keys.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "shared-keys")
    members = staged(keys.join(shared, ["mask", "key"]), "key-members")

    few = members.where(F.col("size") <= PAIRED_KEY_SIZE)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        few.select("mask", "key", F.col("bits").alias("a"))
        .join(few.select("mask", "key", F.col("bits").alias("b")), ["mask", "key"])
        .where(F.col("a") < F.col("b"))
        .where(_chain_within_budget(difference, segments, most_bits))
        .where(F.bit_count(difference) <= most_bits)
        .select("a", "b")
    )

    many = members.where(F.col("size") > PAIRED_KEY_SIZE).select("bits").distinct()
    flips = [F.lit(_signed(1 << i)) for i in range(BITS)]
    if most_bits == 2:  # two fingerprints two bits apart are both one bit from a third
        meeting = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(flip) for flip in flips])
    else:  # one bit apart: equal once that bit is cleared
        meeting = F.array(*[F.col("bits").bitwiseAND(F.bitwise_not(flip)) for flip in flips])
    around = many.select("bits", F.posexplode(meeting).alias("flip", "centre"))
    group = ["centre"] if most_bits == 2 else ["flip", "centre"]
    stars = around.select(F.min("bits").over(Window.partitionBy(*group)).alias("a"), F.col("bits").alias("b"))
    return pairs.union(stars.where("a < b")).distinct()


def groups(prints: DataFrame, most_bits: int = MOST_BITS, segments: int = SEGMENTS) -> DataFrame:
    """The group of every fingerprint in ``prints`` (doc_id, bits): columns bits, root (a
    fingerprint that names the group) and component_id (its smallest doc_id; null ids count
    only where a group has no other)."""
    unique = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    linked = connected_components(near_links(unique.select("bits"), most_bits, segments))
    rooted = staged(
        unique.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
            "bits", "first", F.coalesce("component", "bits").alias("root")
        ),
        "rooted",
    )
    smallest = staged(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "groups")
    return staged(rooted.join(smallest, "root").select("bits", "root", "component_id"), "grouped")


def near_duplicates(
    documents: DataFrame, length: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Null, empty and blank texts have fingerprint zero and link like any other. Repeated rows
    are returned each; other columns of ``documents`` are ignored.
    """
    prints = staged(fingerprints(documents, length), "prints")
    return prints.join(groups(prints, most_bits, segments), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, length: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """The rows of ``documents`` with one left of each near-duplicate group: that with the
    smallest doc_id. Of rows that repeat id and text only one stays; rows that repeat an id
    with texts of different groups all stay."""
    row_key = [F.xxhash64("doc_id", "text").alias("row_key"), F.hash("text", "doc_id").alias("row_check")]
    prints = staged(fingerprints(documents, length, *row_key), "prints")
    grouped = groups(prints, most_bits, segments)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row_check")
    kept = prints.join(grouped.select("bits", "root"), "bits").groupBy("root").agg(F.min(first).alias("first"))
    kept = staged(kept.select("first.row_key", "first.row_check"), "kept")
    rows = documents.select(F.struct("*").alias("row"), *row_key)
    keys = ["row_key", "row_check"]
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, fingerprints up to 2 bits apart."""
    return near_duplicates(read_source(spark, source, "documents"))
