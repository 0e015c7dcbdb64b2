"""Benchmark decontamination: find short test items inside long documents.

An item is contained in a document if at least 80% of its distinct five-word shingles occur
there. MinHash compares sets of like size, so items are partitioned by their number of
shingles, and for each partition a document is read through windows of twice that size, each
overlapping the next by half. An item then meets a window that holds all of it and is not
much larger, and shares some minimum with it almost surely. The few candidates found that way
are verified by exact shingle containment in the whole document.

Items with up to eight shingles are too few for minima; all their shingles are looked up. An
item of fewer than five words is looked up as a whole among the document's runs of as many words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wagerkit.llm.tasks import map_batches
from wagerkit.llm.words import WORD, shingle_hashes, tokens_of
from wagerkit.sources import read_source

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
MINIMA = 48
#: Test items are sent to the executors in blocks of at most about this many bytes of text.
BLOCK_BYTES = 16 << 20

_TINY = 8
_FILTER_BITS = 20
_FACTORS = np.random.default_rng(11).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = re.compile(rb"[0-9a-z\x7f-\xff]+")


class Partition(NamedTuple):
    """Signature values (sorted) of the items with up to ``size`` shingles of ``words`` words, and
    whose they are."""

    words: int
    size: int
    values: np.ndarray
    owners: np.ndarray
    seen: np.ndarray


class Items(NamedTuple):
    """A bounded block of test items, ready for search."""

    ids: list
    shingles: list[set]
    partitions: list[Partition]


def shingles(text: str | None, length: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """Distinct shingles of a text in lower case; a text of fewer words is one shingle."""
    words = _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    length = min(length, len(words))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()


def _word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    for tokens in tokens_of(texts):
        yield tokens.hashes[tokens.classes == WORD]


def prepare(ids: Sequence, texts: Sequence[str | None]) -> Items:
    """Signatures of the items, partitioned by size; items without words match nothing."""
    signatures: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
    for owner, words in enumerate(_word_hashes(texts)):
        length = min(SHINGLE_WORDS, words.size)
        found = np.unique(shingle_hashes(words, SHINGLE_WORDS))
        if found.size == 0:
            continue
        if found.size <= _TINY:
            signatures.setdefault((length, 1), []).append((found, owner))
        else:
            size = 1 << int(found.size - 1).bit_length()
            signatures.setdefault((length, size), []).append((np.multiply.outer(_FACTORS, found).min(axis=1), owner))
    partitions = []
    for (length, size), rows in sorted(signatures.items()):
        values = np.concatenate([row[0] for row in rows])
        owners = np.repeat([row[1] for row in rows], [row[0].size for row in rows])
        order = np.argsort(values, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[values >> np.uint64(64 - _FILTER_BITS)] = True
        partitions.append(Partition(length, size, values[order], owners[order], seen))
    return Items(list(ids), [shingles(text) for text in texts], partitions)


def _owners(partition: Partition, values: np.ndarray) -> set[int]:
    """Items of a partition that have one of the values in their signature."""
    values = values[partition.seen[values >> np.uint64(64 - _FILTER_BITS)]]
    low, high = (np.searchsorted(partition.values, values, side) for side in ("left", "right"))
    return {int(owner) for a, b in zip(low, high) for owner in partition.owners[a:b]}


def candidates(words: np.ndarray, items: Items) -> set[int]:
    """Items that share a shingle, or a minimum of some window of shingles, with a document's words."""
    result: set[int] = set()
    if words.size == 0:
        return result
    found = shingle_hashes(words, SHINGLE_WORDS)
    large = [p for p in items.partitions if p.size > 1]
    for partition in items.partitions:
        if partition.size == 1:
            short = partition.words < SHINGLE_WORDS
            result |= _owners(partition, shingle_hashes(words, partition.words) if short else found)
    step = max([1 << 12, *(2 * p.size for p in large)])  # a multiple of every window's half
    for start in range(0, found.size if large else 0, step):
        # each stretch reaches one window's half into the next, so no window is cut
        mixed = np.multiply.outer(_FACTORS, found[start : start + step + max(p.size for p in large)])
        for partition in large:
            minima = np.minimum.reduceat(mixed, np.arange(0, mixed.shape[1], partition.size), axis=1)
            if minima.shape[1] > 1:
                minima = np.minimum(minima[:, :-1], minima[:, 1:])
            result |= _owners(partition, minima.ravel())
    return result


def contained(texts: Sequence[str | None], items: Items, least: float) -> Iterator[list[tuple[int, float]]]:
    """For each text the items it contains, by position in ``items``, with the exact share."""
    for text, words in zip(texts, _word_hashes(texts)):
        owners = candidates(words, items)
        lengths = {owner: len(next(iter(items.shingles[owner]))) for owner in sorted(owners)}
        own = {length: shingles(text, length) for length in set(lengths.values())}
        shares = ((o, len(items.shingles[o] & own[n]) / len(items.shingles[o])) for o, n in lengths.items())
        yield [(owner, share) for owner, share in shares if share >= least]


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The test items (item_id, text) in blocks small enough to send to every executor.

    The total size is measured first. One block is the rule; a larger set is dealt over
    several by a hash, and each block then takes its own pass over the documents.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.select("item_id", "text").collect()
        yield prepare([row[0] for row in rows], [row[1] for row in rows])


def find_contained(documents: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """Test items found inside documents: doc_id, item_id and the share of its shingles.

    One row per document row and item; null and empty texts contain nothing and are contained
    nowhere. Repeated rows on either side give repeated results; other columns are ignored.
    """
    ids, item_ids = documents.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {ids.simpleString()}, item_id {item_ids.simpleString()}, contained double"
    result = None
    for block in item_blocks(items):

        def run(batches: Iterator[pa.RecordBatch], block: Items = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch.column("doc_id")
                matches = [
                    (row, block.ids[owner], share)
                    for row, found in enumerate(contained(batch.column("text").to_pylist(), block, least))
                    for owner, share in found
                ]
                rows, owners, shares = zip(*matches) if matches else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(rows, pa.int64())), pa.array(owners, to_arrow_type(item_ids)), pa.array(shares, pa.float64())],
                    names=["doc_id", "item_id", "contained"],
                )

        found = map_batches(documents.select("doc_id", "text"), run, schema)
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(documents: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """The rows of ``documents`` that contain none of the test items, unchanged."""
    for block in item_blocks(items):

        def run(batches: Iterator[pa.RecordBatch], block: Items = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([not found for found in contained(texts, block, least)], pa.bool_()))

        documents = map_batches(documents, run, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that was found."""
    return find_contained(read_source(spark, source, "documents"), read_source(spark, source, "benchmark"))
