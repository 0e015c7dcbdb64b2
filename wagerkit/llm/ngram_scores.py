"""Language-model scores by stupid backoff over all documents' word pairs.

A word scores log(pair count / count of the word before it) where the pair occurs at least
twice in the corpus; otherwise it backs off to its own share of all words, times a constant.
A document's score is the mean over its words, so higher means more like the corpus.

All counts are exact, and counted in relations spread by hash. Only the counts of the most
frequent words and of the most common pairs go to every task. Pairs of two frequent words are
dealt out by pair. A pair with a rare word goes to where that word is counted, and a pair of two
rare words to both places: the first word's scores it if it is repeated, the second word's if it
backs off. Common pairs are scored where the text is read, so no single pair can fill a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wagerkit.llm.tasks import map_batches
from wagerkit.llm.words import WORD, mix, small_batches, tokens_of
from wagerkit.sources import read_source

BACKOFF = 0.4
LEAST_COUNT = 2
#: Documents searched for frequent words and common pairs, and the share of all pairs that makes
#: one common.
SAMPLED_DOCUMENTS, COMMON_SHARE = 5_000, 1e-5
#: Words whose counts go to every task, at most 2**16: two of their places make a 32-bit pair.
FREQUENT_WORDS = 1 << 16
#: Pairs counted together in one task, and parts they are dealt in so that tasks are even.
PARTITION_PAIRS, PARTS_PER_PARTITION = 2_000_000, 4

#: A word is its place among the frequent ones, or else its hash with the top bit set. What stands
#: before a text's first word has a number of its own.
_START, _RARE = np.uint64(1 << 16), np.uint64(1 << 63)


def _place(among: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted array, -1 for those not in it."""
    if among.size == 0:
        return np.full(values.size, -1)
    at = np.minimum(np.searchsorted(among, values), among.size - 1)
    return np.where(among[at] == values, at, -1)


class Counts(NamedTuple):
    """Counts over the whole corpus that fit in every task."""

    words: int
    frequent: np.ndarray
    log_counts: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray

    def share(self, words: np.ndarray) -> np.ndarray:
        """Log share of all words that each frequent word has."""
        return self.log_counts[words.astype(np.int64)] - np.log(self.words)

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What the count of a pair of frequent words adds to the backed-off score; 0 for a rare pair."""
        full = np.log(counts) - self.log_counts[pairs >> 16] - self.share(pairs & 0xFFFF) - np.log(BACKOFF)
        return np.where(counts >= LEAST_COUNT, full, 0.0)

    def rare_scores(self, words: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Scores of pairs with a rare word, given all pairs that hold any of ``words``.

        ``words`` have the top bit set where they are the pair's second word. Each occurrence of
        a word is the second of one pair, which gives its count.
        """
        second = words >= _RARE
        _, at = np.unique(words | _RARE, return_inverse=True)
        own = np.log(np.bincount(at, second))[at]
        _, at, number = np.unique(mix(words + mix(others)), return_inverse=True, return_counts=True)
        number = number[at]
        known = others < _START
        other = np.zeros(words.size)
        other[known] = self.log_counts[others[known].astype(np.int64)]
        first, after = np.where(second, other, own), np.where(second, own, other)
        # of a pair of two rare words, each place gives the part that its own count decides
        full = np.where(known | ~second, np.log(number) - first, 0.0)
        backoff = np.where(known | second, after - np.log(self.words) + np.log(BACKOFF), 0.0)
        score = np.where(number >= LEAST_COUNT, full, backoff)
        return np.where(others == _START, own - np.log(self.words), score)


def _rows(schema: pa.Schema, count: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``count`` rows in which columns that are not given are null."""
    arrays = [columns.get(field.name, pa.nulls(count, field.type)) for field in schema]
    arrays = [a if isinstance(a, pa.Array) else pa.array(a, field.type) for a, field in zip(arrays, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _words_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for tokens in tokens_of(batch.column("text").to_pylist()):
        yield tokens.hashes[tokens.classes == WORD]


def _pairs_of(batch: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, then for every word the one before it and itself."""
    words = list(_words_of(batch))
    sizes = np.array([w.size for w in words])
    hashes = np.concatenate(words)
    at = _place(frequent, hashes)
    after = np.where(at >= 0, at.astype(np.uint64), hashes | _RARE)
    before = np.roll(after, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _START
    return sizes, before, after


def _frequent_pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for each pair of frequent words."""
    return (before.astype(np.int64) << 16) | after.astype(np.int64)


def _frequent_and_common(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and pairs that are common in a bounded sample; missing one costs balance, not correctness."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        words, counts = np.unique(np.concatenate([w for b in batches for w in _words_of(b)]), return_counts=True)
        most = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
        frequent = np.sort(words[most[counts[most] > 1]])
        yield pa.RecordBatch.from_pydict({"key": frequent.view(np.int64), "pair": np.zeros(frequent.size, bool)})
        pairs = []
        for batch in batches:
            _, before, after = _pairs_of(batch, frequent)
            both = (before < _START) & (after < _START)
            pairs.append(_frequent_pairs(before[both], after[both]))
        keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
        keys = keys[counts >= max(10, COMMON_SHARE * counts.sum())]
        yield pa.RecordBatch.from_pydict({"key": keys, "pair": np.ones(keys.size, bool)})

    every = max(1, documents.count() // SAMPLED_DOCUMENTS)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(2 * SAMPLED_DOCUMENTS)
    found = map_batches(sample.select("text").repartition(1), find, "key long, pair boolean").toPandas()
    keys, pair = found["key"].to_numpy(np.int64), found["pair"].to_numpy(bool)
    return np.sort(keys[~pair].view(np.uint64)), np.sort(keys[pair])


def count_corpus(documents: DataFrame) -> Counts:
    """Count all words, each frequent word and each common pair over every document."""
    frequent, common = _frequent_and_common(documents)
    size = frequent.size + common.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # frequent words, then common pairs, then all other words together
        counts = np.zeros(size + 1, np.int64)
        for batch in small_batches(batches):
            _, before, after = _pairs_of(batch, frequent)
            known = after < _START
            counts[: frequent.size] += np.bincount(after[known].astype(np.int64), minlength=frequent.size)
            counts[size] += np.count_nonzero(~known)
            known &= before < _START
            at = _place(common, _frequent_pairs(before[known], after[known]))
            counts[frequent.size : size] += np.bincount(at[at >= 0], minlength=common.size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "count": counts[used]})

    found = map_batches(documents.select("text"), count, "place long, count long").groupBy("place").agg(F.sum("count").alias("count"))
    rows = found.toArrow()
    counts = np.zeros(size + 1, np.int64)
    counts[rows["place"].to_numpy()] = rows["count"].to_numpy()
    words = int(counts[: frequent.size].sum() + counts[size])
    return Counts(max(words, 1), frequent, np.log(counts[: frequent.size]), common, counts[frequent.size : size])


def score(documents: DataFrame, counts: Counts | None = None) -> DataFrame:
    """Mean log score per word of every document row: doc_id, words and score.

    ``counts`` come from :func:`count_corpus` over the same documents (the default). Texts
    without words, null ones included, have 0 words and a null score. Repeated rows are
    returned each and count each; other columns are ignored.
    """
    counts = counts or count_corpus(documents)
    partitions = -(-counts.words // PARTITION_PAIRS)
    parts = partitions * PARTS_PER_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the part of its score that is known already, and rows
        for each part of the pairs with runs of pairs by document."""
        for batch in small_batches(batches):
            documents = batch.column("document").to_numpy()
            sizes, before, after = _pairs_of(batch, counts.frequent)
            owners = np.repeat(np.arange(sizes.size), sizes)

            def runs(part: np.ndarray, owners: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
                order = np.argsort(part, kind="stable")
                part, owners = part[order], owners[order]
                runs = np.flatnonzero(np.diff(part * sizes.size + owners, prepend=-1))
                heads = np.flatnonzero(np.diff(part[runs], prepend=-1))
                ends = np.append(heads, runs.size)
                lists = {"owners": (ends, documents[owners[runs]]), "lengths": (ends, np.diff(runs, append=part.size))}
                lists |= {name: (np.append(runs, part.size)[ends], values[order]) for name, values in columns.items()}
                lists = {
                    n: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(v, shape.field(n).type.value_type))
                    for n, (at, v) in lists.items()
                }
                return _rows(shape, heads.size, {"part": part[runs[heads]]} | lists)

            known = (before <= _START) & (after < _START)
            value = np.zeros(sizes.size)
            value += np.bincount(owners[known], counts.share(after[known]), sizes.size)
            known &= before < _START
            pairs, of = _frequent_pairs(before[known], after[known]), owners[known]
            value += np.bincount(of, minlength=sizes.size) * np.log(BACKOFF)
            at = _place(counts.common, pairs)
            common = at >= 0
            value += np.bincount(of[common], counts.gain(pairs[common], counts.common_counts[at[common]]), sizes.size)
            own = {"part": documents % parts, "document": documents, "doc_id": batch.column("doc_id")}
            yield _rows(shape, sizes.size, own | {"words": sizes, "value": value})

            pairs, of = pairs[~common], of[~common]
            part = (mix(pairs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            yield runs(part, of, pairs=pairs.astype(np.uint32).view(np.int32))

            first, second = before >= _RARE, after >= _RARE
            rare = np.concatenate([before[first] ^ _RARE, after[second]])
            others = np.concatenate([after[first], before[second]])
            part = ((rare & ~_RARE) % np.uint64(parts)).astype(np.int64)
            of = np.concatenate([owners[first], owners[second]])
            order = np.argsort(of, kind="stable")
            yield runs(part[order], of[order], rare=rare[order].view(np.int64), others=others[order].view(np.int64))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's pairs and rare words, add scores up by document, and send them home."""
        kinds = {"pairs": ("owners", "lengths", "pairs"), "rare": ("owners", "lengths", "rare", "others")}
        found: dict[str, list[list[np.ndarray]]] = {kind: [] for kind in kinds}
        for batch in batches:
            own = batch.filter(batch.column("words").is_valid())
            home = own.column("document").to_numpy() % partitions
            yield _rows(sums_shape, own.num_rows, {"home": home} | {n: own.column(n) for n in own.schema.names[1:5]})
            for kind, names in kinds.items():
                some = batch.filter(batch.column(kind).is_valid())
                if some.num_rows:
                    found[kind].append([some.column(name).flatten().to_numpy() for name in names])
        owners, sums = [], []
        for kind, arrays in found.items():
            if not arrays:
                continue
            of, lengths, *pairs = (np.concatenate(column) for column in zip(*arrays))
            arrays.clear()
            if kind == "pairs":
                keys, at, number = np.unique(pairs[0].view(np.uint32), return_inverse=True, return_counts=True)
                scores = counts.gain(keys.astype(np.int64), number)[at]
            else:
                scores = counts.rare_scores(*(p.view(np.uint64) for p in pairs))
            owners.append(of)
            sums.append(np.add.reduceat(scores, np.cumsum(lengths) - lengths))
        if owners:
            owners, at = np.unique(np.concatenate(owners), return_inverse=True)
            sums = np.bincount(at, np.concatenate(sums))
            order = np.argsort(owners % partitions, kind="stable")
            homes, starts = np.unique((owners % partitions)[order], return_index=True)
            ends = pa.array(np.append(starts, owners.size), pa.int32())
            lists = {"owners": pa.ListArray.from_arrays(ends, pa.array(owners[order]))}
            lists["sums"] = pa.ListArray.from_arrays(ends, pa.array(sums[order]))
            yield _rows(sums_shape, homes.size, {"home": homes} | lists)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the sums to their documents. Rows equal in id and text share one sum evenly."""
        own, owners, sums = [], [np.empty(0, np.int64)], [np.empty(0)]
        for batch in batches:
            own.append(batch.filter(batch.column("words").is_valid()).select(["document", "doc_id", "words", "value"]))
            owners.append(batch.column("owners").flatten().to_numpy())
            sums.append(batch.column("sums").flatten().to_numpy())
        if not own:
            return
        documents, copies = np.unique(np.concatenate([b.column("document").to_numpy() for b in own]), return_counts=True)
        gains = np.bincount(np.searchsorted(documents, np.concatenate(owners)), np.concatenate(sums), documents.size) / copies
        for batch in own:
            words = batch.column("words").to_numpy()
            value = batch.column("value").to_numpy() + gains[np.searchsorted(documents, batch.column("document").to_numpy())]
            score = pa.array(value / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("words"), score], names=["doc_id", "words", "score"])

    kind = documents.schema["doc_id"].dataType
    own = [("document", pa.int64()), ("doc_id", to_arrow_type(kind)), ("words", pa.int64()), ("value", pa.float64())]
    lists = [(name, pa.list_(pa.int64())) for name in ("owners", "lengths", "rare", "others")]
    lists.append(("pairs", pa.list_(pa.int32())))
    shape = pa.schema([("part", pa.int64()), *own, *lists])
    sums_shape = pa.schema([("home", pa.int64()), *own, lists[0], ("sums", pa.list_(pa.float64()))])
    columns = f"document long, doc_id {kind.simpleString()}, words long, value double, owners array<long>"

    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    pairs = "lengths array<long>, rare array<long>, others array<long>, pairs array<int>"
    dealt = map_batches(rows, deal, f"part long, {columns}, {pairs}")
    summed = map_batches(dealt.repartition(partitions, "part"), add_up, f"home long, {columns}, sums array<double>")
    return map_batches(
        summed.repartition(partitions, "home"), finish, f"doc_id {kind.simpleString()}, words long, score double"
    )


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Stupid-backoff score of every document under the whole collection's own counts."""
    return score(read_source(spark, source, "documents"))
