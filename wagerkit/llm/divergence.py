"""How the word use of sources differs within each language, over exact counts.

Words are counted in one pass. Each task keeps the word counts of the documents read so far as a
block in memory; when the block is full it goes out as a run sorted by word. Spark's sorted
shuffle merges the runs, each word landing in one shard, where they add up to exact
frequencies. Sources are then compared pair by pair: two sources differ by a fixed amount for
each word that neither has, so only the words that one of them has need a correction. These
corrections are summed shard by shard, for blocks of sources at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.llm.staging import staged
from wagerkit.llm.tasks import map_batches
from wagerkit.sources import read_source

#: Words count from this many documents of their language on.
LEAST_DOCUMENTS = 30
#: How many of the words that a source uses most beyond its language are listed.
TOP_TERMS = 50
#: Entries after which a task's block goes out, and bytes of text that are split at a time.
BLOCK_ENTRIES, PIECE_BYTES = 400_000, 1 << 20
#: Sources compared, and words looked at, in one group of the pair comparison.
SOURCE_BLOCK, TERM_BLOCK = 128, 2048
UNIT, PRIOR = 1_000_000_000, 5

#: Letters are A-Z, in small, and everything beyond ASCII; all other bytes separate words.
_SMALL = bytes(i if i >= 128 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256))
_GROUP = ["lang", "source"]


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size except for a single longer word."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _run(block: dict, documents: dict) -> Iterator[pa.RecordBatch]:
    """A block as a run: one row per language, source and word, sorted by word."""
    parts = []
    for (lang, source), counts in block.items():
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        seen = pa.array(list(map(documents[lang, source].__getitem__, counts)), pa.int64())
        named = [pa.repeat(lang, len(counts)), pa.repeat(source, len(counts))]
        total = pa.array(list(counts.values()), pa.int64())
        parts.append(pa.table([*named, words, total, seen], names=[*_GROUP, "term", "count", "docs"]))
    yield from pa.concat_tables(parts).sort_by("term").combine_chunks().to_batches(max_chunksize=50_000)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)
    entries = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            counts, seen = block[lang, source], set()
            before = len(counts)
            for words in _pieces(text.as_py().translate(_SMALL)):
                counts.update(words)
                seen.update(words)
            documents[lang, source].update(seen)
            entries += len(counts) - before
            if entries >= BLOCK_ENTRIES:
                yield from _run(block, documents)
                block.clear(), documents.clear()
                entries = 0
    if entries:
        yield from _run(block, documents)


def term_counts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences of each word per language and source: lang, source, term, count, and
    lang_count over the whole language, for words in at least ``least_documents`` documents of
    the language. ``documents`` has no nulls in lang, source and text."""
    runs = map_batches(
        documents.select(*_GROUP, "text"), _count_words, "lang string, source string, term string, count long, docs long"
    )
    merged = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )
    by_term = Window.partitionBy("lang", "term")
    whole = merged.select(
        *_GROUP, "term", "count", F.sum("count").over(by_term).alias("lang_count"), F.sum("docs").over(by_term).alias("lang_docs")
    )
    return whole.where(F.col("lang_docs") >= least_documents).drop("lang_docs")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word in parts of UNIT, rounded down exactly."""
    part = (count + PRIOR).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    whole = total.cast("decimal(20,0)") + (terms * PRIOR).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


def _groups(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Every language and source: its number within the language, the size of the language's
    vocabulary, its words in all, and the share of a word that it lacks."""
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = counts.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
    found = documents.groupBy(*_GROUP).agg(F.lit(1)).join(totals, _GROUP, "left").join(terms, "lang", "left")
    by_lang = Window.partitionBy("lang")
    found = found.select(
        *_GROUP,
        (F.row_number().over(by_lang.orderBy("source")) - 1).alias("number"),
        F.coalesce("terms", F.lit(0)).alias("terms"),
        F.coalesce("total", F.lit(0)).alias("total"),
    ).withColumn("lang_total", F.sum("total").over(by_lang))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    return found.withColumn("absent", absent)


def _corrections(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """What words that either source has add to the difference between two sources: lang,
    number, other, correction, summed over all words."""
    # The result of the comparison has a row per pair of sources, so this list, with a row per
    # source, is always far smaller than it.
    absent: dict[str, np.ndarray] = {}
    for lang, rows in groups.select("lang", "number", "absent").toPandas().groupby("lang"):
        absent[lang] = rows.sort_values("number")["absent"].to_numpy()

    def corrected(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, first, second, _ = key
        terms, word = np.unique(rows["word"].to_numpy(), return_inverse=True)
        tables, missing = [], []
        for side, block in enumerate((first, second)):
            missing.append(absent[lang][block * SOURCE_BLOCK : (block + 1) * SOURCE_BLOCK])
            table = np.repeat(missing[side][:, None], len(terms), axis=1)
            here = rows["side"].to_numpy() == side
            table[rows["number"].to_numpy()[here] - block * SOURCE_BLOCK, word[here]] = rows["share"].to_numpy()[here]
            tables.append(table)
        change = [
            np.abs(tables[1] - own).sum(axis=1) - np.abs(missing[1] - lacking) * len(terms)
            for own, lacking in zip(tables[0], missing[0])
        ]
        one, other = np.indices((len(missing[0]), len(missing[1]))).reshape(2, -1)
        found = {"number": one + first * SOURCE_BLOCK, "other": other + second * SOURCE_BLOCK, "correction": np.concatenate(change)}
        return pd.DataFrame({"lang": lang, **found})

    block = F.floor(F.col("number") / SOURCE_BLOCK).cast("int")
    last = F.max(block).over(Window.partitionBy("lang"))
    met = groups.select(*_GROUP, block.alias("block"), F.sequence(F.lit(0), last).alias("blocks"))
    rows = shares.join(met, _GROUP).select(
        "lang",
        "number",
        "share",
        F.xxhash64("term").alias("word"),
        F.pmod(F.hash("term"), F.ceil(F.col("terms") / TERM_BLOCK)).alias("part"),
        "block",
        F.explode("blocks").alias("beside"),
    )
    sides = [
        rows.withColumnsRenamed({"block": a, "beside": b}).select("lang", "first", "second", "part", "number", "share", "word", F.lit(side).alias("side"))
        for side, (a, b) in enumerate((("first", "second"), ("second", "first")))
    ]
    parts = sides[0].union(sides[1]).groupBy("lang", "first", "second", "part")
    found = parts.applyInPandas(corrected, "lang string, number int, other int, correction long")
    return found.groupBy("lang", "number", "other").agg(F.sum("correction").alias("correction"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*_GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_differences(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """How sources differ in the words they use, per language: lang, source, part, item, value, rank.

    Part ``pair`` gives each other source of the language with the sum of the differences of
    all word shares; part ``term`` the words that a source uses most beyond its language. Shares
    are smoothed and count in parts of a thousand million. Null text, lang and source count as
    empty; repeated rows count each; an empty table gives no row. Other columns are ignored.
    """
    filled = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    counts = staged(term_counts(filled, least_documents), "term-counts")
    groups = staged(_groups(filled, counts), "sources")
    terms, total = F.col("terms"), F.col("total")
    shares = counts.join(groups, _GROUP).withColumn("share", _share(F.col("count"), total, terms))

    beyond = F.col("share") - _share(F.col("lang_count"), F.col("lang_total"), terms)
    own = shares.select(*_GROUP, F.col("term").alias("item"), beyond.alias("value")).where("value > 0")

    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("absent").alias("beside"))
    pairs = groups.repartition(*_GROUP).join(others, "lang").where("number <> other")
    pairs = pairs.join(_corrections(shares, groups), ["lang", "number", "other"], "left")
    fixed = terms * F.abs(F.col("absent") - F.col("beside"))
    pairs = pairs.select(*_GROUP, "item", (fixed + F.coalesce("correction", F.lit(0))).alias("value"))
    return _ranked(pairs, "pair").union(_ranked(own, "term").where(F.col("rank") <= top_terms))


def document_source_differences(spark: SparkSession, source: str) -> DataFrame:
    """Differences between the sources of the table ``documents``."""
    return source_differences(read_source(spark, source, "documents"))
