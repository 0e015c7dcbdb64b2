"""Document fingerprints by I-Match: hashes of the telling words of a text.

Words that occur in too many documents say little, and words that occur in almost none are
often slips, so only those within a band of inverse document frequency form the lexicon. A
document's distinct lexicon words are sorted and hashed once per randomised subset of the
lexicon. Two texts agree on a subset when no word in it was added or removed. Subsets are as
small as the text is long, so that each holds about one of its words: a large edit then leaves
many subsets untouched, and the share on which two texts agree tells how alike they are.

Everything is built-in column functions, and fingerprinting a row needs no other row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.llm.staging import staged
from wagerkit.sources import read_source

#: The lexicon holds words found in at least and at most these shares of the documents. The
#: lower share bounds its size: 1/LEAST times the mean number of distinct words of a document,
#: however many documents there are.
LEAST, MOST = 0.001, 0.1
#: Texts with fewer lexicon words are fingerprinted by all of their words.
ENOUGH_WORDS = 8
#: Hashed subsets per size. A subset of size n holds one word in 2**n; a text of 2**n to
#: 2**(n+1) words uses sizes n and n + 1, so texts of like length have a size in common.
SUBSETS = 32
SMALLEST = 5
#: The lexicon is looked up in this many short lists.
BUCKETS = 1 << 16
#: Letters, digits and all beyond ASCII make words; listing what separates them matches fastest.
_SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Distinct lower-case words of a text as 64-bit hashes; a null text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)
    return F.array_remove(F.array_distinct(F.transform(parts, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def lexicon(documents: DataFrame, least: float = LEAST, most: float = MOST) -> Column:
    """The words of ``documents`` within the frequency band, as a constant column: BUCKETS lists
    of word hashes. Frequencies are counted over every row's whole text."""
    rows = documents.count()
    counted = documents.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count()
    buckets: list[list[int]] = [[] for _ in range(BUCKETS)]
    for (word,) in counted.where(F.col("count").between(least * rows, most * rows)).select("word").collect():
        buckets[word % BUCKETS].append(word)
    return F.from_json(F.lit(json.dumps(buckets)), "array<array<bigint>>")


def _codes(found: Column, size: Column) -> Column:
    """The hash of a text's words in each of the first subsets of a size, ``0`` without any."""
    # neighbouring sizes place words by different bits of their hashes
    shift, last = F.when(size % 2 == 0, 16).otherwise(40), F.pow(F.lit(2), size).cast("long") - 1

    def place(word: Column, by: Column) -> Column:
        return F.call_function("shiftright", word, by["shift"]).bitwiseAND(by["last"])

    def code(chosen: Column) -> Column:
        return F.when(F.size(chosen) == 0, "0").otherwise(F.lower(F.right(F.hex(F.xxhash64(chosen)), F.lit(8))))

    def by_subset(near: Column, by: Column) -> Column:
        subsets = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        return F.transform(subsets, lambda i: _let(F.filter(near, lambda w: place(w, by) == i), code))

    return _let(
        F.struct(shift.alias("shift"), last.alias("last")),
        lambda by: _let(F.filter(found, lambda w: place(w, by) < SUBSETS), lambda near: by_subset(near, by)),
    )


def fingerprint(text: Column, known: Column) -> Column:
    """Fingerprint of a text under lexicon ``known``: the smaller subset size and the codes of
    both sizes, dash-joined. Null and empty texts have codes ``0`` alone."""

    def telling(found: Column) -> Column:
        within = F.filter(found, lambda w: F.array_contains(F.get(known, F.pmod(w, F.lit(BUCKETS)).cast("int")), w))
        return _let(within, lambda w: F.when(F.size(w) >= ENOUGH_WORDS, w).otherwise(found))

    def printed(found: Column) -> Column:
        size = F.greatest(F.lit(SMALLEST), F.floor(F.log2(F.greatest(F.size(found), F.lit(1)))).cast("int"))
        return _let(
            size,
            lambda n: F.array_join(F.concat(F.array(n.cast("string")), _codes(found, n), _codes(found, n + 1)), "-"),
        )

    return _let(F.sort_array(_let(words(text), telling)), printed)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: of the subsets of common size that either
    text has words of, the share on which they agree. Texts of very different length are not
    alike; texts without any word are."""
    a, b = F.split(one, "-"), F.split(other, "-")
    step = a[0].cast("int") - b[0].cast("int")
    first, both = F.lit(2), F.lit(2 * SUBSETS)
    second, half = F.lit(2 + SUBSETS), F.lit(SUBSETS)
    a = F.when(step == 0, F.slice(a, first, both)).when(step == 1, F.slice(a, first, half)).otherwise(F.slice(a, second, half))
    b = F.when(step == 0, F.slice(b, first, both)).when(step == 1, F.slice(b, second, half)).otherwise(F.slice(b, first, half))
    told = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: (x["a"] != "0") | (x["b"] != "0"))
    agreed = F.filter(told, lambda x: x["a"] == x["b"])
    share = F.when((F.abs(step) <= 1) & (F.size(told) > 0), F.size(agreed) / F.size(told)).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(share)


_KEY = ["doc_id", "text_key"]


def _lenders(texts: DataFrame) -> DataFrame:
    """For each text (doc_id, text_key, n_chars) the one before it in descending order, the first
    following the last: columns to_id, to_key and how many characters that one borrows.

    Only keys are sorted. Each task links its own rows; one row per task joins their ends.
    """
    keys = texts.groupBy(*_KEY).agg(F.max("n_chars").alias("n_chars"))
    placed = staged(keys.orderBy(*_KEY).withColumn("part", F.spark_partition_id()), "order")
    row = F.struct(*_KEY, "n_chars")
    first = placed.groupBy("part").agg(F.min(row).alias("first"))
    by_part = Window.orderBy("part")  # one row per task of the sort
    around = F.first("first").over(by_part)
    ends = first.select("part", F.coalesce(F.lead("first").over(by_part), around).alias("beyond"))
    after = F.lead(row).over(Window.partitionBy("part").orderBy(*_KEY))
    linked = placed.select("part", *_KEY, after.alias("after")).join(F.broadcast(ends), "part")
    to = F.coalesce("after", "beyond")
    return linked.select(
        *_KEY, to["doc_id"].alias("to_id"), to["text_key"].alias("to_key"), F.floor(to["n_chars"] / 3).cast("int").alias("lent")
    )


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def edit_resistance(documents: DataFrame) -> DataFrame:
    """Fingerprints of all rows, and how they bear an edit and tell other texts apart.

    The edited text has its last third replaced by the beginning of the next document in
    descending order of doc_id (the first follows the last). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.

    Null texts count as empty. Rows that repeat an id follow each other by their text's hash,
    a null id comes last; rows equal in id and text share one place and are returned each. A
    single document follows itself. Other columns are ignored.
    """
    known = lexicon(documents)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    size = F.char_length("text").cast("long").alias("n_chars")
    lenders = staged(_lenders(texts.select(*_KEY, size)), "lenders")
    # Both joins below take exactly these columns by the same key, so texts are shuffled once.
    printed = texts.withColumn("fingerprint", fingerprint(F.col("text"), known))
    heads = (
        printed.join(lenders, _same(printed, lenders))
        .select(
            F.col("to_id").alias("doc_id"),
            F.col("to_key").alias("text_key"),
            F.expr("left(text, lent)").alias("head"),
            F.col("fingerprint").alias("next_fingerprint"),
        )
        .dropDuplicates(_KEY)
    )
    kept = F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 3) as int))")
    edited = printed.join(heads, _same(printed, heads)).select(
        printed["doc_id"], size, "fingerprint", "next_fingerprint", F.concat(kept, "head").alias("edited")
    )
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(F.col("edited"), known).alias("edited_fingerprint"),
        "next_fingerprint",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited and of other texts."""
    return edit_resistance(read_source(spark, source, "documents"))
