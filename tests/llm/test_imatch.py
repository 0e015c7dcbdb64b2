"""I-Match fingerprints: sameness, closeness of edited texts, and the order of documents."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from wagerkit.llm import imatch

SCHEMA = "doc_id long, text string"


def invented_texts(count, size=120, seed=1):
    """Texts of made-up words, common ones more often than rare ones."""
    chooser = random.Random(seed)
    words = [f"word{i}" for i in range(4000)]
    return [" ".join(chooser.choice(words[: chooser.choice((40, 4000))]) for _ in range(size)) for _ in range(count)]


def borrowed(rows):
    """Edited text of each row by the definition, for unique ids."""
    ordered = sorted(rows, key=lambda r: -r[0])
    found = {}
    for (i, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = text or "", other or ""
        lent = len(text) // 3
        found[i] = text[: len(text) - lent] + other[:lent]
    return found


def test_edited_texts_come_from_the_next_document(spark):
    rows = [(i * 3, t) for i, t in enumerate(invented_texts(60))]
    rows += [(1000, None), (1001, ""), (1002, "é" * 100), (1003, "𝄞ab" * 50), (1004, "x")]
    random.Random(2).shuffle(rows)
    got = imatch.edit_resistance(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == {i: sha256(t.encode()).hexdigest() for i, t in borrowed(rows).items()}
    assert {r.doc_id: r.n_chars for r in got} == {i: len(t or "") for i, t in rows}


def test_edits_stay_near_and_other_texts_do_not(spark):
    rows = list(enumerate(invented_texts(300)))
    got = imatch.edit_resistance(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (got.near_edited > got.near_next).mean() > 0.97
    assert got.near_edited.mean() > 0.25 and got.near_next.mean() < 0.05


def test_equal_words_give_equal_fingerprints(spark):
    texts = invented_texts(100)
    rows = list(enumerate([*texts, texts[0], texts[0].upper().replace(" ", ", "), " ".join(sorted(texts[0].split())), "new"]))
    documents = spark.createDataFrame(rows, SCHEMA)
    known = imatch.lexicon(documents)
    prints = dict(documents.select("doc_id", imatch.fingerprint(F.col("text"), known)).collect())
    assert prints[0] == prints[100] == prints[101] == prints[102]
    assert len({prints[i] for i in range(100)}) == 100


def test_likeness_is_symmetric_and_complete(spark):
    rows = [(i, t) for i, t in enumerate([*invented_texts(20), "one", "", None, "word1 " * 3])]
    documents = spark.createDataFrame(rows, SCHEMA)
    known = imatch.lexicon(documents)
    prints = documents.select("doc_id", imatch.fingerprint(F.col("text"), known).alias("a")).collect()
    pairs = spark.createDataFrame([(x.doc_id, y.doc_id, x.a, y.a) for x in prints for y in prints], "i long, j long, a string, b string")
    found = pairs.select("i", "j", imatch.likeness(F.col("a"), F.col("b")), imatch.likeness(F.col("b"), F.col("a"))).collect()
    assert all(0 <= one <= 1 and one == other for _, _, one, other in found)
    assert all(one == 1 for i, j, one, _ in found if i == j or {i, j} == {21, 22})
    assert all(one == 0 for i, j, one, _ in found if i < 20 and j in (21, 22))


def test_odd_rows(spark):
    """Null and repeated ids, repeated rows, a single row, no row, clashing column names."""
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f g h i"), (None, "x y z"), (None, None), (2, "q " * 100_000)]
    extra = spark.createDataFrame([(*r, "t", 5) for r in rows], SCHEMA + ", fingerprint string, n_chars int")
    got = imatch.edit_resistance(extra).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t in rows)
    assert all(r.near_next is not None and r.edited_fingerprint for r in got)
    (alone,) = imatch.edit_resistance(spark.createDataFrame([(7, "abcdefghi")], SCHEMA)).collect()
    assert alone.edited_sha256 == sha256(b"abcdefabc").hexdigest() and alone.near_next == 1
    assert imatch.edit_resistance(spark.createDataFrame([], SCHEMA)).count() == 0
