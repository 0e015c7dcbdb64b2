"""Token files, word hashing and n-gram scores against plain Python versions."""

import re
from collections import Counter
from math import log

import numpy as np
import pytest

from wagerkit.llm import ngram_scores, words
from wagerkit.llm.separators import token_counts

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("width", [2, 4])
def test_separators_are_stitched_across_blocks(spark, tmp_path, width):
    files = {
        "mixed": [3, 0, 17, 1, 1, 40, 0, 0, 5],
        "one": [100],
        "open": [2, 2, None, 33],
        "never": [None, 50],
        "empty": [],
    }
    expected = []
    for name, lengths in files.items():
        closed = [n for n in lengths if n is not None]
        if None in lengths:  # the last length has no separator after it
            *closed, rest = closed
        tokens, start = [], 0
        for number, length in enumerate(closed):
            tokens += [1] * length + [9]
            expected.append((f"{tmp_path}/{name}", number, start, length, True))
            start += length + 1
        if None in lengths:
            tokens += [1] * rest
            expected.append((f"{tmp_path}/{name}", len(closed), start, rest, False))
        (tmp_path / name).write_bytes(np.array(tokens, f"<u{width}").tobytes())
    paths = spark.createDataFrame([(f"{tmp_path}/{name}",) for name in files], "path string")
    for block in (width, 7 * width, 1 << 20):
        got = token_counts(paths, 9, width, block).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected)


def test_word_hashes_follow_the_words(monkeypatch):
    texts = ["The cat, the dog", "", None, "THE cat -- été, ét", "word" * 50 + " " + "x y " * 100]
    pattern = re.compile(r"[0-9a-z\x7f-\U0010ffff]+")
    whole = list(words.tokens_of(texts, (4,)))
    names: dict[int, str] = {}
    for text, tokens in zip(texts, whole):
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert (tokens.classes == words.WORD).sum() == len(pattern.findall(found))
        for name, value in zip(pattern.findall(found), tokens.hashes[tokens.classes == words.WORD].tolist()):
            assert names.setdefault(value, name) == name
    assert len(names) == len(set(names.values()))
    monkeypatch.setattr(words, "PIECE_BYTES", 16)
    for a, b in zip(whole, words.tokens_of(texts, (4,))):
        assert all((x == y).all() for x, y in zip(a, b))


def plain_scores(texts):
    """Stupid backoff with word pairs seen at least twice, one mean per text."""
    split = [re.findall(r"[0-9a-z]+", (t or "").lower()) for t in texts]
    single = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(t, t[1:]))
    total = sum(single.values())
    for text in split:
        value = log(single[text[0]] / total) if text else 0
        for a, b in zip(text, text[1:]):
            value += log(pairs[a, b] / single[a]) if pairs[a, b] >= 2 else log(0.4 * single[b] / total)
        yield value / len(text) if text else None


@pytest.mark.parametrize("partition_pairs", [50, 1_000_000])
def test_scores_match_the_formula(spark, monkeypatch, partition_pairs):
    monkeypatch.setattr(ngram_scores, "PARTITION_PAIRS", partition_pairs)
    generator = np.random.default_rng(8)
    texts = [" ".join(f"w{int(x)}" for x in generator.exponential(12, generator.integers(0, 60))) for _ in range(80)]
    texts += [None, "", "only", texts[3], "the end " * 40]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS words", "2 AS part").repartition(4)
    got = ngram_scores.score(documents).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or 0)
    expected = sorted(((row[0], score) for row, score in zip(rows, plain_scores([r[1] for r in rows]))), key=key)
    found = sorted(((r["doc_id"], r["score"]) for r in got), key=key)
    assert [f[0] for f in found] == [e[0] for e in expected]
    assert [f[1] for f in found] == [None if e[1] is None else pytest.approx(e[1], abs=1e-5) for e in expected]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 16])
def test_rare_words_keep_their_own_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_scores, "FREQUENT_WORDS", frequent, raising=False)
    generator = np.random.default_rng(9)
    texts = [" ".join(f"w{x}" for x in generator.zipf(1.2, 30) % 10**9) for _ in range(1500)]
    texts += [" ".join(f"once{20 * i + j}" for j in range(20)) for i in range(1000)]
    texts += [f"few{i} words{i} again few{i} words{i}" for i in range(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r["doc_id"]: r["score"] for r in ngram_scores.score(documents).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(list(plain_scores(texts)), abs=1e-9)


def test_no_documents_no_scores(spark):
    assert ngram_scores.score(spark.createDataFrame([], SCHEMA)).collect() == []
